"""Language-model scores by stupid backoff, from n-gram counts over the whole corpus.

The relations are n-grams by block (each block of documents lists every n-gram once, with its count), the count table
(the sum over blocks, partitioned by hash) and the documents. Counts are joined back to the blocks' exploded n-grams and
summed for each document. As a block sends an n-gram once however often it holds it, a very common n-gram has no
more rows than there are blocks. A row carries the n-grams of one block in one hash range, packed, instead of one n-gram.
Sorted hashes travel as their gaps, and all numbers by byte planes, which compress well without loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import SpanHasher, Texts, mix, text_chunks, word_spans
from rillet.sources.tables import read_table

#: Words in the longest n-gram.
ORDER = 3
BACKOFF = 0.4
#: Bytes of text in a block, on average; a block is held in a task's memory.
BLOCK_BYTES = 8 << 20
COUNTS = "bucket bigint, block bigint, grams binary, counts binary"
TOTALS = "bucket bigint, block bigint, totals binary"


def _grams(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each word, for n from 1 to ``order`` (0 where the text has no such n-gram), and the words' range of each text."""
    starts, ends, first = word_spans(texts.data, texts.offsets)
    words = SpanHasher(texts.data)(starts, ends)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    out, gram = [], np.zeros(len(words), np.uint64)
    for n in range(order):
        # Extend to the left by one word; the length is part of the hash.
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + np.concatenate((np.zeros(min(n, len(words)), np.uint64), words[: max(len(words) - n, 0)]))
        out.append(np.where(place >= n, mix(gram + np.uint64(n + 1)), np.uint64(0)))
    return out, first


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in text_chunks(batches):
        yield pa.RecordBatch.from_pydict({"bytes": [len(texts.data)], "words": [len(word_spans(texts.data, texts.offsets)[0])]})


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Hash ranges in ascending order, so that sorted n-grams fall into consecutive buckets."""
    return ((grams >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed plane by plane (all lowest bytes first), after the length of the planes."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _candidates(by_order: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The n-grams to count next: at first words and word pairs, then those one longer that may occur elsewhere (0: none here)."""
    if not others:
        return np.concatenate(by_order[:2])
    n = len(others)
    shorter = (by_order[n - 1] != 0) & (others[n - 1] > 0)
    return np.where(shorter & np.concatenate(([False], shorter[:-1]))[: len(shorter)], by_order[n], np.uint64(0))


def _others(by_order: list[np.ndarray], counts: pa.Table) -> list[np.ndarray]:
    """How often the n-gram that ends at each word occurs elsewhere, for every n counted so far."""
    others: list[np.ndarray] = []
    for level in range(max(len(by_order) - 1, 1)):
        rows = counts.filter(pc.equal(counts["level"], level)).sort_by("bucket")
        if not len(rows):
            break
        grams = _candidates(by_order, others)
        _, place = np.unique(grams, return_inverse=True)
        # Every occurrence is scored by the others: it is left out of its own counts.
        found = np.concatenate([_unpack(x).astype(np.int64) for x in rows["totals"].to_pylist()])[place] - 1
        others += list(found.reshape(min(len(by_order), 2), -1)) if level == 0 else [np.where(grams != 0, found, 0)]
    return others


def _count_block(order: int, buckets: int, first: bool):
    """For each block, its n-grams with their numbers in the block; all but the ``first`` call get the counts known so far."""

    def count(block: pa.Table, counts: pa.Table | None) -> pa.Table:
        if not len(block):
            return pa.table({"bucket": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), "grams": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
        texts = Texts(block.combine_chunks().to_batches()[0])
        by_order, _ = _grams(texts, order)
        grams, counts = np.unique(_candidates(by_order, [] if counts is None else _others(by_order, counts)), return_counts=True)
        bucket = _bucket(grams, buckets)
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, np.int64)
        stops = np.append(cuts[1:], len(grams))
        return pa.table(
            {
                "bucket": pa.array(bucket[cuts].astype(np.int64)),
                "block": pa.array([block["block"][0].as_py()] * len(cuts), pa.int64()),
                "grams": pa.array([_pack(np.concatenate((grams[a : a + 1], np.diff(grams[a:b])))) for a, b in zip(cuts, stops)], pa.binary()),
                "counts": pa.array([_pack(counts[a:b]) for a, b in zip(cuts, stops)], pa.binary()),
            }
        )

    return (lambda block: count(block, None)) if first else (lambda block, counts: count(block, counts))


def _sum_counts(part: pa.Table) -> pa.Table:
    """The n-grams of one hash range: every block gets back the corpus counts of its own n-grams, in their order."""
    grams = [np.cumsum(_unpack(x), dtype=np.uint64) for x in part["grams"].to_pylist()]
    counts = np.concatenate([_unpack(x) for x in part["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, weights=counts).astype(np.int64)[place]
    parts = np.split(totals, np.cumsum([len(x) for x in grams])[:-1])
    return pa.table({"bucket": part["bucket"], "block": part["block"], "totals": pa.array([_pack(x) for x in parts], pa.binary())})


def _score_block(order: int, words_in_corpus: int):
    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        texts = Texts(block.combine_chunks().to_batches()[0])
        by_order, first = _grams(texts, order)
        others = [x.astype(float) for x in _others(by_order, counts)] or [np.zeros(0)] * order
        score = np.log10(np.maximum(others[0], BACKOFF) / max(words_in_corpus - 1, 1))
        for n in range(1, order):
            context = np.concatenate(([0.0], others[n - 1][:-1]))
            seen = (by_order[n] != 0) & (others[n] > 0)
            score = np.where(seen, np.log10(np.where(seen, others[n], 1) / np.maximum(context, np.maximum(others[n], 1))), score + np.log10(BACKOFF) * (by_order[n] != 0))
        words = np.diff(first)
        sums = np.diff(np.concatenate(([0.0], np.cumsum(score)))[first])
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(words.astype(np.int64)), "log10_score": pa.array(sums)})

    return score


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log10_score`` (sum over the words) of every row.

    A word's score is the share of its n-gram among the occurrences of the n-gram's context elsewhere in the corpus; an n-gram
    found nowhere else backs off to the shorter one at a factor of ``BACKOFF``. Null and empty texts have no words and a
    score of 0, and texts of any length are scored whole. Repeated rows are scored as copies, which support each other. An empty table gives an empty result. Other
    columns are left out.
    """
    size = docs.select("text").mapInArrow(_measure, "bytes bigint, words bigint").agg(F.sum("bytes"), F.sum("words")).first()
    blocks, words = (size[0] or 0) // BLOCK_BYTES + 1, size[1] or 0
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text"), F.lit(blocks)).alias("block"))
    parts = dealt.groupBy("block").applyInArrow(_count_block(min(order, 2), blocks, True), COUNTS)
    counts = parts.groupBy("bucket").applyInArrow(_sum_counts, TOTALS).withColumn("level", F.lit(0))
    for longer in range(3, order + 1):
        parts = dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_count_block(longer, blocks, False), COUNTS)
        counts = counts.unionByName(parts.groupBy("bucket").applyInArrow(_sum_counts, TOTALS).withColumn("level", F.lit(longer - 2)))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, log10_score double"
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_score_block(order, words), schema)


def corpus_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts every document's words: the total and the perplexity per word."""
    scores = backoff_scores(read_table(spark, data_dir, "documents"))
    return scores.withColumn("perplexity", F.when(F.col("n_words") > 0, F.pow(F.lit(10.0), -F.col("log10_score") / F.col("n_words"))))
