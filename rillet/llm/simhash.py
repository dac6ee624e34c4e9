"""Near-duplicate texts by SimHash: 64-bit fingerprints of word shingles, compared exactly up to a bit distance.

Copies share a fingerprint and are compared once. Fingerprints within ``radius`` bits agree on at least two of
``radius + 2`` bit blocks, so each pair of blocks deals them into buckets that together hold every pair to compare.
Inside a bucket, tiles sorted by their number of one bits are compared by exclusive-or and bit counts, and tile pairs
whose bit numbers differ by more than the radius are skipped. A bucket larger than a tile group is dealt out once more,
so that no task holds it whole. Tasks return spanning links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import IS_SPACE, SMALL_CHUNK_BYTES, Texts, text_chunks, word_spans
from rillet.llm.components import connected_components
from rillet.llm.stored import stored
from rillet.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 512
#: Fingerprints of one bucket compared by one task; larger buckets are dealt out in slices of about half of it.
BUCKET_ROWS = 8192
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _shingle_hashes(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of lower-cased words joined by spaces, and the number of shingles of each text."""
    starts, ends, first = word_spans(texts.data, texts.offsets)
    counts = np.diff(first)
    lower = texts.data + 32 * ((texts.data >= 65) & (texts.data <= 90)).astype(np.uint8)
    keep = ~IS_SPACE[texts.data]
    # One space after each word: the byte behind it, or an inserted one where the next text begins at once.
    lengths = ends - starts
    stops = np.cumsum(lengths + 1)
    joined = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    spaces = np.zeros(len(joined), bool)
    spaces[stops - 1] = True
    joined[~spaces] = lower[keep]
    begins = stops - lengths - 1

    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    at = np.repeat(first[:-1], shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(at + words, np.repeat(first[1:], shingles)) - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(data[a:b], 42) for a, b in zip(begins[at].tolist(), (stops[last] - 1).tolist())]
    return np.array(hashes, np.uint64), shingles


def fingerprints(texts: Texts, words: int) -> np.ndarray:
    """A bit is one if it is set in more than half of the text's shingle hashes; a text without words has zero."""
    hashes, shingles = _shingle_hashes(texts, words)
    owner = np.repeat(np.arange(len(texts)), shingles)
    out = np.zeros(len(texts), np.uint64)
    for lane in range(8):  # from the highest byte
        byte = ((hashes >> np.uint64(56 - 8 * lane)) & np.uint64(255)).astype(np.int64)
        ones = np.bincount(owner * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256) @ _BITS
        for bit in range(8):
            out |= (2 * ones[:, bit] > shingles).astype(np.uint64) << np.uint64(63 - 8 * lane - bit)
    return out


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(fingerprints(texts, words).view(np.int64))], names=["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def spanning_links(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest index linked to each of ``n`` items, directly or through others."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _compare_tiles(prints: np.ndarray, radius: int) -> np.ndarray:
    """Labels that link all fingerprints of a group within ``radius`` bits of each other."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones, n = prints[order], ones[order], len(prints)
    label = np.arange(n)
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            if ones[b] - ones[min(a + TILE, n) - 1] > radius:
                break
            i, j = np.nonzero(np.bitwise_count(prints[a : a + TILE, None] ^ prints[None, b : b + TILE]) <= radius)
            i, j = i + a, j + b
            new = label[i] != label[j]
            if new.any():
                label = spanning_links(np.concatenate((np.arange(n), i[new])), np.concatenate((label, j[new])), n)
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _compare_buckets(radius: int):
    """Rows sorted by bucket -> links between fingerprints of the same bucket."""

    def links(bucket: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        sizes = np.diff(np.append(first, len(bucket)))
        left, right = [], []
        pairs = first[sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        left.append(prints[near])
        right.append(prints[near + 1])
        for start, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = prints[start : start + size]
            label = _compare_tiles(group, radius)
            moved = np.flatnonzero(label != np.arange(size))
            left.append(group[moved])
            right.append(group[label[moved]])
        return np.concatenate(left), np.concatenate(right)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                bucket = np.concatenate((bucket, batch.column("bucket").to_numpy()))
                prints = np.concatenate((prints, batch.column("fingerprint").to_numpy().view(np.uint64)))
                done = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            else:
                done = len(bucket)
            if done:
                a, b = links(bucket[:done], prints[:done])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                bucket, prints = bucket[done:], prints[done:]

    return compare


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _block_keys(radius: int) -> Column:
    """One key for each pair of the ``radius + 2`` bit blocks: which pair, and the bits of both."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]

    def bits(k: int) -> Column:
        width = edges[k + 1] - edges[k]
        return F.shiftrightunsigned("fingerprint", edges[k]).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))

    return F.array(*(F.xxhash64(F.lit(i * 64 + j), bits(i), bits(j)) for i, j in combinations(range(radius + 2), 2)))


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits, directly or through others."""
    keyed = prints.select("fingerprint", F.explode(_block_keys(radius)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS).select("key", F.ceil(F.col("count") / (BUCKET_ROWS // 2)).alias("slices"))
    # A large bucket's slices meet in pairs: each fingerprint goes to all pairs that hold its slice.
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    dealt = keyed.join(large, "key", "left").select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    buckets = dealt.select(bucket.alias("bucket"), "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(_compare_buckets(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row: the smallest ``doc_id`` reachable by links.

    Texts link if their fingerprints differ in at most ``radius`` bits. Texts of any length are read whole. Null and empty ones have fingerprint zero and
    link like any other; rows with equal texts are always in one component; a null ``doc_id`` never names a component
    unless all its ids are null. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("id", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hex) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
