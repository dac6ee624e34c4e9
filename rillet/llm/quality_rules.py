"""Quality rules by distribution: documents whose letters or common words are spread unlike their language's.

The references are the character classes and the common words of all documents of a language. A document is measured by
its Jensen-Shannon distance from both; a minimum length guards short texts, whose histograms say little. Fixed base rules
for length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import text_chunks
from rillet.llm.shape import CLASSES, Shape
from rillet.llm.stored import stored
from rillet.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words are counted by a hash of so many values; rare words spread evenly over them.
WORD_BUCKETS = 1 << 13
COMMON_WORDS = 40
#: Fewest words of a language whose spread says something; documents of smaller languages are not judged by distance.
MIN_REFERENCE_WORDS = 1000
#: Fewest words for a verdict on the common words, which need a longer text than the letters do.
MIN_WORDS_FOR_COMMON = 50
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.45


def _languages(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The distinct languages of some rows, null included, and the place of each row's language among them."""
    encoded = rows.column("lang").dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes (bins below zero) and hashed words for each language in a chunk of texts."""
    for texts in text_chunks(batches):
        shape = Shape(texts)
        names, code = _languages(texts.rows)
        classes = np.zeros((len(names), len(CLASSES)), np.int64)
        np.add.at(classes, code, shape.classes)
        buckets = (shape.word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        words, n = np.unique(np.repeat(code, shape.n_words) * WORD_BUCKETS + buckets, return_counts=True)
        owner = np.concatenate((np.repeat(np.arange(len(names)), len(CLASSES)), words // WORD_BUCKETS))
        bins = np.concatenate((np.tile(np.arange(-len(CLASSES), 0), len(names)), words % WORD_BUCKETS))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(owner)), pa.array(bins), pa.array(np.concatenate((classes.ravel(), n)))], names=["lang", "bin", "n"])


def language_references(docs: DataFrame) -> DataFrame:
    """``lang`` and ``reference`` of every language with enough words; the null language stands for all languages together.

    A reference holds the counts of the character classes, the hash buckets of the common words with their counts, and
    the number of all words.
    """
    histograms = docs.select(F.col("lang").cast("string"), "text").mapInArrow(_histograms, "lang string, bin bigint, n bigint")
    # Written, as it is read several times and should take one pass over the texts.
    counts = stored(histograms.groupBy("lang", "bin").agg(F.sum("n").alias("n")), "language-histograms")
    together = counts.groupBy("bin").agg(F.sum("n").alias("n")).withColumn("lang", F.lit(None).cast("string"))
    references = counts.filter("lang IS NOT NULL").unionByName(together).groupBy("lang").agg(
        F.collect_list(F.when(F.col("bin") < 0, F.struct("bin", "n"))).alias("classes"),
        F.slice(F.sort_array(F.collect_list(F.when(F.col("bin") >= 0, F.struct("n", "bin"))), asc=False), 1, COMMON_WORDS).alias("common"),
        F.sum(F.when(F.col("bin") >= 0, F.col("n"))).alias("words"),
    )
    large = references.filter(F.col("words") >= MIN_REFERENCE_WORDS).select("lang", F.struct("classes", "common", "words").alias("reference"))
    # Written, so that Spark knows its size and broadcasts it if it is small.
    return stored(large, "language-references")


def _shares(reference: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of the character classes, hash buckets of the common words, and their shares (the rest last)."""
    classes = np.zeros(len(CLASSES))
    for x in reference["classes"]:
        classes[x["bin"] + len(CLASSES)] = x["n"]
    common = np.array([x["n"] for x in reference["common"]], float)
    return classes / classes.sum(), np.array([x["bin"] for x in reference["common"]], np.int64), np.append(common, reference["words"] - common.sum()) / reference["words"]


def _by_group(code: np.ndarray, groups: int) -> list[np.ndarray]:
    """The places of each group's members."""
    return np.split(np.argsort(code, kind="stable"), np.cumsum(np.bincount(code, minlength=groups))[:-1])


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of every row of ``p`` from ``q``; rows without counts have distance 0."""
    total = p.sum(axis=1, keepdims=True)
    p = np.divide(p, total, out=np.tile(q, (len(p), 1)).astype(float), where=total > 0)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.maximum((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The base counts, both distances and the verdict for every document.

    Null texts have no words, and texts of any length are counted whole. A null language is compared with all languages together. Where the reference has under
    ``MIN_REFERENCE_WORDS`` words, both distances are null and the base rules alone decide. Equal rows get equal verdicts;
    an empty table gives an empty result; other columns are left out.
    """
    references = language_references(docs).withColumnRenamed("lang", "reference_lang")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            shape = Shape(texts)
            names, code = _languages(texts.rows)
            buckets = (shape.word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
            owner = np.repeat(np.arange(len(texts)), shape.n_words)
            class_distance, word_distance = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
            rank = np.zeros(len(texts), np.int64)
            for own, words in zip(_by_group(code, len(names)), _by_group(code[owner], len(names))):
                reference = texts.rows.column("reference")[int(own[0])].as_py()
                if reference is None:
                    continue
                classes, common, shares = _shares(reference)
                place = np.full(WORD_BUCKETS, len(common))
                place[common] = np.arange(len(common))
                width = len(common) + 1
                rank[own] = np.arange(len(own))
                histogram = np.bincount(rank[owner[words]] * width + place[buckets[words]], minlength=len(own) * width).reshape(-1, width)
                class_distance[own] = jensen_shannon(shape.classes[own], classes)
                word_distance[own] = jensen_shannon(histogram, shares)
            failed = (shape.n_words < MIN_WORDS) | (100 * shape.n_repeat_words > MAX_REPEAT_PERCENT * shape.n_words)
            unlike = (class_distance > MAX_CLASS_DISTANCE) | ((shape.n_words >= MIN_WORDS_FOR_COMMON) & (word_distance > MAX_WORD_DISTANCE))
            counts = [shape.n_words, shape.word_chars, shape.n_symbols, shape.n_dup_lines, shape.n_repeat_words]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed), pa.array(~failed & ~unlike), *(pa.array(x, mask=np.isnan(x)) for x in (class_distance, word_distance))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"],
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    judged = docs.select("doc_id", F.col("lang").cast("string"), "text").join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
    return judged.drop("reference_lang").mapInArrow(judge, schema)


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the verdict of the distribution rules for every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
