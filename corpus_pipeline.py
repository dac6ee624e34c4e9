"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written to the shared scratch folder and read
again by the next. All but the last return the columns of ``documents``.

Null texts count as empty, texts of any length are taken whole, and an empty table stays empty. Rows are told apart by all
their columns, so ids may be null or given twice; equal rows share every decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import benchmark_matches
from rillet.llm.quality_classifier import quality_posteriors
from rillet.llm.repeats import find_repeats
from rillet.llm.sentencepiece_codec import decode_ids, encode_texts, read_model
from rillet.llm.simhash import near_duplicates
from rillet.llm.stored import stored
from rillet.sources.tables import read_table


def row_key(docs: DataFrame) -> Column:
    """A hash of all columns, nulls marked: only equal rows share it, whereas ids may be null or given twice."""
    return F.xxhash64(*(part for name in docs.columns for part in (F.col(name).isNull(), F.col(name))))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. Empty texts are judged like any other, by what their site is worth."""
    judged = quality_posteriors(docs, read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"), row_key(docs))
    return docs.join(judged.filter("NOT kept").select(F.col("doc_id").alias("rejected")), row_key(docs) == F.col("rejected"), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest row key. Of empty texts and of equal rows, one stays."""
    keyed = docs.withColumn("row_key", row_key(docs))
    found = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    first = found.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long passages that other documents or places hold too; documents of which nothing is left go. Empty texts stay as they are."""
    found = find_repeats(docs, whole_letters=True)
    text = F.when(F.size("repeats") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.filter((F.size("repeats") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item. Empty texts hold none, and items of a few letters are not looked for."""
    leaks = benchmark_matches(docs.select(row_key(docs).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("leaking")), row_key(docs) == F.col("leaking"), "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the packed token ids and their number, and puts the text that they decode to in the text's place (empty for null)."""
    model = read_model()
    decoded = decode_ids(encode_texts(docs, model).drop("text"), model)
    return decoded.withColumnRenamed("decoded", "text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, applied to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
