"""Document quality from the text and from where it was published.

A logistic classifier judges each text by its shape. Sites add evidence in three levels: the rate of good documents of
a path is shrunk toward its host's rate, and that toward the rate of all documents, the more the fewer documents there
are (empirical Bayes; the strength of the shrinkage comes from how much the rates differ). A document's posterior joins
the classifier's evidence with its path's rate as the prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import SMALL_CHUNK_BYTES, Texts, text_chunks
from rillet.llm.shape import Shape
from rillet.llm.stored import stored
from rillet.llm.training import labelled_sample
from rillet.sources.tables import read_table

#: Most labelled rows that the classifier is fitted on.
TRAINING_ROWS = 8000
#: Probabilities are kept this far from 0 and 1, so that no single piece of evidence is final.
MARGIN = 0.01
#: Most documents that a parent's rate may be worth.
MOST_WORTH = 1000.0


def text_features(texts: Texts) -> np.ndarray:
    """A row of shares and logarithms for each text, with squares, so that values far from the usual on either side count."""
    shape = Shape(texts)
    words = np.maximum(shape.n_words, 1)
    distinct = np.zeros(len(texts))
    for k in range(len(texts)):
        distinct[k] = len(np.unique(shape.word_hashes[shape.first_word[k] : shape.first_word[k + 1]]))
    plain = np.column_stack(
        [
            shape.classes / np.maximum(shape.classes.sum(axis=1, keepdims=True), 1),
            np.log1p(shape.n_words),
            shape.word_chars / words,
            shape.n_repeat_words / words,
            distinct / words,
            np.log1p(shape.n_dup_lines),
            np.log1p(shape.n_symbols / words),
        ]
    )
    return np.column_stack([plain, plain**2])


class LogisticModel:
    """Logistic regression on standardised features, fitted by Newton steps with a small penalty."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25):
        self.base_rate = (labels.sum() + 1) / (len(labels) + 2)
        if not len(labels):
            features = np.zeros((1, 0))
        self.mean = features.mean(axis=0)
        self.scale = np.maximum(features.std(axis=0), 1e-6)
        self.weights = np.zeros(features.shape[1] + 1)
        if not len(labels):
            return
        x = self._design(features)
        ridge = np.diag(np.append(np.full(features.shape[1], penalty), 1e-6))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            gradient = x.T @ (labels - p) - ridge @ self.weights
            self.weights += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, gradient)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((features[:, : len(self.mean)] - self.mean) / self.scale, -8, 8), np.ones(len(features))])

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(features) @ self.weights, -30, 30)))


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LogisticModel:
    """Fit on a bounded sample; without any labelled row, every text gets the probability one half."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([texts.rows.column("label"), pa.array(list(text_features(texts)))], names=["label", "features"])

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(describe, "label int, features array<double>").toArrow()
    features = np.array(sample["features"].to_pylist(), float)
    return LogisticModel(features, sample["label"].to_numpy())


def parent_worth(sites: DataFrame, parent: list[str]) -> float:
    """How many documents a parent's rate is worth to its sites: few where they differ much from it, many where they agree.

    ``sites`` has ``n`` documents and a sum of scores ``good`` for each site; the sites of one ``parent`` (or of all, if it
    is empty) are measured against its rate. Their spread is compared with that of documents drawn at random, and with that
    of sites whose documents are all alike. A parent with one site says nothing.
    """
    groups = sites.groupBy(*parent).agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares"), F.sum(F.col("good") ** 2 / F.col("n")).alias("spread"), F.count("*").alias("sites"))
    single = F.col("good") / F.col("n") * (1 - F.col("good") / F.col("n"))
    row = groups.agg(
        F.sum(F.col("spread") - F.col("good") ** 2 / F.col("n")).alias("found"),
        F.sum(single * (F.col("sites") - 1)).alias("random"),
        F.sum(single * (F.col("n") - F.col("squares") / F.col("n"))).alias("alike"),
    ).first()
    if not row["alike"] or row["alike"] <= row["random"]:
        return MOST_WORTH
    share = (row["found"] - row["random"]) / (row["alike"] - row["random"])
    return min(max(1 / max(share, 1e-9) - 1, 1.0), MOST_WORTH)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), p))
    return F.log(p / (1 - p))


def quality_posteriors(docs: DataFrame, labels: DataFrame, host: Column, path: Column, key: Column | None = None) -> DataFrame:
    """``doc_id``, ``text_score``, ``site_rate``, ``score`` (0 to 1) and ``kept`` (score of one half or more) of every row.

    Null hosts and paths are sites of their own. Null texts count as empty, and texts of any length are read whole. Repeated rows are judged alike and an
    empty table gives an empty result. ``labels`` has ``doc_id`` and ``quality`` (1: good); rows without a label count nowhere
    but in the rates. Other columns are left out. ``key`` names the rows of the result in place of ``doc_id``, for tables
    whose ids are not unique.
    """
    model = fit_classifier(docs, labels)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
            rows = texts.rows
            yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in ("doc_id", "host", "path")), pa.array(model.predict(text_features(texts)))], names=["doc_id", "host", "path", "text_score"])

    placed = docs.select((F.col("doc_id") if key is None else key).alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), "text")
    judged = stored(placed.mapInArrow(judge, f"doc_id {placed.schema['doc_id'].dataType.simpleString()}, host string, path string, text_score double"), "text-scores")

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    host_worth, path_worth = parent_worth(hosts, []), parent_worth(paths, ["host"])
    # Written first, so that Spark knows its size and broadcasts it if it is small.
    sites = stored(paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host"), "sites")

    # A document is judged by the others of its site, so its own score is left out of every level.
    own = F.col("text_score")
    everywhere = (F.lit(total["good"]) - own) / (total["n"] - 1) if (total["n"] or 0) > 1 else F.lit(0.5)
    host_rate = (F.col("host_good") - own + host_worth * everywhere) / (F.col("host_n") - 1 + host_worth)
    judged = judged.join(sites, ["host", "path"]).withColumn("site_rate", (F.col("good") - own + path_worth * host_rate) / (F.col("n") - 1 + path_worth))

    # The classifier's odds hold the rate of its sample; the site's rate takes that prior's place.
    odds = _log_odds(F.col("text_score")) - _log_odds(F.lit(model.base_rate)) + _log_odds(F.col("site_rate"))
    scored = judged.withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select("doc_id", "text_score", "site_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the host, and the source's part in one language the path."""
    docs = read_table(spark, data_dir, "documents")
    return quality_posteriors(docs, read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))
