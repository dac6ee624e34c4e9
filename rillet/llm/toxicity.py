"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed to embeddings. Filters over one, two and three neighbouring words slide over the whole text, and the
largest response of each filter feeds a logistic output. The threshold between clean and toxic is calibrated for each
language, which is guessed from the text's function words; scores are shifted so that it always lies at one half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.buffers import SpanHasher, Texts, text_chunks, word_spans
from rillet.llm.stored import stored
from rillet.llm.training import labelled_sample
from rillet.sources.tables import read_table

#: Most labelled documents that the classifier is trained on; half of them toxic, if there are enough.
TRAINING_ROWS = 8000
#: Most words in these documents together.
TRAINING_WORDS = 16_000_000
BUCKETS = 1 << 20
#: A word has an embedding of its own if this many training texts hold it; all others share a zero vector.
MIN_TEXTS = 3
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
BATCH = 64
#: Fewest texts of each class for a language's own threshold.
MIN_CALIBRATION = 10
#: Function words that tell the languages apart; a text without any is of no known language.
FUNCTION_WORDS = {
    "en": "the of and to is that it for with this",
    "de": "der die und das ist ein mit nicht auf von",
    "fr": "le les et des une est dans pour qui sur",
    "es": "el los y las por con del para como al",
}


def _letters() -> np.ndarray:
    """Letters in lower case; ASCII marks and controls become spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
    return table


_LETTERS = _letters()


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every word, whatever its case and the marks around it, and each text's range of words."""
    data = _LETTERS[texts.data]
    starts, ends, first = word_spans(data, texts.offsets)
    return (SpanHasher(data)(starts, ends) % np.uint64(BUCKETS)).astype(np.int32), first


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int8)
    for code, words in enumerate(FUNCTION_WORDS.values(), 1):
        for word in words.split():
            rows = pa.RecordBatch.from_pydict({"text": [word]})
            table[word_buckets(Texts(rows))[0]] = code
    return table


def guess_languages(buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text 1 and up for the language with the most function words, 0 if there is none."""
    kinds = _language_table()[buckets]
    counts = np.stack([np.diff(np.concatenate(([0], np.cumsum(kinds == k)))[first]) for k in range(1, len(FUNCTION_WORDS) + 1)], axis=1)
    return np.where(counts.max(axis=1) > 0, counts.argmax(axis=1) + 1, 0)


class ConvolutionalClassifier:
    """Embeddings, one filter bank for each width, max pooling and a logistic output."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 7):
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)
        self.known = np.zeros(0, np.int64)
        if len(texts):
            present, counts = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
            self.known = present[counts >= min(MIN_TEXTS, len(texts))]
        random = np.random.default_rng(seed)
        self.parameters = {"words": random.normal(0, 0.1, (len(self.known) + 1, DIMENSIONS)), "out": random.normal(0, 0.3, len(WIDTHS) * FILTERS), "bias": np.zeros(1)}
        for width in WIDTHS:
            self.parameters[f"filters{width}"] = random.normal(0, 0.3, (width, DIMENSIONS, FILTERS))
            self.parameters[f"offsets{width}"] = np.zeros(FILTERS)
        self.parameters["words"][0] = 0
        if len(np.unique(labels)) == 2:
            held = np.arange(len(texts)) % 5 == 0
            ids = [self._ids(t) for t in texts]
            self._start_from_word_odds([x for x, h in zip(ids, held) if not h], labels[~held])
            self._train([x for x, h in zip(ids, held) if not h], labels[~held], random)
            self._calibrate([t for t, h in zip(texts, held) if h], labels[held])

    def _ids(self, buckets: np.ndarray) -> np.ndarray:
        """Places in the embedding table, with zeros behind the last word so that every filter fits."""
        table = np.zeros(BUCKETS, np.int32)
        table[self.known] = np.arange(1, len(self.known) + 1)
        return np.append(table[buckets], np.zeros(max(WIDTHS), np.int32))

    def _start_from_word_odds(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """The first dimension starts as how much more often toxic texts hold the word, and one filter of each width reads it."""
        holds = np.ones((2, len(self.known) + 1))
        for ids, label in zip(texts, labels):
            holds[label, np.unique(ids)] += 1
        totals = np.bincount(labels, minlength=2) + 2
        self.parameters["words"][:, 0] = 0.5 * np.log(holds[1] / totals[1] * totals[0] / holds[0])
        self.parameters["words"][0] = 0
        for number, width in enumerate(WIDTHS):
            self.parameters[f"filters{width}"][:, 0, 0] = 1
            self.parameters["out"][number * FILTERS] = 1

    def _train(self, texts: list[np.ndarray], labels: np.ndarray, random: np.random.Generator) -> None:
        moments = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in self.parameters.items()}
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(texts))
            for start in range(0, len(order), BATCH):
                step += 1
                batch = order[start : start + BATCH]
                for name, gradient in self._gradients([texts[k] for k in batch], labels[batch]).items():
                    first, second = moments[name]
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient**2 - second)
                    self.parameters[name] -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.parameters["words"][0] = 0

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parameters
        ids = np.concatenate(texts)
        stops = np.cumsum([len(t) for t in texts])
        words = p["words"][ids]
        pooled, places = [], []
        for width in WIDTHS:
            response = sum(words[k : len(ids) - width + 1 + k] @ p[f"filters{width}"][k] for k in range(width))
            place = np.array([a + response[a : b - width + 1].argmax(axis=0) for a, b in zip(np.append(0, stops[:-1]), stops)])
            places.append(place)
            pooled.append(response[place, np.arange(FILTERS)] + p[f"offsets{width}"])
        pooled = np.concatenate(pooled, axis=1)
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ p["out"] + p["bias"], -30, 30))) - labels) / len(texts)
        gradients = {"out": active.T @ error, "bias": np.array([error.sum()]), "words": np.zeros_like(p["words"])}
        back = error[:, None] * p["out"] * (pooled > 0)
        for number, width in enumerate(WIDTHS):
            part = back[:, number * FILTERS : (number + 1) * FILTERS]
            gradients[f"offsets{width}"] = part.sum(axis=0)
            filters = np.zeros_like(p[f"filters{width}"])
            for k in range(width):
                at = places[number] + k
                filters[k] = np.einsum("bfd,bf->df", words[at], part)
                np.add.at(gradients["words"], ids[at], part[:, :, None] * p[f"filters{width}"][k].T)
            gradients[f"filters{width}"] = filters
        return gradients

    def _calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Thresholds with the fewest errors, each class weighing the same, in the middle of their range."""
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        buckets = np.concatenate(texts)
        odds, language = self.log_odds(buckets, first), guess_languages(buckets, first)

        def best(own: np.ndarray) -> float:
            order = np.argsort(odds[own])
            x, y = odds[own][order], labels[own][order]
            missed = np.append(0, np.cumsum(y)) / max(y.sum(), 1)
            accused = 1 - np.append(0, np.cumsum(1 - y)) / max((1 - y).sum(), 1)
            cut = int(np.argmin(missed + accused))
            return float((x[max(cut - 1, 0)] + x[min(cut, len(x) - 1)]) / 2)

        everywhere = best(np.ones(len(labels), bool))
        for code in range(len(self.thresholds)):
            own = language == code
            enough = min(labels[own].sum(), (1 - labels[own]).sum()) >= MIN_CALIBRATION
            self.thresholds[code] = best(own) if enough else everywhere

    def log_odds(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        p, n = self.parameters, len(first) - 1
        table = np.zeros(BUCKETS, np.int32)
        table[self.known] = np.arange(1, len(self.known) + 1)
        gap = max(WIDTHS)
        ids = np.zeros(len(buckets) + gap * n, np.int32)
        ids[np.arange(len(buckets)) + gap * np.repeat(np.arange(n), np.diff(first))] = table[buckets]
        starts = first[:-1] + gap * np.arange(n)
        odds = np.full(n, p["bias"][0])
        for number, width in enumerate(WIDTHS):
            weights = p["out"][number * FILTERS : (number + 1) * FILTERS]
            response = np.zeros((len(ids), FILTERS), np.float32)
            for k in range(width):
                response[: len(ids) - k] += (p["words"] @ p[f"filters{width}"][k]).astype(np.float32)[ids[k:]]
            # The last windows of a text reach into the zeros behind it, never into the next text.
            stop = starts + np.diff(first) + gap - width + 1
            largest = np.maximum.reduceat(response, np.column_stack((starts, stop)).ravel()[: 2 * n - (width == 1)])[::2] if n else np.zeros((0, FILTERS))
            odds += np.maximum(largest + p[f"offsets{width}"], 0) @ weights
        return odds

    def scores(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Scores from 0 to 1, one half at the threshold of the text's language, and the languages' codes."""
        buckets, first = word_buckets(texts)
        language = guess_languages(buckets, first)
        return 1 / (1 + np.exp(-np.clip(self.log_odds(buckets, first) - self.thresholds[language], -30, 30))), language


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, words: int = TRAINING_WORDS) -> ConvolutionalClassifier:
    """Train on a sample of labelled documents, of at most so many ``rows`` and ``words`` together; whole texts, as hash buckets.

    With one class only, all texts score alike.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            buckets, first = word_buckets(texts)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id").cast(pa.string()), texts.rows.column("label"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets))], names=["doc_id", "label", "words", "buckets"])

    sample = stored(labelled_sample(docs, labels, "toxic", rows).mapInArrow(encode, "doc_id string, label int, words bigint, buckets array<int>"), "toxicity-sample")
    so_far = F.sum("words").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    # At most ``rows`` ids.
    chosen = F.broadcast(sample.select("doc_id", so_far.alias("so_far")).filter(F.col("so_far") <= words).select("doc_id"))
    sample = sample.join(chosen, "doc_id").toArrow().sort_by("doc_id")
    texts = [x.values.to_numpy() for x in sample["buckets"]]
    return ConvolutionalClassifier(texts, sample["label"].to_numpy())


def toxicity_scores(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``doc_id``, ``score`` and the guessed ``language`` (null: none known) of every row.

    Null and empty texts get the score of a text without words, and texts of any length are read whole. Repeated rows score alike, an empty table gives an
    empty result, and other columns are left out.
    """
    names = pa.array([None, *FUNCTION_WORDS])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            scores, language = model.scores(texts)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(scores), names.take(pa.array(language))], names=["doc_id", "score", "language"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, language string")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels are learnt only from four fifths of the ids, and the rest is marked as held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_classifier(docs, labels.filter(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "language")
