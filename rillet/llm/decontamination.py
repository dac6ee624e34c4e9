"""Benchmark decontamination by edit distance: finds test items inside documents, also where a few letters differ.

An item with an error budget of k letters is cut into k + 1 pieces. Wherever the item occurs with at most k edits, one
piece is unharmed (pigeonhole), so exact hits of the pieces give all places to look at. There, Myers' bit-parallel
distance decides. Letters are compared in lower case and white space counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import CHUNK_BYTES
from rillet.sources.tables import read_table

#: Edits allowed for each letter of an item.
ERROR_SHARE = 0.05
#: Letters of items that one pass over the documents looks for; more items take more passes.
BLOCK_LETTERS = 4_000_000
#: Items with fewer letters are too common to tell a leak: "the" stands in most texts.
MIN_LETTERS = 20
MATCHES = "item string, distance int, start int, stop int"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class ItemFinder:
    """Finds items in normalised texts with at most ``error_share`` edits for each letter."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.items = [(item_id, text, int(len(text) * error_share)) for item_id, text in items if text]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()
        self.masks = [letter_masks(text) for _, text, _ in self.items]
        self.empty = not pieces

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Best match of every item in the text: item id, distance, and the letters from start to stop that hold it."""
        if self.empty:
            return []
        looked: set[tuple[int, int]] = set()
        best: dict[int, tuple[int, int, int]] = {}
        for last, places in self.pieces.iter(text):
            for number, end in places:
                _, item, budget = self.items[number]
                start = last + 1 - end
                # Hits that agree on the item's place up to the budget share a window.
                step = start // (budget + 1)
                if (number, step) in looked:
                    continue
                looked.add((number, step))
                begin = max(step * (budget + 1) - budget, 0)
                stop = (step + 1) * (budget + 1) + budget + len(item)
                distance, end_at = closest_end(self.masks[number], len(item), text[begin:stop])
                if distance <= budget and (number not in best or distance < best[number][0]):
                    best[number] = (distance, max(begin + end_at - len(item), 0), begin + end_at)
        return [(self.items[number][0], *match) for number, match in sorted(best.items())]


def letter_masks(item: str) -> dict[str, int]:
    """For each letter, the places of the item that hold it, as bits."""
    masks: dict[str, int] = {}
    for place, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << place
    return masks


def closest_end(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance between an item and any substring of the text, and where the first such substring ends.

    One column of the distance table is held as two bit vectors: where it rises by one from one row to the next, and
    where it falls.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, distance = full, 0, length
    best, end = length, 0
    for place, letter in enumerate(text, 1):
        match = masks.get(letter, 0)
        diagonal = ((((match & rises) + rises) ^ rises) | match | falls) & full
        right_up = falls | (full & ~(diagonal | rises))
        right_down = rises & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up = right_up << 1  # the first row stays zero: a match may start anywhere
        right_down = right_down << 1
        rises = (right_down | ~(diagonal | right_up)) & full
        falls = right_up & diagonal & full
        if distance < best:
            best, end = distance, place
    return best, end


def _letters(text: str) -> Column:
    """Length of a text once its white space is normalised."""
    return F.length(F.regexp_replace(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), " +", " "))


def items_too_short(items: DataFrame) -> DataFrame:
    """The items that ``benchmark_matches`` does not look for, as they have fewer than ``MIN_LETTERS`` letters."""
    return items.filter(F.coalesce(_letters("text"), F.lit(0)) < MIN_LETTERS)


def benchmark_matches(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """One row for each document and item found in it: ``doc_id``, ``item_id``, ``distance``, ``start`` and ``stop`` (letters of the normalised text).

    Items are taken in blocks of bounded size, each of which passes over all documents. Items of fewer
    than ``MIN_LETTERS`` letters are not judged (``items_too_short`` lists them); null and empty texts match nothing. Equal
    items are looked for once and all reported; repeated documents give repeated rows. Texts of any length are searched
    whole, one at a time. Other columns are left out.
    """
    items = items.filter(_letters("text") >= MIN_LETTERS).select("item_id", F.md5("text").alias("item"), "text").distinct()
    texts = items.select("item", "text").distinct()
    letters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = letters // BLOCK_LETTERS + 1
    found = None
    for block in range(blocks):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().to_pylist()
        wanted = [(row["item"], normalise(row["text"])) for row in part]

        def search(batches: Iterable[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder, rows = ItemFinder(wanted, error_share), []
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    rows += [(doc_id.as_py(), *match) for match in finder.find(normalise(text.as_py()))]
                    if len(rows) > CHUNK_BYTES >> 6:
                        yield _match_rows(rows)
                        rows = []
            yield _match_rows(rows)

        matches = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MATCHES}")
        found = matches if found is None else found.unionByName(matches)
    return found.join(items.select("item_id", "item"), "item").select("doc_id", "item_id", "distance", "start", "stop")


def _match_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    types = [None if rows else pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item", "distance", "start", "stop"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
