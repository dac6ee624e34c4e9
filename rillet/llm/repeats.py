"""Removal of long passages that a corpus holds more than once, found with run-length text indexes.

Every string of ``length`` bytes that starts at two places is found, whether in two documents or in one. No index of the
whole corpus is needed: two equal strings have the same smallest hash among their short substrings (their anchor), so
texts are cut into overlapping passages, each holding all strings with one anchor. Passages meet by anchor; those
whose anchor is unique are dropped unread, equal ones are counted before they move, and the rest is indexed by
``run_index`` in blocks of a few anchors each. An anchor with more passages than one index takes (a line common to
very many documents) is spread again by the hash of each of its strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.buffers import SMALL_CHUNK_BYTES, SpanHasher, Texts, text_chunks
from rillet.llm.run_index import MAX_SYMBOLS, repeated_reach
from rillet.llm.stored import stored
from rillet.sources.tables import read_table

LENGTH = 200
#: Bytes of the substrings whose smallest hash is the anchor, as a share of the length.
ANCHOR_SHARE = 0.25
#: Bytes of passages in one index; an anchor with more is spread by its strings.
BLOCK_BYTES = MAX_SYMBOLS // 2

PASSAGES = "row binary, anchor bigint, passage bigint, start bigint, stop bigint, loops boolean"
MARKS = "anchor bigint, passage bigint, begin bigint, end bigint"


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _cut_passages(texts: Texts, length: int) -> pa.RecordBatch | None:
    """The passages of some texts: maximal runs of strings with the same anchor."""
    gram = max(1, int(length * ANCHOR_SHARE))
    width = length - gram + 1
    n = len(texts.data)
    if n < length:
        return None
    span_hash = SpanHasher(texts.data)
    at = np.arange(n - gram + 1)
    grams = span_hash(at, at + gram)
    anchors = _sliding(np.minimum, grams, width)

    # Strings that cross from one text into the next don't count.
    crossing = np.zeros(n + 1, np.int64)
    inner = texts.offsets[1:-1]
    np.add.at(crossing, np.maximum(inner - length + 1, 0), 1)
    np.add.at(crossing, inner, -1)
    valid = np.cumsum(crossing)[: len(anchors)] == 0
    first = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1]))))
    stop = np.append(first[1:], len(anchors)) - 1 + length
    first, stop = first[valid[first]], stop[valid[first]]
    if not len(first):
        return None

    # An anchor that occurs twice in one passage: the passage may repeat a string within itself.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)))
    chosen = grams[_sliding(np.maximum, padded, width) == grams]
    looping = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    text = np.searchsorted(texts.offsets, first, "right") - 1
    base = texts.offsets[text]
    return pa.RecordBatch.from_arrays(
        [
            texts.rows.column("row").take(pa.array(text)),
            pa.array(anchors[first].view(np.int64)),
            pa.array(span_hash(first, stop).view(np.int64)),
            pa.array(first - base),
            pa.array(stop - base),
            pa.array(np.isin(anchors[first], looping)),
        ],
        names=["row", "anchor", "passage", "start", "stop", "loops"],
    )


def _passages(length: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
            found = _cut_passages(texts, length)
            if found is not None:
                yield found

    return cut


def _read_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the passages listed beside each text."""
    for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
        lists = texts.rows.column("wanted")
        wanted = lists.flatten()
        base = np.repeat(texts.offsets[:-1], lists.value_lengths().to_numpy(zero_copy_only=False))
        start = (wanted.field("start").to_numpy() + base).tolist()
        stop = (wanted.field("stop").to_numpy() + base).tolist()
        data = texts.data.tobytes()
        columns = [wanted.field(name) for name in ("anchor", "passage", "copied", "crowded")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([data[a:b] for a, b in zip(start, stop)], pa.binary())], names=["anchor", "passage", "copied", "crowded", "content"])


def _index_blocks(length: int):
    """Rows sorted by anchor -> the parts of each passage that are repeated; whole anchors share an index."""

    def marks(block: list[tuple[int, int, bool, bytes]]) -> pa.RecordBatch:
        anchor, passage, copied, content = zip(*block)
        reach, starts = repeated_reach(list(content), np.array(copied), length)
        inside = reach > np.arange(len(reach))
        begin = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        end = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
        owner = np.searchsorted(starts, begin, "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(anchor, np.int64)[owner]), pa.array(np.array(passage, np.int64)[owner]), pa.array(begin - starts[owner]), pa.array(end - starts[owner])],
            names=["anchor", "passage", "begin", "end"],
        )

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "passage", "copied", "content"))):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield marks(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[3]) + 1
        if block:
            yield marks(block)

    return index


def _strings_of_crowded(length: int):
    """Every string of the passages whose anchor has too many for one index, as hashes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, "content", SMALL_CHUNK_BYTES):
            sizes = np.diff(texts.offsets) - length + 1
            owner = np.repeat(np.arange(len(texts)), sizes)
            begin = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = begin + texts.offsets[owner]
            columns = [texts.rows.column(name).take(pa.array(owner)) for name in ("anchor", "passage", "copied")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(begin), pa.array(SpanHasher(texts.data)(at, at + length).view(np.int64))], names=["anchor", "passage", "copied", "begin", "string"])

    return cut


def _marks_of_crowded(passages: DataFrame, length: int) -> DataFrame:
    strings = passages.mapInArrow(_strings_of_crowded(length), "anchor bigint, passage bigint, copied boolean, begin bigint, string bigint")
    repeated = strings.groupBy("anchor", "string").agg(F.sum(F.when(F.col("copied"), 2).otherwise(1)).alias("n")).filter("n > 1")
    # Written first, so that both sides of the join are dealt anew and Spark can split a string that very many passages hold.
    found = strings.join(stored(repeated.select("anchor", "string"), "repeated-strings"), ["anchor", "string"])
    # Strings that start at consecutive bytes make one mark.
    runs = found.selectExpr("anchor", "passage", "begin", "begin - row_number() OVER (PARTITION BY anchor, passage ORDER BY begin) AS run")
    return runs.groupBy("anchor", "passage", "run").agg(F.min("begin").alias("begin"), (F.max("begin") + length).alias("end")).drop("run")


def _join_marks(whole_letters: bool):
    """Overlapping marks of a text become maximal spans; the bytes outside them are kept."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches, max_bytes=SMALL_CHUNK_BYTES):
            lists = texts.rows.column("marks")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten()
            base = np.repeat(texts.offsets[:-1], counts)
            change = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(change, flat.field("begin").to_numpy() + base, 1)
            np.add.at(change, flat.field("end").to_numpy() + base, -1)
            inside = np.cumsum(change[:-1]) > 0
            if whole_letters and len(inside):
                letters = np.flatnonzero((texts.data & 0xC0) != 0x80)
                inside = np.repeat(np.logical_or.reduceat(inside, letters), np.diff(np.append(letters, len(inside))))
            breaks = np.zeros(len(texts.data) + 1, bool)
            breaks[texts.offsets] = True
            begin = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))[: len(inside)]))
            end = np.flatnonzero(inside & (breaks[1:] | ~np.append(inside[1:], False)[: len(inside)])) + 1
            cuts = np.searchsorted(begin, texts.offsets)
            base = np.repeat(texts.offsets[:-1], np.diff(cuts))
            spans = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], names=["start", "stop"])
            kept_before = np.concatenate(([0], np.cumsum(~inside)))[texts.offsets].astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept_before), pa.py_buffer(texts.data[~inside])])
            rows = texts.rows.drop_columns(["marks"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), kept.cast(pa.binary())], names=[*rows.schema.names, "repeats", "kept"])

    return join


def find_repeats(docs: DataFrame, length: int = LENGTH, whole_letters: bool = False) -> DataFrame:
    """The documents with the byte spans to remove and the bytes that stay.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else in the texts, the same
    text included. Adds ``repeats`` (array of start and stop byte, maximal and in order) and ``kept`` (binary; it may
    split a letter of several bytes, unless ``whole_letters`` removes such letters whole). Null texts count as empty, and texts of any length are searched whole;
    repeated rows are copies of each other, so all their bytes go if they have ``length`` or more; an empty table gives an empty result. Columns ``repeats``, ``kept``,
    ``row`` and ``marks`` of the input are replaced or dropped.
    """
    docs = docs.drop("repeats", "kept", "row", "marks")
    # With the id's length in front, no two different rows spell the same text.
    doc_id = F.col("doc_id").cast("string")
    row = F.unhex(F.md5(F.concat_ws("|", F.coalesce(F.length(doc_id), F.lit(-1)).cast("string"), doc_id, "text")))
    texts = docs.select(row.alias("row"), "text")
    passages = stored(texts.mapInArrow(_passages(length), PASSAGES), "passages")

    shared = passages.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).filter("n > 1 OR loops").select("anchor")
    distinct = (
        passages.join(shared, "anchor", "left_semi")
        .groupBy("anchor", "passage")
        .agg((F.count("*") > 1).alias("copied"), F.min(F.struct("row", "start", "stop")).alias("at"))
    )
    distinct = stored(distinct.select("anchor", "passage", "copied", "at.*"), "distinct-passages")
    crowded = distinct.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start") + 1).alias("size")).filter(F.col("size") > BLOCK_BYTES).select("anchor", F.lit(True).alias("crowded"))
    wanted = (
        distinct.join(crowded, "anchor", "left")
        .withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        .groupBy("row")
        .agg(F.collect_list(F.struct("anchor", "passage", "copied", "crowded", "start", "stop")).alias("wanted"))
    )
    contents = stored(texts.join(wanted, "row").mapInArrow(_read_passages, "anchor bigint, passage bigint, copied boolean, crowded boolean, content binary"), "passage-texts")
    indexed = contents.filter("NOT crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_blocks(length), MARKS)
    marks = indexed.unionByName(_marks_of_crowded(contents.filter("crowded"), length))

    per_row = (
        passages.join(marks, ["anchor", "passage"])
        .groupBy("row")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("marks"))
    )
    marked = docs.withColumn("row", row).join(per_row, "row", "left").drop("row")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", repeats array<struct<start: bigint, stop: bigint>>, kept binary"
    return marked.mapInArrow(_join_marks(whole_letters), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is passages of 200 or more bytes that the corpus holds elsewhere too, and a digest of the rest."""
    found = find_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
