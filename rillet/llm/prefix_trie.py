"""Prefix trie of conversations: which beginnings they share, and what a model saves by reading each only once.

A conversation is a path of turn digests. Sorted by path, the conversations below any node of the trie stand together, so
each task gets whole stretches of the trie, however many conversations share a beginning. It works through them in shards
of bounded size: every distinct prefix gets a slot of a minimal perfect hash, counts are scattered into flat arrays by
slot, and sums run from the deepest nodes up through an array of parent slots.

A shard knows all about its nodes except those on its first and last path, which may go on in the neighbouring shards.
These few are merged at the end by the same arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.buffers import mix
from rillet.llm.slots import SlotTable
from rillet.llm.stored import stored

#: Turns in a shard; a longer conversation is a shard of its own.
SHARD_TURNS = 1 << 19
DIGEST_BYTES = 16
ROOT = "root"
NODE = (
    "node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, chars bigint, ends_sha256 string, ends string, first_end bigint"
)
_NAMES = [field.split()[0] for field in NODE.split(", ")]
_TEXT = {"node", "parent", "ends_sha256", "ends"}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the ``digests`` of its turns in order and the code points in their texts (``chars``).

    Only digests travel, not texts. ``conversations`` may name conversations without turns, which get empty arrays.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary")
    digest = F.substring(F.unhex(F.sha2(whole, 256)), 1, DIGEST_BYTES)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("bigint").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    # A null turn number sorts first; equal ones follow their digests.
    paths = rows.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list("t")).alias("t"))
    return paths.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.chars").alias("chars"))


def sum_upwards(parents: np.ndarray, depths: np.ndarray, passed_on: np.ndarray, totals: list[np.ndarray]) -> None:
    """Add the totals of every node that is ``passed_on`` to its parent's, the deepest nodes first."""
    order = np.argsort(-depths, kind="stable")
    order = order[passed_on[order] & (depths[order] > 0)]
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        for total in totals:
            np.add.at(total, parents[level], total[level])


def _prefix_slots(turns: np.ndarray, position: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of every row's prefix, one row of each slot, and the slot of the prefix without its last turn.

    Rows are the turns of consecutive conversations, each led by a row for the empty prefix (position 0). A prefix has as
    key the sum of its turns' digests mixed with their positions. Two prefixes with one key would show in their last turns
    or in their parents; then other keys are tried.
    """
    first = np.flatnonzero(position == 0)
    for seed in range(1, 100):
        salt = mix(position.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        terms = np.where(position == 0, np.uint64(0), mix(turns[:, 0] ^ mix(turns[:, 1] ^ salt)))
        sums = np.cumsum(terms, dtype=np.uint64)
        keys = sums - sums[first][owner]
        distinct, some = np.unique(keys, return_index=True)
        table = SlotTable(distinct)
        slots = table[keys]
        row = np.zeros(table.size, np.int64)
        row[table[distinct]] = some
        above = np.where(position == 0, slots, np.concatenate((slots[:1], slots[:-1])))
        same = row[slots]
        if (turns[same] == turns).all() and (position[same] == position).all() and (above[same] == above).all():
            return slots, row, above[row]
    raise RuntimeError("no keys tell the prefixes apart")


def _named_path(digests: np.ndarray) -> list[str]:
    """Names of the nodes on a path that are the same in every shard."""
    names = [ROOT]
    for digest in digests:
        names.append(hashlib.sha256(names[-1].encode() + digest.tobytes()).hexdigest())
    return names


def _rows(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[name], pa.string() if name in _TEXT else pa.int64(), from_pandas=True) for name in _NAMES], names=_NAMES)


def _shard_nodes(conv: np.ndarray, lengths: np.ndarray, digests: np.ndarray, chars: np.ndarray) -> pa.RecordBatch:
    """All nodes of a shard. Those on its first and last path have a name and lack what lies in other shards."""
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    owner = np.repeat(np.arange(len(conv)), lengths + 1)
    position = np.arange(len(owner)) - starts[owner]
    turns, letters = np.zeros((len(owner), 2), np.uint64), np.zeros(len(owner), np.int64)
    turns[position > 0], letters[position > 0] = digests, chars
    slots, row, parents = _prefix_slots(turns, position, owner)
    depths, letters, n = position[row], letters[row], len(row)

    members = np.bincount(slots, minlength=n)
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, slots, conv[owner])
    children = np.bincount(parents[depths > 0], minlength=n)

    names = np.full(n, None, object)
    for at in (0, len(conv) - 1):
        names[slots[starts[at] : ends[at] + 1]] = _named_path(turns[starts[at] + 1 : ends[at] + 1])
    whole = np.array([name is None for name in names])
    # Children on the first and last path are counted when these are merged.
    children -= np.bincount(parents[(depths > 0) & ~whole], minlength=n)
    leaves = (whole & (children == 0)).astype(np.int64)
    saved = np.where(whole, (members - 1) * letters, 0)
    sum_upwards(parents, depths, whole, [leaves, saved])

    ends_at = slots[ends]
    listed = np.full(n, None, object)
    first_end = np.full(n, None, object)
    bounds = np.flatnonzero(np.concatenate(([True], ends_at[1:] != ends_at[:-1], [True])))
    texts = conv.astype(str).tolist()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        listed[ends_at[a]], first_end[ends_at[a]] = ",".join(texts[a:b]), int(conv[a])
    hashes = [hashlib.sha256((text or "").encode()).hexdigest() if known else None for text, known in zip(listed, whole)]
    above = np.where(depths > 0, parents, -1)
    known_parent = (above >= 0) & whole[above]
    return _rows({
        "node": names, "parent": np.where((above >= 0) & ~known_parent, names[above], None), "conv_id": lowest, "depth": depths, "parent_conv_id": np.where(known_parent, lowest[above], None),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "chars": letters, "ends_sha256": hashes, "ends": np.where(whole, None, listed), "first_end": np.where(whole, None, first_end),
    })


def _shards(shard_turns: int):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return _shard_nodes(*(np.concatenate(parts) for parts in zip(*held)))

        for batch in batches:
            lengths = batch.column("digests").value_lengths().to_numpy().astype(np.int64)
            digests = np.frombuffer(b"".join(batch.column("digests").flatten().to_pylist()), np.uint64).reshape(-1, 2)
            chars = batch.column("chars").flatten().to_numpy()
            conv = batch.column("conv_id").to_numpy()
            turns_before = np.concatenate(([0], np.cumsum(lengths)))
            start = 0
            while start < len(conv):
                # As many whole conversations as the shard has room for, one at least.
                stop = int(np.searchsorted(turns_before + np.arange(len(turns_before)), turns_before[start] + start + shard_turns - size, "right")) - 1
                if stop <= start and held:
                    yield flush()
                    held, size = [], 0
                    continue
                stop = max(stop, start + 1)
                a, b = turns_before[start], turns_before[stop]
                held.append((conv[start:stop], lengths[start:stop], digests[a:b], chars[a:b]))
                size += int(b - a) + stop - start
                start = stop
        if held:
            yield flush()

    return build


def _merge_borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the borders of shards, each once: add up their subtrees from the deepest one."""
    table = pa.Table.from_batches(batches).to_pydict()
    if not table["node"]:
        return
    keys = np.array([int(hashlib.sha256(name.encode()).hexdigest()[:16], 16) for name in table["node"]], np.uint64)
    slots = SlotTable(keys)
    at = np.argsort(slots[keys])
    column = {name: np.array(values, object if name in _TEXT else None)[at] for name, values in table.items() if name not in ("ends", "first_end", "parent_conv_id")}
    depths = column["depth"]
    parent_keys = np.array([0 if name is None else int(hashlib.sha256(name.encode()).hexdigest()[:16], 16) for name in column["parent"]], np.uint64)
    parents = np.zeros(len(at), np.int64)
    parents[depths > 0] = slots[parent_keys[depths > 0]]
    column["n_children"] = column["n_children"] + np.bincount(parents[depths > 0], minlength=len(at))
    leaves = column["n_leaves"] + (column["n_children"] == 0)
    saved = column["saved_tokens"] + (column["n_convs"] - 1) * column["chars"]
    sum_upwards(parents, depths, np.ones(len(at), bool), [leaves, saved])
    column |= {"n_leaves": leaves, "saved_tokens": saved, "parent_conv_id": np.where(depths > 0, column["conv_id"][parents], None)}
    nothing = [None] * len(at)
    yield _rows({"ends_sha256": nothing, "ends": nothing, "first_end": nothing} | column)


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of ids, sorted by node and first id -> SHA-256 of each node's whole list."""
    node, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if digest is not None:
                    nodes.append(node)
                    hashes.append(digest.hexdigest())
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(hashes, pa.string())], names=["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; the root, which all conversations share,
    has depth 0. ``n_convs`` counts members, ``n_children`` nodes one turn longer, ``n_leaves`` childless nodes in the
    subtree, and ``saved_tokens`` adds up, over the subtree, the characters of each node's last text for every member but
    one. ``ends_sha256`` is the digest of the ids, in order, of the members that end there.

    Turns follow their numbers, null first; turns with the same number follow a digest of role and text, and repeated rows
    are turns of their own. Null roles and texts are empty, rows with a null ``conv_id`` are left out, and no conversations
    give no rows. A conversation of any length works as long as its digests, 24 bytes a turn, fit into a task.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    # The id behind the path splits conversations that are all alike over several tasks.
    ordered = paths.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    nodes = stored(ordered.mapInArrow(_shards(shard_turns), NODE), "nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = nodes.filter("node IS NOT NULL")
    merged = border.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums)
    # At most two paths for each shard, so one task holds them.
    blank = {"parent_conv_id": F.lit(None).cast("bigint"), "ends_sha256": F.lit(None).cast("string"), "ends": F.lit(None).cast("string"), "first_end": F.lit(None).cast("bigint")}
    merged = stored(merged.withColumns(blank).select(*_NAMES).repartition(1).mapInArrow(_merge_borders, NODE), "borders")
    listed = border.filter("ends IS NOT NULL").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    hashed = listed.select("node", "ends").mapInArrow(_hash_ends, "node string, ends_sha256 string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    border = merged.drop("ends_sha256").join(hashed, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    inner = nodes.filter("node IS NULL")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent")
    return border.select(*columns).unionByName(below.select(*columns)).unionByName(inner.filter("parent IS NULL").select(*columns))
