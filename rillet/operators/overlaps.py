"""Which items share most of their members: the nearest others by Jaccard similarity, exactly.

Counting shared members makes a pair of items for every two items in a member's list, far too many to shuffle. So items are
dealt into blocks, and each pair of blocks is a task of its own: it gets the lists of the members that both blocks
have, counts the pairs and returns only the nearest few of each item. What is shuffled are lists, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import scratch_path

#: Items of one block in a list from which on the list is counted by matrix product.
LONG_LIST = 1000
#: Blocks at least, for enough tasks, and links in a block at most, for the memory of one task.
BLOCKS = 8
LINKS_PER_BLOCK = 2_000_000
#: Pairs or matrix cells that are counted at a time.
CELLS = 4_000_000

NEAREST = "n bigint, other_n bigint, shared bigint, similarity double"


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of lists of items: the distinct items in order, their sizes, the position of each entry's item, and the length of each list."""
    lists = lists.combine_chunks()
    entries = lists.flatten()
    numbers, first, position = np.unique(entries.field("n").to_numpy(), return_index=True, return_inverse=True)
    return numbers, entries.field("size").to_numpy()[first], position, lists.value_lengths().to_numpy().astype(np.int64)


def _shared_members(own: np.ndarray, lists: np.ndarray, others: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For links of own items to lists, some at a time: the own item and the other item of each pair."""
    ends = np.cumsum(lengths[lists])
    cuts = np.searchsorted(ends, np.arange(CELLS, ends[-1] if len(ends) else 0, CELLS))
    for part in np.split(np.arange(len(lists)), cuts):
        n = lengths[lists[part]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(own[part], n), others[np.repeat(starts[lists[part]], n) + within]


def nearest_in_blocks(table: pa.Table, top: int, long_list: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``top`` nearest items of one block for each item of another: numbers of both, shared members and similarity.

    Each row has the items of both blocks, ``own`` and ``others``, that one member has.
    """
    own_numbers, own_sizes, own, own_lengths = _flat(table["own"])
    numbers, sizes, others, lengths = _flat(table["others"])
    width = len(numbers)
    lists = np.repeat(np.arange(len(lengths)), own_lengths)
    order = np.argsort(own, kind="stable")
    own, lists = own[order], lists[order]
    starts = np.cumsum(lengths) - lengths

    pairs = np.bincount(own, weights=lengths[lists], minlength=len(own_numbers)).astype(np.int64)
    # With few pairs for the size of the blocks, most cells of a matrix would be empty.
    dense = pairs.sum() * 16 >= len(own_numbers) * width
    long = lengths > max(long_list, width // 32) if dense else np.zeros(len(lengths), bool)
    column = np.cumsum(long) - 1
    other_lists = np.repeat(np.arange(len(lengths)), lengths)
    has_other = np.zeros((long.sum(), width), np.float32)
    has_other[column[other_lists[long[other_lists]]], others[long[other_lists]]] = 1

    cost = np.cumsum(np.full(len(own_numbers), width) if dense else pairs)
    bounds = np.unique(np.concatenate([[0], np.searchsorted(cost, np.arange(CELLS, cost[-1], CELLS)), [len(own_numbers)]]))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        links = slice(*np.searchsorted(own, [begin, end]))
        items, theirs = own[links] - begin, lists[links]
        through_long = long[theirs]
        found = _shared_members(items[~through_long], theirs[~through_long], others, starts, lengths)
        if dense:
            has = np.zeros((end - begin, len(has_other)), np.float32)
            has[items[through_long], column[theirs[through_long]]] = 1
            counts = (has @ has_other).astype(np.int64)
            for a, b in found:
                counts += np.bincount(a * width + b, minlength=counts.size).reshape(counts.shape)
            counts[own_numbers[begin:end, None] == numbers] = 0
            similarity = counts / (own_sizes[begin:end, None] + sizes - counts)
            least = np.partition(similarity, width - top, axis=1)[:, width - top, None] if width > top else 0
            a, b = np.nonzero((similarity >= least) & (counts > 0))
            shared = counts[a, b]
        else:
            codes, shared = np.unique(np.concatenate([a * width + b for a, b in found]), return_counts=True)
            a, b = np.divmod(codes, width)
            other = own_numbers[begin + a] != numbers[b]
            a, b, shared = a[other], b[other], shared[other]
        similarity = shared / (own_sizes[begin + a] + sizes[b] - shared)
        order = np.lexsort((b, -shared, -similarity, a))
        order = order[np.arange(len(order)) - np.searchsorted(a[order], a[order]) < top]
        yield own_numbers[begin + a[order]], numbers[b[order]], shared[order], similarity[order]


def closest_by_overlap(links: DataFrame, top: int = 5, long_list: int = LONG_LIST) -> DataFrame:
    """The ``top`` other items with the most similar members: ``item``, ``rank``, ``other``, ``shared`` and ``similarity``.

    ``links`` has ``item`` and ``member``; repeated links count once, and links with a null are left out. Similarity is the
    number of shared members over that of members of at least one of the two. Ties go to more shared members, then to the smaller item. Items that share no member are never related.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "overlap-links")
    links.select("item", "member").dropna().distinct().write.parquet(path)
    links = spark.read.parquet(path)
    blocks = max(BLOCKS, -(-links.count() // LINKS_PER_BLOCK))

    # Numbers in the order of the items, so that they settle ties.
    path = scratch_path(spark, "overlap-items")
    sizes = links.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    sizes.orderBy("item").withColumn("n", F.monotonically_increasing_id()).write.parquet(path)
    items = spark.read.parquet(path)

    block = F.pmod(F.xxhash64("n"), F.lit(blocks)).cast("int")
    lists = links.join(items, "item").groupBy("member", block.alias("block")).agg(F.collect_list(F.struct("n", "size")).alias("own"))
    others = lists.select("member", F.col("block").alias("other_block"), F.col("own").alias("others"))
    met = lists.join(others, "member").select("block", "other_block", "own", "others")

    def nearest(table: pa.Table) -> pa.Table:
        found = zip(*nearest_in_blocks(table, top, long_list))
        return pa.table([np.concatenate(column) for column in found], names=["n", "other_n", "shared", "similarity"])

    found = met.groupBy("block", "other_block").applyInArrow(nearest, NEAREST)
    ranks = Window.partitionBy("n").orderBy(F.desc("similarity"), F.desc("shared"), F.asc("other_n"))
    found = found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    others = items.select(F.col("n").alias("other_n"), F.col("item").alias("other"))
    return found.join(items, "n").join(others, "other_n").select("item", "rank", "other", "shared", "similarity")
