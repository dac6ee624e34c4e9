"""Balanced shards: equal texts stay together, and the largest shard is as small as it can be.

Texts are dealt by hash into a fixed number of ordered groups, so copies always share one. The smallest capacity at
which the ordered groups fit into the shards is found by binary search with a greedy check, and the groups are cut there.
Everything runs in DataFrame functions; the group sizes are one array of at most ``GROUPS`` numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import stored
from rillet.sources.tables import read_table

SHARDS = 16
#: Ordered groups (a power of two); shards differ by about one group, the more of them the less.
GROUPS = 1 << 14
#: Slices in which each shard's rows are numbered.
SLICES = 1024


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _reach(sizes: Column, capacity: Column, shards: int) -> Column:
    """Greedy check: how much ``k`` shards of a capacity can take from the front of the sizes, for k from 0 to ``shards``."""
    start = F.struct(F.array(_long(0)).alias("full"), _long(0).alias("load"))

    def put(state: Column, size: Column) -> Column:
        fits = state["load"] + size <= capacity
        taken = F.element_at(state["full"], -1) + state["load"]
        return F.struct(
            F.when(fits | (F.size(state["full"]) > shards), state["full"]).otherwise(F.concat(state["full"], F.array(taken))).alias("full"),
            F.when(fits, state["load"] + size).otherwise(size).alias("load"),
        )

    return F.aggregate(sizes, start, put, lambda s: F.concat(s["full"], F.array(F.element_at(s["full"], -1) + s["load"])))


def _least_capacity(sizes: Column, shards: int) -> Column:
    """Binary search between the largest group (or the mean load) and everything in one shard."""
    total = F.aggregate(sizes, _long(0), lambda a, b: a + b)
    start = F.struct(F.greatest(F.array_max(sizes), F.ceil(total / shards)).alias("low"), total.alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        # The greedy check opens one shard more than it has filled.
        fits = F.size(_reach(sizes, middle, shards)) <= shards + 1
        halved = F.when(fits, F.struct(state["low"].alias("low"), middle.alias("high"))).otherwise(F.struct((middle + 1).alias("low"), state["high"].alias("high")))
        return F.when(state["low"] >= state["high"], state).otherwise(halved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve, lambda s: s["high"])


def _cuts(sizes: Column, capacity: Column, total: Column, tail: Column, shards: int) -> Column:
    """How many groups stand before each shard but the first.

    A shard ends once it holds its part of what is left, if the rest still fits (``tail`` says how much the last k
    shards can take), and at the latest when the next group would exceed the capacity.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("cuts"), _long(0).alias("load"), _long(0).alias("before"), _long(0).alias("groups"))

    def put(state: Column, size: Column) -> Column:
        left = F.lit(shards) - F.size(state["cuts"])
        rest = total - state["before"] - state["load"]
        enough = (state["load"] + size / 2 >= (total - state["before"]) / left) & (F.coalesce(F.get(tail, left - 1), total) >= rest)
        cut = (state["load"] > 0) & (left > 1) & (enough | (state["load"] + size > capacity))
        return F.struct(
            F.when(cut, F.concat(state["cuts"], F.array(state["groups"]))).otherwise(state["cuts"]).alias("cuts"),
            F.when(cut, size).otherwise(state["load"] + size).alias("load"),
            F.when(cut, state["before"] + state["load"]).otherwise(state["before"]).alias("before"),
            (state["groups"] + 1).alias("groups"),
        )

    return F.aggregate(sizes, start, put, lambda s: s["cuts"])


def group_shards(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``group`` and ``shard`` for a table of at most ``GROUPS`` ordered groups and their sizes."""
    row = groups.agg(F.array_sort(F.collect_list(F.struct("group", "size"))).alias("groups"))
    row = row.withColumn("sizes", F.col("groups.size")).filter(F.size("sizes") > 0)
    row = row.withColumn("capacity", _least_capacity(F.col("sizes"), shards)).withColumn("total", F.aggregate("sizes", _long(0), lambda a, b: a + b))
    row = row.withColumn("tail", _reach(F.reverse("sizes"), F.col("capacity"), shards))
    row = row.withColumn("cuts", _cuts(F.col("sizes"), F.col("capacity"), F.col("total"), F.col("tail"), shards))
    placed = row.select("cuts", F.posexplode("groups").alias("place", "g"))
    return placed.select(F.col("g.group").alias("group"), F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))).alias("shard"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Slots count from 0 without gaps in each shard. Texts of any length stay whole. Null ones count as empty and share a group with them. Repeated rows
    each get a slot of their own. If copies of one text outweigh a shard's part, they fill a shard alone. An empty table
    gives an empty result; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(text), 64 - (GROUPS.bit_length() - 1))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), group.alias("group")), "text-sizes")
    # At most GROUPS rows of two numbers, whatever the size of the corpus.
    placed = F.broadcast(group_shards(sized.groupBy("group").agg(F.sum("size").alias("size")), shards))
    rows = sized.join(placed, "group").withColumn("slice", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "text_crc32"), F.lit(SLICES)))

    # Rows are numbered within slices; a table of at most ``shards * SLICES`` rows says how many slots stand before each.
    counts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = counts.selectExpr("shard", "slice", "sum(n) OVER (PARTITION BY shard ORDER BY slice) - n AS before")
    numbered = rows.selectExpr("*", "row_number() OVER (PARTITION BY shard, slice ORDER BY doc_id, text_crc32, size) - 1 AS place")
    slots = numbered.join(F.broadcast(before), ["shard", "slice"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes; growing by a shard keeps no placement, so that column is null."""
    placed = balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
