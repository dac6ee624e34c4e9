"""Connected components of a link table, by Spark joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns ``id`` and ``root`` (roots are not listed).

    ``links`` has two ids per row, ``a`` and ``b``, in any order. Each round ties every id's larger neighbours to its
    smallest one, then its smaller neighbours likewise, until each component is a star around its smallest id. The
    number of rounds grows with the logarithm of the longest chain, and only grouped minima are shuffled, so a
    component of any size is spread over tasks.
    """
    links = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).filter("id <> root").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).withColumn("low", F.least("id", "low"))
        larger = both.filter("root > id").join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "id").select(F.col("root").alias("id"), F.col("low").alias("root")).unionByName(lowest.withColumnRenamed("low", "root"))
        links = stored(smaller.filter("id <> root").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
