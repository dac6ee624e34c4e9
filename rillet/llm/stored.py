"""Intermediate tables that survive lost executors: Parquet in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rillet.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table, so that later steps neither repeat nor depend on its computation."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A table written as by ``stored``, for use inside the block only: its files are deleted at the end."""
    table = stored(df, label)
    try:
        yield table
    finally:
        jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
        for file in table.inputFiles():
            path = jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(conf).delete(path, False)
