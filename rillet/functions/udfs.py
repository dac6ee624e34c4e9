"""User functions: applying a user's Python function, and SQL over views with registered functions.

Built-in expressions are always preferred; these helpers are for logic a user
already has in Python. Functions run Arrow-batched (vectorized transfer, one
call per value inside the batch), never one row per round trip.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrow_udf(fn: Callable, return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """Wrap a plain Python function of scalars as an Arrow-batched UDF (default return type string)."""
    return F.udf(fn, return_type, useArrow=True)


def apply_udf(df: DataFrame, fn: Callable, columns: Sequence[str], alias: str, return_type: T.DataType | str = T.StringType()) -> DataFrame:
    """Add ``alias`` = ``fn(*columns)`` computed by the user's function over Arrow batches."""
    return df.withColumn(alias, arrow_udf(fn, return_type)(*[F.col(c) for c in columns]))


def sql_with_functions(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    functions: Mapping[str, tuple[Callable, T.DataType | str]] | None = None,
    sql_functions: Sequence[str] = (),
) -> DataFrame:
    """Run Spark SQL over temporary views, with functions registered for the query.

    ``views`` maps view names to DataFrames (a view may be built from an
    earlier view, so views can be chained). ``functions`` maps names to
    ``(python_function, return_type)`` pairs registered as Arrow UDFs;
    ``sql_functions`` are ``CREATE TEMPORARY FUNCTION ... RETURN`` statements,
    which stay inside generated code and should be preferred.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, (fn, rtype) in (functions or {}).items():
        spark.udf.register(name, arrow_udf(fn, rtype))
    for ddl in sql_functions:
        spark.sql(ddl)
    return spark.sql(query)
