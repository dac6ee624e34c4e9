"""Applying a declared schema to text columns, flagging what does not fit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        t = F.upper(F.trim(text))
        return F.when(t == "TRUE", F.lit(True)).when(t == "FALSE", F.lit(False))
    return F.trim(text).try_cast(dtype)


def conform_schema(df: DataFrame, schema: T.StructType, nullable: Iterable[str] = ()) -> DataFrame:
    """Typed columns from text columns plus ``violations``, the count of fields that do not fit.

    A field violates the schema when its text does not convert to the declared
    type (the column is then null) or when it is null or empty although the
    field is not nullable. Empty text in a nullable field reads as null.
    """
    allowed = set(nullable)
    typed, checks = [], []
    for field in schema.fields:
        text = F.col(field.name).cast("string")
        empty = text.isNull() | (text == "")
        value = F.when(empty, F.lit(None).cast(field.dataType)).otherwise(_typed(text, field.dataType))
        typed.append(value.alias(field.name))
        bad_type = ~empty & value.isNull()
        bad_null = empty if field.name not in allowed else F.lit(False)
        checks.append(F.when(bad_type | bad_null, 1).otherwise(0))
    violations = checks[0]
    for c in checks[1:]:
        violations = violations + c
    return df.select(*typed, violations.cast("int").alias("violations"))
