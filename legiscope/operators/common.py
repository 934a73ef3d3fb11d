"""Small generic transforms shared by the pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select, rename and drop in one step: ``{output name: input column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in mapping.items()])


def update_where(df: DataFrame, condition: Column, values: dict[str, Column | object]) -> DataFrame:
    """A new frame where rows matching ``condition`` take ``values``; others are unchanged."""
    out = df
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        out = out.withColumn(name, F.when(condition, new).otherwise(F.col(name)))
    return out


def field_or_null(doc: Column | str, key: str) -> Column:
    """Lookup in a string map; a missing key or an empty string is NULL."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.nullif(F.try_element_at(c, F.lit(key)), F.lit(""))
