"""Keep a caller's columns out of an operator's way, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one struct ``row``, by number."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns) if c not in used]
    return df.select(*used, F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("row"))


def put_back(df: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """``columns``, the original ones in their order, then the new columns ``more``, which replace any of their names."""
    aside = df.schema["row"].dataType.names
    own = [(f"c{i}", c) for i, c in enumerate(columns) if c not in more]
    return df.select(*[F.col("row").getField(number).alias(c) if number in aside else F.col(c) for number, c in own], *more)
