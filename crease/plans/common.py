"""Helpers shared by the reports: ranking, season filters and output casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def for_season(df: DataFrame, season: int | None) -> DataFrame:
    """Restrict to one season, or leave all seasons when ``season`` is None.

    Applied to the fact before aggregating, so a written fact partitioned by
    season is pruned to one folder.
    """
    if season is None:
        return df
    return df.where(F.col("season") == F.lit(season).cast("smallint"))


def rank_desc(df: DataFrame, within: list[str], value: str, out: str,
              max_rank: int | None = None) -> DataFrame:
    """Add ``out`` = SQL ``rank()`` of ``value`` descending within ``within``.

    Equal values share a rank and the next rank skips (1, 1, 3); nulls rank
    last.  ``df`` holds totals (one row per player and season, say), so the
    balls are read once and only those rows are sorted.  ``max_rank`` keeps
    rows ranked at or above it (ties at the cut kept); Spark then drops the
    others before the shuffle.
    """
    w = Window.partitionBy(*within).orderBy(F.col(value).desc_nulls_last())
    ranked = df.withColumn(out, F.rank().over(w))
    return ranked if max_rank is None else ranked.where(F.col(out) <= max_rank)


def doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the library's output type."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name)
                       if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                       for f in df.schema.fields])


def top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (a global top-k, planned as one).

    ``orderBy().limit()`` runs as TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n)
