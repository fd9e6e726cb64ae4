"""Plain sinks: a Parquet folder replaced as a whole, and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace a table's contents with ``df``; returns the number of rows written.

    ``df`` must not read from ``path`` itself; cut such lineage first with
    ``checkpoint()``.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def export_json(df: DataFrame, path: str) -> int:
    """Write a report as JSON records with null fields kept; returns the record count."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.text(path).count()
