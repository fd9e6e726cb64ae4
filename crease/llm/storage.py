"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from crease.session import checkpoint_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of so many rows, for the rest of the session.

    Spark's default of 10,000 rows can be tens of megabytes of text, which
    every worker and its executor hold several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def stored(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """Write df as Parquet to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs later steps only a reread.
    If tidy, what was shuffled for df goes as soon as it is written.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true" if tidy else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(*used: str) -> Callable:
    """For a function from documents to documents that works on these columns.

    All others go through it under neutral names, so they clash with none that
    it adds on the way, and come back as they were.
    """
    def shield(operate: Callable) -> Callable:
        @wraps(operate)
        def shielded(docs: DataFrame, *args, **options) -> DataFrame:
            names = {c: f"__kept_{i}" for i, c in enumerate(docs.columns) if c not in used}
            out = operate(docs.withColumnsRenamed(names), *args, **options)
            return out.withColumnsRenamed({new: old for old, new in names.items()}).select(*docs.columns)
        return shielded
    return shield
