"""Balls are dealt out in tasks that do not grow with their number."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import facts
from crease.warehouse import Warehouse


def test_distinct_balls_come_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(facts, "BALLS_AT_ONCE", 1000, raising=False)
    balls = spark.range(20_000).select(
        F.expr("id div 100").alias("match_id"), F.lit(1).alias("inning"), F.expr("id % 100 div 6").alias("over_num"),
        F.expr("id % 100 % 6").alias("ball_num"))
    rows = Warehouse(fact_deliveries=balls.union(balls)).distinct_balls()
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000
    assert max(sizes) <= 2500
