"""Plans of jobs over large snapshot tables: what a task has to hold."""

import pytest
from pyspark.sql import functions as F

from fleetmetrics import schemas
from fleetmetrics.operators import cycles
from fleetmetrics.plans import digests


@pytest.mark.parametrize("name, distinct", [("query_digests", cycles.distinct_digest_rows), ("conn_pool", cycles.distinct_pool_rows)])
def test_repeated_rows_are_only_looked_for_within_their_cycles(spark, name, distinct):
    plan = distinct(spark.createDataFrame([], schemas.TABLES[name]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # steps stand in reverse order


def test_a_longer_history_gives_more_tasks_instead_of_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(cycles, "TASK_ROWS", 100)
    for hours in (10, 40):
        rows = spark.range(100 * hours).selectExpr("'proxy' AS instance", "id DIV 10 AS scrape_id")
        sizes = cycles.by_cycle(rows).rdd.glom().map(len).collect()
        assert len(sizes) == hours and max(sizes) < 300


@pytest.mark.parametrize("job", ["validated_digest_rows", "label_digest_rows"])
def test_digest_jobs_spread_a_longer_history_over_more_tasks(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(cycles, "TASK_ROWS", 100)
    columns = [F.lit("1").cast(f.dataType).alias(f.name) for f in schemas.TABLES["query_digests"] if f.name != "scrape_id"]
    spark.range(2000).select(F.col("id").alias("scrape_id"), *columns).write.parquet(f"{scratch}/query_digests.parquet")
    for name in ("repl_hostgroups", "conn_pool", "scrape_log", "exporter_config"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert getattr(digests, job)(spark, scratch).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("job", ["validated_digest_rows", "label_digest_rows"])
def test_digest_jobs_write_rows_straight_to_their_partitions(spark, scratch, monkeypatch, job):
    """With more partitions, every task would hold all rows of its input to sort them."""
    monkeypatch.setattr(cycles, "TASK_ROWS", 5)
    columns = [F.lit("1").cast(f.dataType).alias(f.name) for f in schemas.TABLES["query_digests"] if f.name != "scrape_id"]
    spark.range(2000).select(F.col("id").alias("scrape_id"), *columns).write.parquet(f"{scratch}/query_digests.parquet")
    for name in ("repl_hostgroups", "conn_pool", "scrape_log", "exporter_config"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    rows = getattr(digests, job)(spark, scratch)
    assert rows.count() == 2000 and rows.rdd.getNumPartitions() == 200
