"""Streaming jobs: outcome rows arrive in two deliveries, the second holding older
cycles and repeated rows, with a restart between them; the final tables must equal
the batch jobs over the whole history."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fleetmetrics.operators.cycles import cycle_spans
from fleetmetrics.plans import digests, health, metrics, pool
from fleetmetrics.plans import streams as stream_jobs
from fleetmetrics.schemas import CURRENT, SAMPLES, SERIES, TABLES
from fleetmetrics.sources.tables import append_by_day, read_spans, read_table
from fleetmetrics.streaming import jobs
from tests.comparing import rows_of
from tests.histories import backend, cycles, stored


@pytest.fixture()
def split_history(spark, data_dir, tmp_path_factory):
    """A copy of the smallest history whose outcome log is delivered in two files.

    The first file holds cycles with an even scrape_id, the second the odd ones
    plus a copy of every tenth outcome row, so it brings late, older cycles and
    repeats.
    """
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path_factory.mktemp("history"))
    for name in TABLES:
        if name != "scrape_log":
            shutil.copy(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    log = spark.read.parquet(f"{src}/scrape_log.parquet")
    first = log.filter(F.col("scrape_id") % 2 == 0)
    second = log.filter(F.col("scrape_id") % 2 == 1).unionByName(log.filter(F.col("scrape_id") % 10 == 0))
    staging = str(tmp_path_factory.mktemp("staging"))
    first.coalesce(1).write.parquet(f"{staging}/first")
    second.coalesce(1).write.parquet(f"{staging}/second")
    os.makedirs(f"{root}/scrape_log.parquet")

    def deliver(part):
        [name] = [f for f in os.listdir(f"{staging}/{part}") if f.endswith(".parquet")]
        shutil.copy(f"{staging}/{part}/{name}", f"{root}/scrape_log.parquet/{part}.parquet")

    return root, deliver


def _two_deliveries(start, deliver):
    deliver("first")
    query = start()
    query.awaitTermination()
    assert query.exception() is None
    deliver("second")
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_samples_and_latest_gauges_survive_restart_and_late_cycles(spark, split_history, tmp_path):
    root, deliver = split_history
    out = str(tmp_path)

    def start():
        q = jobs.run_samples(spark, root, f"{out}/samples", f"{out}/ck-samples", once=True)
        q.awaitTermination()
        return jobs.run_latest_gauges(spark, f"{out}/samples", f"{out}/current", f"{out}/ck-current", once=True)

    _two_deliveries(start, deliver)

    appended = jobs.read_appended(spark, f"{out}/samples", SAMPLES).distinct()
    batch = metrics.samples_history(spark, root).distinct()
    assert rows_of(appended, batch.columns) == rows_of(batch, batch.columns)

    current = jobs.read_changes(spark, f"{out}/current", CURRENT, SERIES)
    expected = metrics.current_metrics(spark, root)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)


@pytest.mark.parametrize("compact_every", [0, 1])
def test_instance_health_counts_each_cycle_once(spark, split_history, tmp_path, compact_every):
    root, deliver = split_history
    out = str(tmp_path)

    def start():
        return jobs.run_instance_health(
            spark, root, f"{out}/h", f"{out}/ck", once=True, max_files_per_trigger=1, compact_every=compact_every
        )

    _two_deliveries(start, deliver)
    got = jobs.read_changes(spark, f"{out}/h", jobs.HEALTH, ["instance"])
    want = health.instance_health_summary(spark, root)
    assert rows_of(got, want.columns) == rows_of(want, want.columns)
    assert os.path.isdir(f"{out}/h-compacted") == bool(compact_every)


def test_batches_read_only_the_days_of_their_cycles(spark, tmp_path):
    day, hour = 86_400_000, 3_600_000
    old, new = [5 * day + 7], [9 * day - 2, 9 * day + 1, 9 * day + hour]
    between = [5 * day + 2 * hour, 7 * day, 9 * day + 3 * hour]
    plain = stored(spark, str(tmp_path / "plain"), scrape_log=cycles(*old, *between, *new), conn_pool=[backend(i, "ONLINE") for i in old + between + new])
    divided = str(tmp_path / "divided")
    for name in ("conn_pool", "query_digests"):
        append_by_day(read_table(spark, plain, name), divided, name)
    for name in ("repl_hostgroups", "exporter_config"):
        shutil.copytree(f"{plain}/{name}.parquet", f"{divided}/{name}.parquet")
    outcomes = read_table(spark, plain, "scrape_log").filter(F.col("scrape_id").isin(old + new))
    assert cycle_spans(outcomes) == [(old[0], old[0]), (new[0], new[-1])]
    assert cycle_spans(outcomes, most=1) == [(old[0], new[-1])]
    for root in (plain, divided):
        rows = jobs.batch_tables(root, outcomes).conn_pool
        assert rows.columns == TABLES["conn_pool"].fieldNames()
        assert sorted(r.scrape_id for r in rows.collect()) == sorted(old + new)
    days = {file.split("/day=")[1][:10] for file in rows.inputFiles()}
    assert days == {"1970-01-06", "1970-01-09", "1970-01-10"}
    assert read_table(spark, divided, "conn_pool").count() == 7
    # A day without snapshots.
    assert read_spans(spark, divided, "conn_pool", [(2 * day, 2 * day + 5)]).isEmpty()
    assert jobs.batch_tables(divided, outcomes.limit(0)) is None


def test_up_samples_equal_the_batch_job(spark, data_dir):
    got, want = stream_jobs.stream_health_samples(spark, f"{data_dir}/odd"), metrics.health_samples(spark, f"{data_dir}/odd")
    assert rows_of(got, want.columns) == rows_of(want, want.columns)


def test_exporter_goes_on_where_it_stopped(spark, split_history, tmp_path):
    root, deliver = split_history
    for part in ("first", "second"):
        deliver(part)
        lines = stream_jobs.fleet_exporter_run(spark, root, out=str(tmp_path))
        want = metrics.exposition_export(spark, root)
        assert rows_of(lines, want.columns) == rows_of(want, want.columns)
    exported = spark.read.text(f"{tmp_path}/exposition").select("instance", F.col("value").alias("line"))
    assert rows_of(exported, ["instance", "line"]) == rows_of(want, ["instance", "line"])


def test_exporter_run_export_matches_batch_export(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = stream_jobs.fleet_exporter_run(spark, root)
    want = metrics.exposition_export(spark, root)
    assert rows_of(got, want.columns) == rows_of(want, want.columns)


def test_pool_report_and_top_queries_per_arriving_cycle(spark, split_history, tmp_path):
    root, deliver = split_history
    out = str(tmp_path)

    def start():
        q = jobs.run_pool_report(spark, root, f"{out}/report", f"{out}/ck-report", f"{out}/quarantine", once=True)
        q.awaitTermination()
        return jobs.run_digest_top(spark, root, f"{out}/top", f"{out}/ck-top", once=True)

    _two_deliveries(start, deliver)

    batch_report = pool.pool_stats_report(spark, root)
    report = jobs.read_appended(spark, f"{out}/report", batch_report.schema)
    assert rows_of(report, batch_report.columns) == rows_of(batch_report, batch_report.columns)

    batch_top = digests.digest_top_queries(spark, root)
    top = jobs.read_appended(spark, f"{out}/top", batch_top.schema)
    assert rows_of(top, batch_top.columns) == rows_of(batch_top, batch_top.columns)

    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.filter(F.col("bad_column").isNull()).count() == 0


def test_streams_start_before_any_cycle_arrives(spark, data_dir, tmp_path):
    """Live streams start on an empty outcome folder and pick cycles up once they land."""
    src = f"{data_dir}/sf0.001"
    root = tmp_path / "history"
    root.mkdir()
    for name in TABLES:
        if name != "scrape_log":
            shutil.copy(f"{src}/{name}.parquet", root / f"{name}.parquet")
    (root / "scrape_log.parquet").mkdir()
    out = str(tmp_path / "out")
    samples = jobs.run_samples(spark, str(root), f"{out}/samples", f"{out}/ck-samples")
    gauges = jobs.run_latest_gauges(spark, f"{out}/samples", f"{out}/current", f"{out}/ck-current")
    try:
        assert jobs.read_appended(spark, f"{out}/samples", SAMPLES).count() == 0
        spark.read.parquet(f"{src}/scrape_log.parquet").coalesce(1).write.mode("overwrite").parquet(
            str(tmp_path / "staged")
        )
        [name] = [f for f in os.listdir(tmp_path / "staged") if f.endswith(".parquet")]
        shutil.copy(tmp_path / "staged" / name, root / "scrape_log.parquet" / "part-0.parquet")
        samples.processAllAvailable()
        gauges.processAllAvailable()
    finally:
        samples.stop()
        gauges.stop()
    current = jobs.read_changes(spark, f"{out}/current", CURRENT, SERIES)
    expected = metrics.current_metrics(spark, src)
    assert rows_of(current, expected.columns) == rows_of(expected, expected.columns)
