"""Merging cycles into the latest-values table in any order, or twice, gives one table."""

from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.plans import digests
from fleetmetrics.sources.tables import load_tables
from tests.comparing import rows_of


def test_merge_order_and_repeats_do_not_matter(spark, data_dir):
    root = f"{data_dir}/odd"
    t = load_tables(spark, root)
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log)
    split = rows.agg(F.percentile_approx("scrape_id", 0.5)).first()[0]
    early, late = rows.filter(F.col("scrape_id") <= split), rows.filter(F.col("scrape_id") > split)
    empty = digests.digest_latest_values(rows.limit(0))

    forward = digests.merge_digest_cycles(digests.merge_digest_cycles(empty, early), late)
    backward = digests.merge_digest_cycles(digests.merge_digest_cycles(empty, late), early)
    twice = digests.merge_digest_cycles(forward, late)
    want = digests.digest_latest_upsert(spark, root)
    cols = want.columns
    assert rows_of(forward, cols) == rows_of(want, cols)
    assert rows_of(backward, cols) == rows_of(want, cols)
    assert rows_of(twice, cols) == rows_of(want, cols)


def test_runs_merge_into_the_stored_table(spark, data_dir, scratch):
    whole = digests.digest_latest_upsert(spark, f"{data_dir}/sf0.001")
    t = load_tables(spark, f"{data_dir}/sf0.001")
    split = t.scrape_log.agg(F.percentile_approx("scrape_id", 0.5)).first()[0]
    halves = {"newer": F.col("scrape_id") > split, "older": F.col("scrape_id") <= split}
    for name, part in halves.items():
        for table in ("scrape_log", "conn_pool", "query_digests", "repl_hostgroups", "exporter_config"):
            rows = getattr(t, table)
            rows = rows.filter(part) if table in ("scrape_log", "query_digests") else rows
            rows.write.parquet(f"{scratch}/{name}/{table}.parquet")
    for order in (["newer", "older", "newer"], ["older", "newer"]):
        for name in order:
            got = digests.digest_latest_upsert(spark, f"{scratch}/{name}", out=f"{scratch}/{order[0]}-first")
        assert rows_of(got, whole.columns) == rows_of(whole, whole.columns)
