"""Jobs over the connection-pool snapshots: the labelled report and its views."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles, hostgroups
from fleetmetrics.schemas import POOL_COUNTERS, POOL_ENTRY, SCOPE
from fleetmetrics.sources.sinks import write_table, written
from fleetmetrics.sources.tables import load_tables, read_table
from fleetmetrics.sources.workdir import run_folder

PEAK_WINDOW_MS = 60000

REPORT_COLUMNS = ["instance", "scrape_id", "row_seq", "hostgroup", "srv_host", "srv_port", "status", *POOL_COUNTERS]
DECODE_ORDER = ["hostgroup", "srv_host", "srv_port", "status", *POOL_COUNTERS]


def gate_pool_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pool rows of cycles whose connect and pool stages succeeded."""
    t = load_tables(spark, root)
    return cycles.gated_pool_rows(t.conn_pool, t.scrape_log)


def label_pool_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct pool row with its hostgroup label, once per matching map row."""
    t = load_tables(spark, root)
    return hostgroups.label_rows(cycles.distinct_pool_rows(t.conn_pool), t.repl_hostgroups)


def has_null(columns: list[str]) -> Column:
    return reduce(or_, (F.col(c).isNull() for c in columns))


def decodable(rows: DataFrame) -> DataFrame:
    return rows.filter(cycles.first_null_column(DECODE_ORDER).isNull())


def report(rows: DataFrame, t) -> DataFrame:
    """Gated, decodable pool rows with the hostgroup replaced by its label."""
    labelled = hostgroups.label_rows(decodable(rows), t.repl_hostgroups, "_label", t.scrape_log)
    return labelled.withColumn("hostgroup", F.col("_label")).select(*REPORT_COLUMNS)


def pool_report(t) -> DataFrame:
    return report(cycles.gated_pool_rows(t.conn_pool, t.scrape_log), t)


def pool_stats_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled pool report of every completed pool stage, undecodable rows set aside.

    Writes the report (``report``) and the gated rows it leaves out for a NULL
    counter, with the first such column (``quarantine``), under ``out`` or a new
    folder under the checkpoint folder; returns the written report.
    """
    t = load_tables(spark, root)
    out = out or run_folder(spark, "pool-report")
    write_table(quarantined_report_rows(t), f"{out}/quarantine")
    return written(pool_report(t), f"{out}/report")


def quarantined_report_rows(t) -> DataFrame:
    """Gated pool rows the report sets aside, with the first NULL column in decode order.

    Repeated rows are copies, so the few with a NULL are picked in the scan, before any shuffle.
    """
    bad = t.conn_pool.withColumn("bad_column", cycles.first_null_column(DECODE_ORDER)).filter(has_null(DECODE_ORDER))
    return cycles.gated_pool_rows(bad, t.scrape_log)


def quarantine_pool_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct pool rows with a NULL field, naming the first one in decode order.

    Written as the quarantine table (to ``out`` or a new folder under the
    checkpoint folder); the written table is returned.
    """
    rows = cycles.distinct_pool_rows(read_table(spark, root, "conn_pool"))
    bad = rows.withColumn("bad_column", cycles.first_null_column(DECODE_ORDER)).filter(
        F.col("bad_column").isNotNull()
    )
    return written(bad, out or run_folder(spark, "pool-quarantine"))


def validated_pool_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = cycles.distinct_pool_rows(read_table(spark, root, "conn_pool"))
    return rows.dropna(how="any")


def latest_report(t) -> DataFrame:
    return report(cycles.latest_pool_rows(t.conn_pool, t.scrape_log), t)


def latest_pool_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The pool report of each instance's latest completed pool cycle."""
    return latest_report(load_tables(spark, root))


def shunned_backends(spark: SparkSession, root: str) -> DataFrame:
    rows = latest_report(load_tables(spark, root)).filter(F.col("status") != "ONLINE")
    return rows.select("instance", "hostgroup", "srv_host", "srv_port", "status", "scrape_id").distinct()


def hostgroup_server_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = latest_report(load_tables(spark, root))
    return rows.groupBy("instance", "hostgroup", "status").agg(
        F.count_distinct("srv_host", "srv_port").alias("backends")
    )


def latency_by_hostgroup(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst ping of ONLINE backends per label in the latest completed cycle."""
    rows = latest_report(load_tables(spark, root)).filter((F.col("status") == "ONLINE") & (F.col("Latency_us") > 0))
    once = rows.dropDuplicates(["instance", "hostgroup", "row_seq"])
    per = once.groupBy("instance", "scrape_id", "hostgroup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("Latency_us").alias("mean_latency_us"),
        F.max("Latency_us").alias("max_latency_us"),
    )
    backends = rows.groupBy("instance", "hostgroup").agg(F.count_distinct("srv_host", "srv_port").alias("backends"))
    return per.join(backends, ["instance", "hostgroup"]).select(
        "instance", "scrape_id", "hostgroup", "backends", "rows", "mean_latency_us", "max_latency_us"
    )


def _ratio(num, den):
    return F.when(den != 0, num / den).cast("double")


def conn_error_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    rows = cycles.latest_pool_rows(t.conn_pool, t.scrape_log)
    return rows.select(
        *SCOPE, "hostgroup", "srv_host", "srv_port", "status", "ConnOK", "ConnERR",
        _ratio(F.col("ConnERR"), F.col("ConnOK") + F.col("ConnERR")).alias("error_ratio"),
    )


def pool_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    rows = cycles.latest_pool_rows(t.conn_pool, t.scrape_log)
    return rows.select(
        *SCOPE, "hostgroup", "srv_host", "srv_port", "status", "ConnUsed", "ConnFree", "MaxConnUsed",
        _ratio(F.col("ConnUsed"), F.col("ConnUsed") + F.col("ConnFree")).alias("utilization"),
    )


# Running totals of a pool entry and the name of their growth per interval.
DELTA_COUNTERS = {
    "ConnOK": "conn_ok",
    "ConnERR": "conn_err",
    "Queries": "queries",
    "Bytes_data_sent": "bytes_sent",
    "Bytes_data_recv": "bytes_recv",
}


def counter_deltas(gated: DataFrame) -> DataFrame:
    """Growth of each entry's running totals between consecutive gated cycles.

    A smaller value than the previous one means the proxy restarted, and the value
    itself is the growth. The window partitions by entry, so a hot instance spreads
    over its backends.
    """
    w = Window.partitionBy(*POOL_ENTRY).orderBy("scrape_id")
    cols = [F.lag("scrape_id").over(w).alias("prev_scrape_id")]
    cols += [F.lag(c).over(w).alias(f"_p_{c}") for c in DELTA_COUNTERS]
    stepped = gated.select(*POOL_ENTRY, "scrape_id", *DELTA_COUNTERS, *cols).filter(
        F.col("prev_scrape_id").isNotNull()
    )

    def delta(c):
        cur, prev = F.col(c), F.col(f"_p_{c}")
        return F.when(cur < prev, cur).otherwise(cur - prev)

    return stepped.select(
        *POOL_ENTRY,
        "prev_scrape_id",
        "scrape_id",
        (F.col("scrape_id") - F.col("prev_scrape_id")).alias("interval_ms"),
        *[delta(c).alias(name) for c, name in DELTA_COUNTERS.items()],
    )


def pool_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return counter_deltas(cycles.gated_pool_rows(t.conn_pool, t.scrape_log))


def instance_query_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Queries per second each proxy routed, per completed pool cycle."""
    d = pool_counter_deltas(spark, root).filter(F.col("queries").isNotNull())
    out = d.groupBy(*SCOPE).agg(
        F.sum("queries").alias("queries"), (F.max("interval_ms") / F.lit(1000.0)).alias("seconds")
    )
    return out.withColumn("qps", (F.col("queries") / F.col("seconds")).cast("double"))


def hostgroup_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Queries and bytes per label and completed pool cycle, from backend growth."""
    t = load_tables(spark, root)
    deltas = counter_deltas(cycles.gated_pool_rows(t.conn_pool, t.scrape_log))
    lab = hostgroups.label_rows_weighted(deltas, t.repl_hostgroups, t.scrape_log)
    w = F.col("weight")
    return lab.groupBy(*SCOPE, F.col("label").alias("hostgroup")).agg(
        F.sum(w).alias("entries"),
        F.sum(F.col("queries") * w).alias("queries"),
        F.sum(F.col("bytes_sent") * w).alias("bytes_sent"),
        F.sum(F.col("bytes_recv") * w).alias("bytes_recv"),
    )


def backend_status_changes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    rows = cycles.gated_pool_rows(t.conn_pool, t.scrape_log)
    w = Window.partitionBy(*POOL_ENTRY).orderBy("scrape_id")
    stepped = rows.select(
        *POOL_ENTRY, "scrape_id", "status",
        F.lag("scrape_id").over(w).alias("prev_scrape_id"),
        F.lag("status").over(w).alias("prev_status"),
    )
    return stepped.filter(F.col("prev_scrape_id").isNotNull() & (F.col("status") != F.col("prev_status"))).select(
        *POOL_ENTRY, "prev_scrape_id", "scrape_id", "prev_status", "status"
    )


def server_connection_peaks(spark: SparkSession, root: str, window_ms: int = PEAK_WINDOW_MS) -> DataFrame:
    """The most connections that all proxies together held open to each database server.

    Proxies report at different moments, so each gives its greatest number per window, and a
    window's total adds these up. A cycle with an undecoded value doesn't count for its server.
    """
    t = load_tables(spark, root)
    server = ["srv_host", "srv_port"]
    open_now = F.col("ConnUsed") + F.col("ConnFree")
    per_cycle = cycles.gated_pool_rows(t.conn_pool, t.scrape_log).groupBy(*SCOPE, *server).agg(
        F.sum(open_now).alias("connections"), F.count_if(open_now.isNull()).alias("_unknown")
    ).filter(F.col("_unknown") == 0)
    per_proxy = per_cycle.groupBy(
        *server, "instance", cycles.window_start(F.col("scrape_id"), window_ms).alias("window_start")
    ).agg(F.max("connections").alias("connections"))
    totals = per_proxy.groupBy(*server, "window_start").agg(
        F.sum("connections").alias("connections"), F.count(F.lit(1)).alias("proxies")
    )
    # The greatest total, and of equal ones the earliest.
    best = F.max(F.struct("connections", (-F.col("window_start")).alias("_start"), "proxies")).alias("b")
    return totals.groupBy(*server).agg(best).select(
        *server, "b.connections", (-F.col("b._start")).alias("window_start"), "b.proxies"
    )
