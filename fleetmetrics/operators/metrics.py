"""Metric families, samples and the current value of every series.

A sample is one published value: ``instance, scrape_id, row_seq, metric``, the
seven label columns and ``value``. Pool report rows give eight samples each,
top-query rows three and every collection cycle one ``up`` sample. A series is
``instance``, ``metric`` and the labels; its current value is the sample with
the greatest ``(scrape_id, row_seq)``. Series never expire.

Samples of one row come from a single ``unpivot``, so Spark scans and labels the
row once and expands it in one ``Expand`` step instead of unioning eight scans.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators.cycles import window_start
from fleetmetrics.schemas import LABELS, SAMPLES, SERIES

# Default metric name prefix of every family.
PREFIX = "proxysql"

POOL_LABELS = ["hostgroup", "srv_host", "srv_port", "status"]
DIGEST_LABELS = ["hostgroup", "schemaname", "digest", "digest_text"]

# Family suffix, source column and help text of the eight pool families.
POOL_FAMILIES = [
    ("conn_error", "ConnERR", "Connection attempts to the backend that failed since the proxy started."),
    ("conn_ok", "ConnOK", "Connection attempts to the backend that succeeded since the proxy started."),
    ("conn_used", "ConnUsed", "Connections to the backend in use now."),
    ("conn_free", "ConnFree", "Connections to the backend idle in the pool now."),
    ("queries", "Queries", "Queries routed to the backend since the proxy started."),
    ("sent_bytes", "Bytes_data_sent", "Payload bytes sent to the backend since the proxy started."),
    ("recv_bytes", "Bytes_data_recv", "Payload bytes received from the backend since the proxy started."),
    ("latency_ns", "Latency_us", "Last ping time of the backend, in microseconds despite the name."),
]

# Family suffix, source column and help text of the three digest families.
DIGEST_FAMILIES = [
    ("query_count_total", "count_star", "Executions of the query shape group since the proxy started."),
    ("query_min_time", "min_time", "Fastest execution of the query shape group, in microseconds."),
    ("query_max_time", "max_time", "Slowest execution of the query shape group, in microseconds."),
]

UP_FAMILY = ("up", "Whether the last collection cycle of the exporter succeeded in all three stages.")


def metric_catalog(spark: SparkSession, prefix: str = PREFIX) -> DataFrame:
    """The twelve families: ``metric, type, help, label_names`` (names sorted)."""
    rows = [(f"{prefix}_{name}", "gauge", text, sorted(POOL_LABELS)) for name, _, text in POOL_FAMILIES]
    rows += [(f"{prefix}_{name}", "gauge", text, sorted(DIGEST_LABELS)) for name, _, text in DIGEST_FAMILIES]
    rows.append((f"{prefix}_{UP_FAMILY[0]}", "gauge", UP_FAMILY[1], []))
    return spark.createDataFrame(rows, "metric string, type string, help string, label_names array<string>")


def _unpivot(rows: DataFrame, families, labels: dict, row_seq, prefix: str) -> DataFrame:
    values = [F.col(src).cast("double").alias(f"{prefix}_{name}") for name, src, _ in families]
    ids = [F.col("instance"), F.col("scrape_id"), row_seq.alias("row_seq")]
    ids += [expr.alias(name) for name, expr in labels.items()]
    wide = rows.select(*ids, *values)
    long = wide.unpivot(
        ["instance", "scrape_id", "row_seq", *labels], [f"{prefix}_{name}" for name, _, _ in families], "metric", "value"
    )
    return long


def pool_samples(report: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Eight samples per pool report row; identical rows count once.

    Repeats are removed before a row becomes eight samples.
    """
    labels = {
        "hostgroup": F.col("hostgroup"),
        "srv_host": F.col("srv_host"),
        "srv_port": F.col("srv_port").cast("string"),
        "status": F.col("status"),
    }
    used = dict.fromkeys(["instance", "scrape_id", "row_seq", *labels, *(src for _, src, _ in POOL_FAMILIES)])
    out = _unpivot(report.select(*used).distinct(), POOL_FAMILIES, labels, F.col("row_seq"), prefix)
    return out.select("instance", "scrape_id", "row_seq", "metric", *POOL_LABELS, "value")


def digest_samples(top: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Three samples per published top-query row, ``row_seq`` its rank."""
    labels = {name: F.col(name) for name in DIGEST_LABELS}
    out = _unpivot(top, DIGEST_FAMILIES, labels, F.col("rank"), prefix)
    return out.select("instance", "scrape_id", "row_seq", "metric", *DIGEST_LABELS, "value")


def health_samples(outcomes: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """One ``up`` sample per distinct cycle of the outcome log."""
    ok = F.coalesce(F.col("connect_ok"), F.lit(False)) & F.coalesce(F.col("pool_ok"), F.lit(False))
    ok = ok & F.coalesce(F.col("digest_ok"), F.lit(False))
    return outcomes.dropDuplicates(["instance", "scrape_id"]).select(
        "instance",
        "scrape_id",
        F.lit(0).cast("bigint").alias("row_seq"),
        F.lit(f"{prefix}_{UP_FAMILY[0]}").alias("metric"),
        F.when(ok, 1.0).otherwise(0.0).alias("value"),
    )


def as_samples(df: DataFrame) -> DataFrame:
    """Conform to the sample schema: missing labels become NULL, column order fixed."""
    cols = []
    for field in SAMPLES.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_samples(*parts: DataFrame) -> DataFrame:
    """All families as one sample table (labels a family lacks are NULL)."""
    out = as_samples(parts[0])
    for part in parts[1:]:
        out = out.unionByName(as_samples(part))
    return out


def latest_gauges(samples: DataFrame) -> DataFrame:
    """The current value of every series: the sample with the greatest ``(scrape_id, row_seq)``.

    Order-free and unaffected by replayed samples, so it serves batch and
    streaming alike. One shuffle on the series key, after a partial aggregate.
    """
    # One number orders both; a struct would make Spark sort the samples instead of hashing them.
    order = F.col("scrape_id").cast("decimal(19,0)") * F.lit(Decimal(10**19)) + F.col("row_seq")
    return samples.groupBy(*SERIES).agg(
        F.max_by("value", order).alias("value"), F.max("scrape_id").alias("last_scrape_id")
    ).select(*SERIES, "value", "last_scrape_id")


def values_per_cycle(samples: DataFrame) -> DataFrame:
    """``SERIES, scrape_id, value``: the one value a series keeps from each cycle.

    A later row of the cycle overwrites an earlier one, so the greatest ``row_seq`` counts.
    """
    return samples.groupBy(*SERIES, "scrape_id").agg(F.max_by("value", "row_seq").alias("value"))


def _summary(count, low, high, total, last) -> list:
    """Aggregates of a window: each is a function of partial results of its own kind."""
    return [
        F.sum(count).alias("samples"), F.min(low).alias("min_value"), F.max(high).alias("max_value"),
        (F.sum(total) / F.sum(count)).alias("mean_value"),
        F.max_by(last, "last_scrape_id").alias("last_value"), F.max("last_scrape_id").alias("last_scrape_id"),
    ]


def window_summaries(samples: DataFrame, window_ms: int) -> DataFrame:
    """Each series reduced to one row per window of ``window_ms``.

    Samples are dealt by series and window once; both aggregates then run where they are.
    """
    started = samples.withColumn("window_start", window_start(F.col("scrape_id"), window_ms))
    dealt = started.repartition(*SERIES, "window_start")
    once = dealt.groupBy(*SERIES, "window_start", F.col("scrape_id").alias("last_scrape_id")).agg(
        F.max_by("value", "row_seq").alias("value")
    )
    value = F.col("value")
    return once.groupBy(*SERIES, "window_start").agg(*_summary(F.lit(1), value, value, value, value))


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The summaries of all cycles from those of two separate sets of cycles, in any order."""
    both = earlier.unionByName(later)
    total = F.col("mean_value") * F.col("samples")
    merged = _summary(F.col("samples"), F.col("min_value"), F.col("max_value"), total, F.col("last_value"))
    return both.groupBy(*SERIES, "window_start").agg(*merged)


def family_of(metric_col, prefix: str = PREFIX):
    """'pool', 'digest' or 'up' for a metric name column."""
    pool = [f"{prefix}_{n}" for n, _, _ in POOL_FAMILIES]
    digest = [f"{prefix}_{n}" for n, _, _ in DIGEST_FAMILIES]
    return (
        F.when(metric_col.isin(pool), F.lit("pool"))
        .when(metric_col.isin(digest), F.lit("digest"))
        .otherwise(F.lit("up"))
    )


LABEL_COLUMNS = LABELS
