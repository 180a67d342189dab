"""Jobs that publish metric samples, the current series and the text export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles, exposition, metrics
from fleetmetrics.operators.metrics import PREFIX
from fleetmetrics.plans import digests, pool
from fleetmetrics.schemas import CURRENT, DIGEST_GROUP, SAMPLES, SERIES
from fleetmetrics.sources.sinks import write_ordered_text, write_table, written
from fleetmetrics.sources.tables import load_tables
from fleetmetrics.sources.workdir import run_folder

DOWNSAMPLED_MS = 300000


def pool_samples(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Eight samples per labelled pool report row."""
    return metrics.pool_samples(pool.pool_report(load_tables(spark, root)), prefix)


def digest_samples(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Three samples per published top-query row."""
    top = digests.published_top(load_tables(spark, root))
    return metrics.digest_samples(top, prefix)


def health_samples(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """One up sample per collection cycle."""
    return metrics.health_samples(load_tables(spark, root).scrape_log, prefix)


def history_samples(t, prefix: str = PREFIX, names: list[str] | None = None) -> DataFrame:
    """Every sample of every completed stage, from bound tables ``t``.

    Each sample occurs once: pool samples are made distinct (a row matched twice
    under one label repeats them), top-query samples are one per cycle, rank and
    family, and up samples one per cycle, so the union needs no further shuffle.
    With ``names``, only samples of these metrics; tables that none of them needs are not read.
    """
    families = {
        "pool": (metrics.POOL_FAMILIES, lambda: metrics.pool_samples(pool.pool_report(t), prefix)),
        "digest": (metrics.DIGEST_FAMILIES, lambda: metrics.digest_samples(digests.published_top(t), prefix)),
        "up": ([metrics.UP_FAMILY], lambda: metrics.health_samples(t.scrape_log, prefix)),
    }
    if names is None:
        return metrics.union_samples(*(samples() for _, samples in families.values()))
    needed = [samples() for members, samples in families.values() if {f"{prefix}_{m[0]}" for m in members} & set(names)]
    return metrics.union_samples(*needed or [families["up"][1]()]).filter(F.col("metric").isin(list(names)))


def downsampled_samples(
    spark: SparkSession, root: str, prefix: str = PREFIX, window_ms: int = DOWNSAMPLED_MS, out: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """One row per series and time window: number, range, mean and last of its values.

    Written as a table partitioned by instance; the written table is returned. With
    ``earlier``, such a table made from other cycles, the two are merged, so a store grows by
    its new cycles alone. A cycle must not be in both.
    """
    summaries = metrics.window_summaries(history_samples(load_tables(spark, root), prefix), window_ms)
    if earlier is not None:
        summaries = metrics.merge_summaries(earlier, summaries)
    return written(summaries, out or run_folder(spark, "downsampled"))


def _written(spark: SparkSession, df: DataFrame, out: str, schema) -> DataFrame:
    write_table(df, out)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def samples_history(spark: SparkSession, root: str, prefix: str = PREFIX, out: str | None = None) -> DataFrame:
    """The union of pool, digest and up samples over the whole history.

    Written as the samples table partitioned by instance (to ``out``, or a new
    folder under the checkpoint folder); the written table is returned.
    """
    samples = history_samples(load_tables(spark, root), prefix)
    return _written(spark, samples, out or run_folder(spark, "samples"), SAMPLES)


def current_series(t, prefix: str = PREFIX) -> DataFrame:
    return metrics.latest_gauges(history_samples(t, prefix))


def current_metrics(spark: SparkSession, root: str, prefix: str = PREFIX, out: str | None = None) -> DataFrame:
    """The latest value of every series ever published, with its last cycle.

    Written as the current-series table partitioned by instance; a series keeps
    its last value after it stops being published.
    """
    current = current_series(load_tables(spark, root), prefix)
    return _written(spark, current, out or run_folder(spark, "current"), CURRENT)


def exposition_export(spark: SparkSession, root: str, prefix: str = PREFIX, out: str | None = None) -> DataFrame:
    """Help, type and sample lines of the current series, per instance and family.

    The lines are also written as text files, one folder per instance, in order.
    """
    current = current_metrics(spark, root, prefix)
    lines = exposition.exposition_lines(current, metrics.metric_catalog(spark, prefix), prefix)
    write_ordered_text(lines, out or run_folder(spark, "exposition"), exposition.LINE_ORDER)
    return lines


def stale_series(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Current series older than their instance's last completed stage of that family."""
    t = load_tables(spark, root)
    current = current_series(t, prefix).withColumn("_family", metrics.family_of(F.col("metric"), prefix))
    pool_ref = cycles.latest_cycle(cycles.pool_cycles(t.scrape_log)).select(
        "instance", F.lit("pool").alias("_family"), F.col("scrape_id").alias("reference_scrape_id")
    )
    digest_ref = cycles.latest_cycle(cycles.digest_cycles(t.scrape_log)).select(
        "instance", F.lit("digest").alias("_family"), F.col("scrape_id").alias("reference_scrape_id")
    )
    refs = pool_ref.unionByName(digest_ref)
    return (
        current.join(refs, ["instance", "_family"])
        .filter(F.col("last_scrape_id") < F.col("reference_scrape_id"))
        .select(*SERIES, "value", "last_scrape_id", "reference_scrape_id")
    )


def series_cardinality(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Current series per instance and family, with the bytes their labels take."""
    current = current_metrics(spark, root, prefix)
    label_bytes = sum(F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in metrics.LABEL_COLUMNS)
    return current.groupBy("instance", "metric").agg(
        F.count(F.lit(1)).alias("series"), F.sum(label_bytes).cast("bigint").alias("label_bytes")
    )


def digest_series_churn(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-ten groups ever published per instance, against one cycle's ten."""
    top = digests.published_top(load_tables(spark, root))
    per_cycle = top.groupBy("instance", "scrape_id").agg(F.count(F.lit(1)).alias("n"))
    cyc = per_cycle.groupBy("instance").agg(
        F.count(F.lit(1)).alias("cycles"), F.max("n").cast("bigint").alias("max_per_cycle")
    )
    ever = top.select("instance", *DIGEST_GROUP).distinct().groupBy("instance").agg(
        F.count(F.lit(1)).alias("groups_ever")
    )
    return ever.join(cyc, "instance").select("instance", "groups_ever", "cycles", "max_per_cycle")
