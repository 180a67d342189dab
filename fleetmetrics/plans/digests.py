"""Jobs over the query-digest snapshots: filters, rollups, top queries and activity."""

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import fold_ascii, like_pattern
from fleetmetrics.operators import cycles, digests, hostgroups
from fleetmetrics.plans.config import invalid_settings, parse_config
from fleetmetrics.schemas import DIGEST_ENTRY, SCOPE
from fleetmetrics.sources.sinks import write_table, written
from fleetmetrics.sources.tables import load_tables, read_table
from fleetmetrics.sources.workdir import run_folder

# The fixed fleet-wide setting of the pattern jobs: shapes that read or update,
# leaving out locking reads.
FLEET_INCLUDE = ["select%", "update%"]
FLEET_EXCLUDE = ["%for update"]
TOP_K = 10


def gate_digests_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct digest rows of cycles whose connect, pool and digest stages succeeded."""
    t = load_tables(spark, root)
    return cycles.gated_digest_rows(t.query_digests, t.scrape_log)


def label_digest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct digest row with its hostgroup label, once per matching map row."""
    t = load_tables(spark, root)
    rows = cycles.distinct_digest_rows(t.query_digests)
    return hostgroups.label_rows(rows, t.repl_hostgroups)


def include_patterns(spark: SparkSession, root: str, patterns=tuple(FLEET_INCLUDE)) -> DataFrame:
    rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    return digests.include_patterns(rows, list(patterns))


def exclude_patterns(spark: SparkSession, root: str, patterns=tuple(FLEET_EXCLUDE)) -> DataFrame:
    rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    return digests.exclude_patterns(rows, list(patterns))


def filter_digests(
    spark: SparkSession, root: str, include=tuple(FLEET_INCLUDE), exclude=tuple(FLEET_EXCLUDE)
) -> DataFrame:
    rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    return digests.filter_digests(rows, list(include), list(exclude))


def _labelled_gated(t) -> DataFrame:
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log)
    return hostgroups.label_rows_weighted(rows, t.repl_hostgroups, t.scrape_log)


def digest_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, gated rows merged by label, schema, digest and text; no patterns."""
    t = load_tables(spark, root)
    return digests.rollup(_labelled_gated(t)).select(*SCOPE, *digests.GROUP, *digests.VALUES, "members")


def ranked_top_queries(t, k: int = TOP_K, by_member: bool = False, include=None, exclude=None) -> DataFrame:
    """Ranked groups of every completed digest cycle, set-aside rows included.

    With ``include``/``exclude`` given, those lists apply to every instance;
    otherwise each instance's own exporter settings do.
    """
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log)
    if include is not None or exclude is not None:
        rows = digests.filter_digests(rows, list(include or []), list(exclude or []))
    groups = digests.rollup(hostgroups.label_rows_weighted(rows, t.repl_hostgroups, t.scrape_log), with_sort_count=by_member)
    if include is None and exclude is None:
        groups = digests.filter_by_config(groups, parse_config(t.exporter_config))
    return digests.top_k(groups, k, by="sort_count" if by_member else "count_star")


def published_top(t, by_member=False, include=None, exclude=None, k=TOP_K) -> DataFrame:
    ranked = ranked_top_queries(t, k, by_member, include, exclude)
    cols = digests.TOP_COLUMNS + (["sort_count"] if by_member else [])
    return digests.publishable(ranked).select(*cols)


def digest_top_queries(spark: SparkSession, root: str, k: int = TOP_K, out: str | None = None) -> DataFrame:
    """Per completed digest cycle, the k most executed shape groups after the
    instance's own include and exclude settings, labelled by replication hostgroup.

    Writes, under ``out`` (or a new folder under the checkpoint folder), the
    top-queries table (``top``), the ranked groups set aside because a value is
    NULL (``set_aside``) and the exporters whose settings do not parse
    (``invalid_settings``); returns the written top-queries table.
    """
    t = load_tables(spark, root)
    out = out or run_folder(spark, "top-queries")
    ranked = ranked_top_queries(t, k).persist()
    top = digests.publishable(ranked).select(*digests.TOP_COLUMNS)
    try:
        write_table(top, f"{out}/top")
        write_table(digests.set_aside(ranked).select(*digests.TOP_COLUMNS), f"{out}/set_aside")
    finally:
        ranked.unpersist()
    invalid_settings(spark, root).write.mode("overwrite").parquet(f"{out}/invalid_settings")
    return spark.read.schema(top.schema).parquet(f"{out}/top").select(*digests.TOP_COLUMNS)


def digest_top_queries_by_member(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """As ``digest_top_queries``, ranked by one member row's count (see ``rollup``)."""
    return published_top(load_tables(spark, root), by_member=True, k=k)


def top_digests(spark: SparkSession, root: str, include=tuple(FLEET_INCLUDE), exclude=tuple(FLEET_EXCLUDE), k=TOP_K):
    """The top k with one fixed pattern setting for every instance."""
    return published_top(load_tables(spark, root), include=include, exclude=exclude, k=k)


def top_digests_by_member(
    spark: SparkSession, root: str, include=tuple(FLEET_INCLUDE), exclude=tuple(FLEET_EXCLUDE), k=TOP_K
):
    return published_top(load_tables(spark, root), by_member=True, include=include, exclude=exclude, k=k)


def set_aside_top_queries(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Ranked groups held back from the top queries because a value is NULL."""
    return digests.set_aside(ranked_top_queries(load_tables(spark, root), k)).select(*digests.TOP_COLUMNS)


def current_top_digests(spark: SparkSession, root: str) -> DataFrame:
    """The top ten each exporter publishes now: its latest completed digest cycle only.

    A cycle's ranking depends only on its own rows, so the outcome log is cut to
    each instance's latest completed cycle first and only those snapshots are read
    past the gate and ranked.
    """
    t = load_tables(spark, root)
    latest = cycles.latest_cycle(cycles.digest_cycles(t.scrape_log))
    return published_top(replace(
        t, scrape_log=t.scrape_log.join(latest, SCOPE, "left_semi"), query_digests=cycles.within_range(t.query_digests, latest)
    ))


def fleet_top_digests(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k shapes executed most across the fleet's latest completed digest snapshots."""
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log)
    per_digest = rows.groupBy("digest").agg(
        F.sum("count_star").alias("count_star"),
        F.count_distinct("instance").alias("instances"),
        F.max("digest_text").alias("digest_text"),
    )
    w = Window.orderBy(F.col("count_star").desc_nulls_last(), F.col("digest").asc())
    # One global ordering over per-digest totals: Spark plans it as a top-k
    # (TakeOrderedAndProject) that keeps k rows per task.
    top = per_digest.orderBy(F.col("count_star").desc_nulls_last(), F.col("digest").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "rank", "digest", "digest_text", "count_star", "instances"
    )


def digest_mean_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean execution time per labelled group in each latest completed digest snapshot."""
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log).filter(F.col("count_star").isNotNull())
    lab = hostgroups.label_rows_weighted(rows, t.repl_hostgroups, t.scrape_log)
    out = lab.groupBy(*SCOPE, F.col("label").alias("hostgroup"), "schemaname", "digest", "digest_text").agg(
        F.sum(F.col("count_star") * F.col("weight")).alias("executions"),
        F.sum(F.col("sum_time") * F.col("weight")).alias("total_time_us"),
    )
    mean = F.when(F.col("executions") != 0, F.col("total_time_us") / F.col("executions"))
    return out.withColumn("mean_time_us", mean.cast("double"))


def schema_activity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log)
    return rows.groupBy(*SCOPE, "schemaname").agg(
        F.sum("count_star").alias("executions"),
        F.count_distinct("digest").alias("digests"),
        F.count_distinct("username").alias("users"),
    )


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log)
    return rows.groupBy(*SCOPE, "username").agg(
        F.sum("count_star").alias("executions"),
        F.count_distinct("digest").alias("digests"),
        F.sum("sum_time").alias("total_time_us"),
    )


def new_digests(spark: SparkSession, root: str) -> DataFrame:
    """Entries first seen after their instance's first completed digest snapshot."""
    t = load_tables(spark, root)
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log)
    first = rows.groupBy(*DIGEST_ENTRY).agg(
        F.min_by(F.struct("scrape_id", "digest_text"), "scrape_id").alias("f")
    )
    start = rows.groupBy("instance").agg(F.min("scrape_id").alias("start_id"))
    return (
        first.join(start, "instance")
        .filter(F.col("f.scrape_id") > F.col("start_id"))
        .select(*DIGEST_ENTRY, F.col("f.digest_text").alias("digest_text"), F.col("f.scrape_id").alias("first_scrape_id"))
    )


def digest_count_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Executions of each digest entry between consecutive completed snapshots.

    A window over each entry's rows ordered by cycle; entries are many and each
    holds one row per cycle, so no partition holds more than one entry's history.
    """
    t = load_tables(spark, root)
    rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log).filter(F.col("count_star").isNotNull())
    w = Window.partitionBy(*DIGEST_ENTRY).orderBy("scrape_id")
    prev_id = F.lag("scrape_id").over(w)
    prev_count = F.lag("count_star").over(w)
    delta = F.when(F.col("count_star") < F.col("_prev"), F.col("count_star")).otherwise(F.col("count_star") - F.col("_prev"))
    return (
        rows.select(*DIGEST_ENTRY, "scrape_id", "count_star", prev_id.alias("prev_scrape_id"), prev_count.alias("_prev"))
        .filter(F.col("prev_scrape_id").isNotNull())
        .select(*DIGEST_ENTRY, "prev_scrape_id", "scrape_id", delta.alias("executions"))
    )


def digest_latest_values(rows: DataFrame) -> DataFrame:
    """Each digest entry's row with the greatest scrape_id (order-free, replay-safe)."""
    values = ["scrape_id", "digest_text", "count_star", "first_seen", "last_seen", "sum_time", "min_time", "max_time"]
    latest = rows.groupBy(*DIGEST_ENTRY).agg(F.max_by(F.struct(*values), "scrape_id").alias("v"))
    return latest.select(*DIGEST_ENTRY, *[F.col(f"v.{c}").alias(c) for c in values])


def merge_digest_cycles(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge gated digest rows of some cycles into a latest-values table by entry key.

    Order-free and idempotent: per entry the row with the greatest scrape_id wins,
    so merging cycles in any order, or twice, gives the same table, and entries
    missing from ``rows`` keep their last values.
    """
    return digest_latest_values(table.unionByName(rows.select(*table.columns)))


def digest_latest_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the completed cycles of ``root`` into the table of latest values kept at ``out``.

    Every run writes a new version of the table, ``<out>/version=<n>``, from the newest one
    and the cycles given; entries that these lack keep their row. A run that fails leaves
    the newest version as it was. Returns the new version. Without ``out`` a new table is
    started under the checkpoint folder. Older versions may be removed at any time.
    """
    t = load_tables(spark, root)
    latest = digest_latest_values(cycles.gated_digest_rows(t.query_digests, t.scrape_log))
    out, newest = out or run_folder(spark, "digest-latest"), None
    try:
        stored = spark.read.schema(f"{latest.schema.toDDL()}, version INT").parquet(out)
        newest = stored.agg(F.max("version")).first()[0]
    except AnalysisException:
        pass  # nothing is kept there yet
    if newest is not None:
        latest = merge_digest_cycles(stored.filter(F.col("version") == newest).drop("version").select(*latest.columns), latest)
    return written(latest, f"{out}/version={(newest or 0) + 1}")


def pattern_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shapes each configured pattern matches in the latest completed snapshot.

    Patterns come from a small per-exporter table; each is matched against the
    distinct texts of its own instance's latest snapshot only.
    """
    t = load_tables(spark, root)
    cfg = parse_config(t.exporter_config).filter(F.col("valid"))
    pats = cfg.select(
        "instance", F.lit("include").alias("list"), F.posexplode("include_patterns").alias("pos", "pattern")
    ).unionByName(
        cfg.select("instance", F.lit("exclude").alias("list"), F.posexplode("exclude_patterns").alias("pos", "pattern"))
    )
    pats = pats.select("instance", "list", (F.col("pos") + 1).cast("int").alias("position"), "pattern")
    texts = (
        cycles.latest_digest_rows(t.query_digests, t.scrape_log)
        .filter(F.col("digest_text").isNotNull())
        .select("instance", "digest", "digest_text")
        .distinct()
    )
    hits = pats.join(texts, "instance").filter(F.like(fold_ascii(F.col("digest_text")), like_pattern(F.col("pattern"))))
    counts = hits.groupBy("instance", "list", "position").agg(F.count_distinct("digest").alias("digests"))
    return pats.join(counts, ["instance", "list", "position"], "left").select(
        "instance", "list", "position", "pattern", F.coalesce("digests", F.lit(0)).cast("bigint").alias("digests")
    )


def quarantine_digest_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct digest rows with a NULL field, naming the first one in table order.

    Written as the quarantine table (to ``out`` or a new folder under the
    checkpoint folder); the written table is returned.
    """
    rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    bad = rows.withColumn("bad_column", cycles.first_null_column(rows.columns))
    return written(bad.filter(F.col("bad_column").isNotNull()), out or run_folder(spark, "digest-quarantine"))


def validated_digest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct digest rows without any NULL field."""
    rows = cycles.distinct_digest_rows(read_table(spark, root, "query_digests"))
    return rows.dropna(how="any")
