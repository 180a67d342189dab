"""Jobs over what the queries cost: load over time, slowdowns, surges and what preceded a failure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import matches_any
from fleetmetrics.operators import cycles, hostgroups
from fleetmetrics.operators.cycles import window_start
from fleetmetrics.operators.growth import digest_growths
from fleetmetrics.plans.pool import backend_status_changes
from fleetmetrics.schemas import POOL_ENTRY
from fleetmetrics.sources.sinks import written
from fleetmetrics.sources.tables import load_tables
from fleetmetrics.sources.workdir import run_folder

LOAD_WINDOW_MS = 300000
SUSPECT_WINDOW_MS = 60000
SURGE_WINDOW_MS = 60000

# Routing rules to try: the first pattern that matches the text decides the role.
ROUTING_RULES = (("%for update", "writer"), ("select%", "reader"))


def query_load_history(
    spark: SparkSession, root: str, window_ms: int = LOAD_WINDOW_MS, out: str | None = None
) -> DataFrame:
    """What each shape cost every proxy per time window: executions, time and share of the load.

    Written as a table partitioned by instance (to ``out``, or a new folder under the
    checkpoint folder); the written table is returned.
    """
    t = load_tables(spark, root)
    growths = digest_growths(t.query_digests, t.scrape_log)
    shape = ["instance", "window_start", "schemaname", "digest"]
    # Spark adds numbers up in a hash table but sorts rows to find the greatest text, so the
    # many rows are first added up by text.
    by_text = growths.groupBy(
        "instance", window_start(F.col("scrape_id"), window_ms).alias("window_start"), "schemaname", "digest", "digest_text"
    ).agg(F.sum("executions").alias("executions"), F.sum("time_us").alias("time_us"))
    load = by_text.groupBy(*shape).agg(
        F.max("digest_text").alias("digest_text"),
        F.sum("executions").alias("executions"),
        F.sum("time_us").alias("time_us"),
    ).filter(F.col("executions") > 0)
    all_time = F.sum("time_us").over(Window.partitionBy("instance", "window_start"))
    shared = load.withColumn("_all", all_time).select(
        *load.columns,
        (F.col("time_us") / F.col("executions")).alias("mean_time_us"),
        F.when(F.col("_all") != 0, F.col("time_us") / F.col("_all")).alias("time_share"),
    )
    return written(shared, out or run_folder(spark, "query-load"))


def query_latency_shift(spark: SparkSession, root: str, window_ms: int = LOAD_WINDOW_MS) -> DataFrame:
    """Mean execution time of each shape in a proxy's last ``window_ms`` against the time before.

    The window ends at the instance's own latest completed cycle. Shapes that ran in only one
    of the two periods are left out.
    """
    t = load_tables(spark, root)
    last = cycles.latest_cycle(cycles.digest_cycles(t.scrape_log)).withColumnRenamed("scrape_id", "_last")
    growths = digest_growths(t.query_digests, t.scrape_log).join(last, "instance")
    recent = F.col("scrape_id") > F.col("_last") - F.lit(window_ms)

    def total(column: str, when):
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    sums = growths.groupBy("instance", "digest").agg(
        total("executions", recent).alias("recent_executions"),
        total("executions", ~recent).alias("earlier_executions"),
        total("time_us", recent).alias("_recent"),
        total("time_us", ~recent).alias("_earlier"),
    ).filter((F.col("recent_executions") > 0) & (F.col("earlier_executions") > 0))
    means = sums.withColumn("recent_mean_us", F.col("_recent") / F.col("recent_executions")).withColumn(
        "earlier_mean_us", F.col("_earlier") / F.col("earlier_executions")
    )
    ratio = F.when(F.col("earlier_mean_us") != 0, F.col("recent_mean_us") / F.col("earlier_mean_us"))
    return means.select(
        "instance", "digest", "recent_executions", "earlier_executions", "recent_mean_us", "earlier_mean_us",
        ratio.alias("ratio"),
    )


def shun_suspects(spark: SparkSession, root: str, window_ms: int = SUSPECT_WINDOW_MS) -> DataFrame:
    """For every backend that was shunned, the shapes that ran on its hostgroup just before.

    An event at E looks at the growths in ``(E - window_ms, E]``. That interval touches two
    windows of this width at most, so events meet the growths of these two by an equi-join.
    Backends of one hostgroup shunned in one cycle share a moment, which is looked up once;
    hostgroups without any event never reach the growths.
    """
    t = load_tables(spark, root)
    events = backend_status_changes(spark, root).filter(F.col("status") == "SHUNNED").select(*POOL_ENTRY, "scrape_id")
    place = ["instance", "hostgroup"]
    digests = t.query_digests.join(events.select(*place).distinct(), place, "left_semi")
    ran = digest_growths(digests, t.scrape_log).groupBy(*place, "scrape_id", "digest").agg(
        F.sum("executions").alias("executions"), F.sum("time_us").alias("time_us")
    ).withColumn("_window", window_start(F.col("scrape_id"), window_ms)).withColumnRenamed("scrape_id", "_at")
    this = window_start(F.col("scrape_id"), window_ms)
    moments = events.select(*place, "scrape_id").distinct().withColumn(
        "_window", F.explode(F.array(this, this - F.lit(window_ms)))
    )
    before = moments.join(ran, [*place, "_window"]).filter(
        (F.col("_at") > F.col("scrape_id") - F.lit(window_ms)) & (F.col("_at") <= F.col("scrape_id"))
    )
    sums = before.groupBy(*place, "scrape_id", "digest").agg(
        F.sum("executions").alias("executions"), F.sum("time_us").alias("time_us")
    ).filter(F.col("executions") > 0)
    by_time = Window.partitionBy(*place, "scrape_id").orderBy(F.col("time_us").desc(), "digest")
    ranked = sums.withColumn("rank", F.row_number().over(by_time).cast("bigint"))
    return events.join(ranked, [*place, "scrape_id"]).select(
        *POOL_ENTRY, "scrape_id", "rank", "digest", "executions", "time_us"
    )


def query_surges(
    spark: SparkSession, root: str, window_ms: int = SURGE_WINDOW_MS, factor: float = 3, least: int = 100
) -> DataFrame:
    """Windows in which a shape ran at over ``factor`` times its usual rate on that proxy.

    A cycle covers the time since the one before, so a window's rate is per second of the time
    that its cycles cover and a collection gap is no surge. The usual rate is the median over
    all covered windows, those without executions counted as zero: they take the first places
    in order, and only the windows that did run need sorting to find the middle ones.
    """
    t = load_tables(spark, root)
    done = cycles.digest_cycles(t.scrape_log)
    since = F.col("scrape_id") - F.lag("scrape_id").over(Window.partitionBy("instance").orderBy("scrape_id"))
    covered = done.withColumn("_since", since).groupBy(
        "instance", window_start(F.col("scrape_id"), window_ms).alias("window_start")
    ).agg((F.sum("_since") / F.lit(1000)).alias("_seconds")).filter(F.col("_seconds") > 0)
    windows = covered.groupBy("instance").agg(F.count(F.lit(1)).alias("_windows"))
    ran = digest_growths(t.query_digests, t.scrape_log).groupBy(
        "instance", window_start(F.col("scrape_id"), window_ms).alias("window_start"), "digest"
    ).agg(F.sum("executions").alias("executions")).filter(F.col("executions") > 0)
    rated = ran.join(covered, ["instance", "window_start"]).join(windows, "instance").withColumn(
        "rate", F.col("executions") / F.col("_seconds")
    )
    shape = Window.partitionBy("instance", "digest")
    # Places count from 1 over all covered windows; those with executions are the last ones.
    place = F.col("_windows") - F.count(F.lit(1)).over(shape) + F.row_number().over(shape.orderBy("rate"))
    middle = (F.col("_place") == F.floor((F.col("_windows") + 1) / 2)).cast("int") + (
        F.col("_place") == F.floor((F.col("_windows") + 2) / 2)
    ).cast("int")
    usual = rated.withColumn("_place", place).withColumn(
        "usual_rate", F.sum(F.col("rate") * middle).over(shape) / F.lit(2)
    )
    return usual.filter(
        (F.col("executions") >= least) & (F.col("rate") > F.lit(factor) * F.col("usual_rate"))
    ).select("instance", "window_start", "digest", "executions", "rate", "usual_rate")


def routing_simulation(spark: SparkSession, root: str, rules=ROUTING_RULES) -> DataFrame:
    """The load each hostgroup carried, and would have carried under ``rules``.

    ``rules`` are ``(pattern, role)`` in order, the role ``writer`` or ``reader``. A query that
    a rule matches moves to that side of its hostgroup's replication pair; without a rule or a
    pair it stays. Growths are summed by cycle, hostgroup and role before the pair is looked up.
    """
    t = load_tables(spark, root)
    role = F.lit(None).cast("string")
    for pattern, target in reversed(rules):
        role = F.when(matches_any(F.col("digest_text"), [pattern]), F.lit(target)).otherwise(role)
    sums = [F.sum("executions").alias("executions"), F.sum("time_us").alias("time_us")]
    ran = digest_growths(t.query_digests, t.scrape_log).groupBy(
        "instance", "scrape_id", "hostgroup", role.alias("role")
    ).agg(*sums)
    paired = hostgroups.with_pair(ran, t.repl_hostgroups, t.scrape_log)
    target = F.when(F.col("role") == "writer", F.col("pair.writer_hostgroup")).when(
        F.col("role") == "reader", F.col("pair.reader_hostgroup")
    )
    moves = paired.groupBy("instance", "hostgroup", F.coalesce(target, "hostgroup").alias("target")).agg(*sums)
    stayed, moved = F.col("side") == 0, F.col("side") == 1
    sides = moves.select("instance", F.posexplode(F.array("hostgroup", "target")).alias("side", "hostgroup"), "executions", "time_us")
    return sides.groupBy("instance", "hostgroup").agg(
        F.sum(F.when(stayed, F.col("executions")).otherwise(0)).alias("executions"),
        F.sum(F.when(stayed, F.col("time_us")).otherwise(0)).alias("time_us"),
        F.sum(F.when(moved, F.col("executions")).otherwise(0)).alias("new_executions"),
        F.sum(F.when(moved, F.col("time_us")).otherwise(0)).alias("new_time_us"),
    ).filter(F.greatest("executions", "time_us", "new_executions", "new_time_us") > 0)
