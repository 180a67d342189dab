"""Jobs that find spells of trouble: hostgroups out of service, alerts, and what happened together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles, hostgroups, metrics
from fleetmetrics.operators.metrics import PREFIX
from fleetmetrics.plans.metrics import history_samples
from fleetmetrics.plans.pool import backend_status_changes
from fleetmetrics.schemas import POOL_ENTRY, SCOPE, SERIES
from fleetmetrics.sources.tables import load_tables

INCIDENT_GAP_MS = 60000

# Alert, metric without its prefix, comparison, threshold, and how long it must hold in ms.
ALERT_RULES = (
    ("proxy_down", "up", "<", 1, 20000),
    ("slow_ping", "latency_ns", ">", 500, 20000),
    ("no_idle_connection", "conn_free", "<", 1, 0),
)


def with_spells(rows: DataFrame, keys: list[str], bad: str) -> DataFrame:
    """Rows where ``bad`` holds, with their ``spell`` and the ``next_id`` of their ``keys``.

    The good rows before a bad one number its spell: throughout a run they stay the same.
    """
    order = Window.partitionBy(*keys).orderBy("scrape_id")
    return rows.withColumn("spell", F.sum(F.when(F.col(bad), 0).otherwise(1)).over(order)).withColumn(
        "next_id", F.lead("scrape_id").over(order)
    ).filter(F.col(bad))


def hostgroup_outages(spark: SparkSession, root: str) -> DataFrame:
    """Runs of cycles in which a hostgroup had backends but none ``ONLINE``.

    Each cycle's rows become one row with the hostgroup's state first, so the runs are found
    over cycles; backends are only listed for cycles that are down.
    """
    t = load_tables(spark, root)
    online = F.col("status") == "ONLINE"
    states = cycles.gate(t.conn_pool, cycles.pool_cycles(t.scrape_log)).groupBy(*SCOPE, "hostgroup").agg(
        (~F.bool_or(online)).alias("down"),
        F.collect_set(F.when(~online, F.struct("srv_host", "srv_port"))).alias("backends"),
    )
    down = with_spells(states, ["instance", "hostgroup"], "down")
    return down.withColumn("backend", F.explode("backends")).groupBy("instance", "hostgroup", "spell").agg(
        F.min("scrape_id").alias("first_scrape_id"),
        F.max("scrape_id").alias("last_scrape_id"),
        F.count_distinct("scrape_id").alias("cycles"),
        F.count_distinct("backend").alias("backends"),
        F.max_by("next_id", "scrape_id").alias("recovered_scrape_id"),
    ).drop("spell")


def alert_history(spark: SparkSession, root: str, prefix: str = PREFIX, rules=None) -> DataFrame:
    """When each alerting rule would have fired over the published metrics.

    ``rules`` are ``(alert, metric, comparison, threshold, hold_ms)`` with ``<`` or ``>``. An
    alert fires at the first sample at least ``hold_ms`` after the first of an unbroken run of
    samples that meet the rule. Only the metrics that a rule names are computed.
    """
    rules = rules or [(alert, f"{prefix}_{metric}", *rest) for alert, metric, *rest in ALERT_RULES]
    samples = history_samples(load_tables(spark, root), prefix, names=sorted({r[1] for r in rules}))
    value = F.col("value")
    applied = F.array(*(
        F.when(F.col("metric") == metric, F.struct(
            F.lit(alert).alias("alert"), F.lit(hold).cast("long").alias("hold"), F.lit(sign == ">").alias("above"),
            (value > float(limit) if sign == ">" else value < float(limit)).alias("met"),
        ))
        for alert, metric, sign, limit, hold in rules
    ))
    judged = metrics.values_per_cycle(samples).withColumn("_rule", F.explode(F.array_compact(applied)))
    keys = ["alert", *SERIES]
    spells = with_spells(judged.select(*SERIES, "scrape_id", "value", "_rule.*"), keys, "met")
    first = F.min("scrape_id").over(Window.partitionBy(*keys, "spell"))
    held = F.when(F.col("scrape_id") >= F.col("first_scrape_id") + F.col("hold"), F.col("scrape_id"))
    return spells.withColumn("first_scrape_id", first).groupBy(*keys, "spell", "first_scrape_id").agg(
        F.min(held).alias("fired_scrape_id"),
        F.max("scrape_id").alias("last_scrape_id"),
        F.max_by("next_id", "scrape_id").alias("resolved_scrape_id"),
        F.when(F.first("above"), F.max("value")).otherwise(F.min("value")).alias("worst_value"),
    ).filter(F.col("fired_scrape_id").isNotNull()).select(
        *keys, "first_scrape_id", "fired_scrape_id", "last_scrape_id", "resolved_scrape_id", "worst_value"
    )


EVENT_KINDS = ["failed_cycles", "backend_losses", "restarts", "map_changes"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    """``instance, scrape_id, kind``: failed cycles, lost backends, restarts and map changes."""
    t = load_tables(spark, root)
    entry = Window.partitionBy(*POOL_ENTRY).orderBy("scrape_id")
    totals = cycles.gated_pool_rows(t.conn_pool, t.scrape_log).select(
        *SCOPE, "Queries", F.lag("Queries").over(entry).alias("_before")
    )
    found = {
        "failed_cycles": cycles.distinct_cycles(t.scrape_log).filter(~cycles.all_stages_ok()),
        "backend_losses": backend_status_changes(spark, root).filter(F.col("prev_status") == "ONLINE"),
        "restarts": totals.filter(F.col("Queries") < F.col("_before")).select(*SCOPE).distinct(),
        "map_changes": hostgroups.topology_changes(t.repl_hostgroups),
    }
    return reduce(DataFrame.unionByName, (rows.select(*SCOPE, F.lit(kind).alias("kind")) for kind, rows in found.items()))


def incident_timeline(spark: SparkSession, root: str, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """Everything that went wrong on a proxy at about the same time, as one incident.

    An event more than ``gap_ms`` after the one before it starts a new incident.
    """
    by_time = Window.partitionBy("instance").orderBy("scrape_id")
    # Events of one cycle are counted together first, so an instance has a row per cycle at most.
    moments = _events(spark, root).groupBy(*SCOPE).agg(*(F.count_if(F.col("kind") == k).alias(k) for k in EVENT_KINDS))
    starts = F.coalesce(F.col("scrape_id") - F.lag("scrape_id").over(by_time) > F.lit(gap_ms), F.lit(True))
    numbered = moments.withColumn("_starts", starts.cast("int")).withColumn("_incident", F.sum("_starts").over(by_time))
    return numbered.groupBy("instance", "_incident").agg(
        F.min("scrape_id").alias("first_scrape_id"), F.max("scrape_id").alias("last_scrape_id"),
        *(F.sum(k).alias(k) for k in EVENT_KINDS),
    ).drop("_incident")
