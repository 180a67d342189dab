"""A compact, lossless store of the digest snapshots.

Most digest entries don't change from one cycle to the next. The store keeps an entry once for
each run of consecutive completed cycles with the same values, and can rebuild every cycle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.schemas import DIGEST_ENTRY, QUERY_DIGESTS
from fleetmetrics.sources.sinks import written
from fleetmetrics.sources.tables import load_tables
from fleetmetrics.sources.workdir import run_folder

VALUES = [f.name for f in QUERY_DIGESTS if f.name not in ("scrape_id", *DIGEST_ENTRY)]


def numbered_cycles(scrape_log: DataFrame) -> DataFrame:
    """``instance, scrape_id, cycle_no``: each instance's completed digest cycles in order."""
    number = F.row_number().over(Window.partitionBy("instance").orderBy("scrape_id"))
    return cycles.digest_cycles(scrape_log).withColumn("cycle_no", number.cast("bigint"))


def compact_history(digests: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Runs of unchanged entries: ``DIGEST_ENTRY, valid_from, valid_to, cycles`` and the values.

    The gate's join brings each cycle's number, which shows whether an entry was away between
    two of its rows. The facts are shuffled once, by entry; repeated rows change nothing.
    """
    rows = digests.join(numbered_cycles(scrape_log), ["instance", "scrape_id"])
    entry = Window.partitionBy(*DIGEST_ENTRY).orderBy("scrape_id")
    now = F.struct(*VALUES)
    goes_on = (F.col("cycle_no") - F.lag("cycle_no").over(entry) <= 1) & now.eqNullSafe(F.lag(now).over(entry))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(entry))
    # Values are the same throughout a run, so its first row stands for all.
    place = F.row_number().over(Window.partitionBy(*DIGEST_ENTRY, "_run").orderBy("scrape_id"))
    run = Window.partitionBy(*DIGEST_ENTRY, "_run")
    return runs.withColumn("_place", place).select(
        *DIGEST_ENTRY, "_place", F.col("scrape_id").alias("valid_from"), F.max("scrape_id").over(run).alias("valid_to"),
        (F.max("cycle_no").over(run) - F.col("cycle_no") + 1).alias("cycles"), *VALUES,
    ).filter(F.col("_place") == 1).drop("_place")


def rebuilt_snapshots(store: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """The digest rows of every completed cycle in ``scrape_log``, from the compact ``store``.

    ``scrape_log`` must hold all completed cycles of its instances. To get single snapshots,
    filter the result by ``instance`` and ``scrape_id``, or call ``snapshot_at``.
    """
    numbers = numbered_cycles(scrape_log)
    first = numbers.select("instance", F.col("scrape_id").alias("valid_from"), F.col("cycle_no").alias("_first"))
    spread = store.join(first, ["instance", "valid_from"]).withColumn(
        "cycle_no", F.explode(F.sequence("_first", F.col("_first") + F.col("cycles") - 1))
    )
    return spread.join(numbers, ["instance", "cycle_no"]).select(*QUERY_DIGESTS.fieldNames())


def snapshot_at(store: DataFrame, instance: str, scrape_id: int) -> DataFrame:
    """The digest rows of one completed cycle, from the folder of its instance alone."""
    kept = store.filter((F.col("instance") == instance) & F.lit(scrape_id).between(F.col("valid_from"), F.col("valid_to")))
    return kept.withColumn("scrape_id", F.lit(scrape_id).cast("bigint")).select(*QUERY_DIGESTS.fieldNames())


def compact_digest_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the compact store of all completed digest cycles and return it.

    Partitioned by instance, to ``out`` or a new folder under the checkpoint folder.
    """
    t = load_tables(spark, root)
    return written(compact_history(t.query_digests, t.scrape_log), out or run_folder(spark, "compact-digests"))
