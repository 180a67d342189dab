"""Collection cycles: repeated rows, stage gating and the latest completed cycle.

A cycle is one ``(instance, scrape_id)``. Its ``scrape_log`` row says which stages
worked. A stage that failed contributes no rows, and a cycle without an outcome row
is not trusted at all, so snapshot rows are kept only for cycles whose log shows
the stage and every earlier one succeeded.

Snapshot tables are large; the outcome log is small next to them (one row per
cycle). Gating is a left-semi join on ``SCOPE``; Spark broadcasts the log while it
is below the broadcast threshold and otherwise shuffles both sides on ``SCOPE``.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetmetrics.schemas import SCOPE

HOUR_MS = 3_600_000

#: Snapshot rows that one task holds to find repeats among them, a few hundred bytes each.
TASK_ROWS = 1 << 18
#: Most partitions that snapshot rows are dealt to. Spark writes rows straight to so many (see
#: ``spark.shuffle.sort.bypassMergeThreshold``); for more, a task first holds and sorts all rows
#: of its input, which are millions where files compress well.
MOST_PARTITIONS = 200

# Columns that identify a row; rows equal in them are exact copies of each other.
POOL_ROW_KEY = [*SCOPE, "hostgroup", "srv_host", "srv_port"]
DIGEST_ROW_KEY = [*SCOPE, "hostgroup", "schemaname", "username", "digest"]


def is_true(col: Column) -> Column:
    """NULL-safe truth: NULL (stage not attempted) counts as not true."""
    return F.coalesce(col, F.lit(False))


def pool_stage_ok() -> Column:
    return is_true(F.col("connect_ok")) & is_true(F.col("pool_ok"))


def all_stages_ok() -> Column:
    return pool_stage_ok() & is_true(F.col("digest_ok"))


def _distinct(rows: DataFrame, key: list[str]) -> DataFrame:
    """One of the rows with equal ``key``, which are exact copies.

    Text columns join the key: Spark hashes rows whose other columns are numbers, but sorts
    them to pick a text.
    """
    texts = [f.name for f in rows.schema if isinstance(f.dataType, StringType) and f.name not in key]
    return rows.dropDuplicates([*key, *texts])


def distinct_cycles(scrape_log: DataFrame) -> DataFrame:
    """One outcome row per cycle; repeated log rows are exact copies."""
    return _distinct(scrape_log, SCOPE)


def pool_cycles(scrape_log: DataFrame) -> DataFrame:
    """Cycles whose connect and pool stages succeeded."""
    return scrape_log.filter(pool_stage_ok()).select(*SCOPE).distinct()


def digest_cycles(scrape_log: DataFrame) -> DataFrame:
    """Cycles whose three stages all succeeded."""
    return scrape_log.filter(all_stages_ok()).select(*SCOPE).distinct()


def latest_cycle(cycles: DataFrame) -> DataFrame:
    """Each instance's greatest cycle among ``cycles``: one row per instance."""
    return cycles.groupBy("instance").agg(F.max("scrape_id").alias("scrape_id"))


def by_cycle(rows: DataFrame) -> DataFrame:
    """Hash-partition snapshot rows on ``SCOPE``.

    Deduplication, per-cycle grouping and per-cycle ranking all cluster on keys
    that contain ``SCOPE``, so after this one exchange they run without another
    shuffle of the facts. A hot instance still spreads over its many cycles.

    Rows are counted first, which reads no column of a whole Parquet table. Long histories get
    a partition per ``TASK_ROWS``, up to ``MOST_PARTITIONS``: snapshots compress so well that
    partitions of a usual size in bytes would hold more rows than fit a task.
    """
    partitions = min(-(-rows.count() // TASK_ROWS), MOST_PARTITIONS)
    if partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(partitions, *SCOPE)
    return rows.repartition(*SCOPE)


def gate(rows: DataFrame, cycles: DataFrame) -> DataFrame:
    """Rows of the given cycles only."""
    return rows.join(cycles, SCOPE, "left_semi")


def distinct_pool_rows(pool: DataFrame) -> DataFrame:
    return _distinct(by_cycle(pool), POOL_ROW_KEY)


def distinct_digest_rows(digests: DataFrame) -> DataFrame:
    """One of each set of repeated digest rows.

    Few rows repeat, so a task that looked for repeats before the shuffle would hold nearly
    every row of its file. Rows are therefore shuffled by cycle first.
    """
    return _distinct(by_cycle(digests), DIGEST_ROW_KEY)


def gated_pool_rows(pool: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Distinct pool rows of cycles whose connect and pool stages succeeded."""
    return _distinct(gate(by_cycle(pool), pool_cycles(scrape_log)), POOL_ROW_KEY)


def gated_digest_rows(digests: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Distinct digest rows of cycles whose three stages succeeded."""
    return _distinct(gate(by_cycle(digests), digest_cycles(scrape_log)), DIGEST_ROW_KEY)


def within_range(rows: DataFrame, cycles: DataFrame) -> DataFrame:
    """Rows in the ``scrape_id`` range of some cycles, a filter that reaches the scan.

    The bounds are one aggregate over the small table of cycles, taken at once.
    """
    return rows.filter(F.col("scrape_id").between(*cycles.agg(F.min("scrape_id"), F.max("scrape_id")).first()))


def cycle_spans(cycles: DataFrame, most: int = 16) -> list[tuple[int, int]]:
    """At most ``most`` ranges of ``scrape_id`` that hold all ``cycles``, apart by over an hour.

    A cycle that comes hours late gets a range of its own instead of widening that of the
    others. One row per hour with cycles reaches the driver.
    """
    hour = F.floor(F.col("scrape_id") / HOUR_MS)
    hours = cycles.groupBy(hour).agg(F.min("scrape_id").alias("low"), F.max("scrape_id").alias("high")).collect()
    hours = sorted((row.low, row.high) for row in hours if row.low is not None)
    gaps = [(low - high, at) for at, ((_, high), (low, _)) in enumerate(pairwise(hours), 1) if low - high > HOUR_MS]
    cuts = [0, *sorted(at for _, at in sorted(gaps, reverse=True)[: most - 1]), len(hours)]
    return [(hours[first][0], hours[last - 1][1]) for first, last in pairwise(cuts) if last > first]


def _gate_latest(rows: DataFrame, completed: DataFrame) -> DataFrame:
    latest = latest_cycle(completed)
    return gate(within_range(rows, latest), latest)


def latest_pool_rows(pool: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Distinct pool rows of each instance's latest completed pool cycle."""
    return distinct_pool_rows(_gate_latest(pool, pool_cycles(scrape_log)))


def latest_digest_rows(digests: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """Distinct digest rows of each instance's latest completed digest cycle."""
    return distinct_digest_rows(_gate_latest(digests, digest_cycles(scrape_log)))


def window_start(scrape_id: Column, width_ms: int) -> Column:
    """``scrape_id`` rounded down to a multiple of ``width_ms``."""
    return scrape_id - F.pmod(scrape_id, F.lit(width_ms))


def first_null_column(columns: list[str]) -> Column:
    """Name of the first NULL column of ``columns`` in order, NULL when none is."""
    out = F.lit(None).cast("string")
    for name in reversed(columns):
        out = F.when(F.col(name).isNull(), F.lit(name)).otherwise(out)
    return out
