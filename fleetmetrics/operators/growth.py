"""Growth of the digest statistics between consecutive snapshots.

The proxy counts executions and time since it started. What a query shape cost in an
interval is the growth of both totals over the entry's previous completed snapshot. Both
restart together, so when either is smaller than before, both growths are the new values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.schemas import DIGEST_ENTRY


def digest_growths(digests: DataFrame, scrape_log: DataFrame) -> DataFrame:
    """``DIGEST_ENTRY, scrape_id, digest_text, executions, time_us`` per row with a predecessor.

    Takes the rows of completed digest cycles that have a count. The facts are shuffled once,
    by entry; repeated rows then stand next to each other and are skipped on the way.
    """
    rows = cycles.gate(digests, cycles.digest_cycles(scrape_log)).filter(F.col("count_star").isNotNull())
    entry = Window.partitionBy(*DIGEST_ENTRY).orderBy("scrape_id")
    stepped = rows.select(
        *DIGEST_ENTRY, "scrape_id", "digest_text", "count_star", "sum_time",
        *[F.lag(c).over(entry).alias(f"_prev_{c}") for c in ("scrape_id", "count_star", "sum_time")],
    ).filter(F.col("_prev_scrape_id") < F.col("scrape_id"))
    restarted = (F.col("count_star") < F.col("_prev_count_star")) | (F.col("sum_time") < F.col("_prev_sum_time"))

    def growth(total: str) -> Column:
        return F.when(restarted, F.col(total)).otherwise(F.col(total) - F.col(f"_prev_{total}"))

    return stepped.select(
        *DIGEST_ENTRY, "scrape_id", "digest_text",
        growth("count_star").alias("executions"), growth("sum_time").alias("time_us"),
    )
