"""Query-digest operators: pattern filters, the per-cycle rollup and the top-k.

The rollup merges a cycle's digest rows by hostgroup label, schema, digest and
text, so rows of different users, and of hostgroups that share a label, add up.
Digest counts are running totals: they are summed within a cycle, never across
cycles.

The pattern filter depends only on ``(instance, digest_text)``, and both are keys
of the rollup, so filtering before or after grouping keeps the same groups. The
per-instance form filters after the rollup, where the rows are fewest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import keep_by_patterns, like_pattern, matches_any
from fleetmetrics.schemas import SCOPE

GROUP = ["hostgroup", "schemaname", "digest", "digest_text"]
VALUES = ["count_star", "min_time", "max_time"]


def include_patterns(rows: DataFrame, patterns: list[str]) -> DataFrame:
    """Rows whose digest_text matches some pattern; an empty list keeps every row."""
    if not patterns:
        return rows
    return rows.filter(F.coalesce(matches_any(F.col("digest_text"), patterns), F.lit(False)))


def exclude_patterns(rows: DataFrame, patterns: list[str]) -> DataFrame:
    """Rows whose digest_text matches no pattern; NULL text goes when the list is non-empty."""
    if not patterns:
        return rows
    return rows.filter(~F.coalesce(matches_any(F.col("digest_text"), patterns), F.lit(True)))


def filter_digests(rows: DataFrame, include: list[str], exclude: list[str]) -> DataFrame:
    """Both lists together: kept when included (or no include list) and not excluded."""
    return exclude_patterns(include_patterns(rows, include), exclude)


def filter_by_config(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Apply each instance's own parsed pattern lists.

    ``config`` is the output of ``parse_pattern_config``: one row per instance.
    Instances without a row filter nothing; instances with an invalid setting
    drop every row. The config is one row per exporter, which Spark broadcasts while it is small.
    """
    prepared = config.select(
        F.col("instance").alias("_c_instance"),
        F.col("valid").alias("_c_valid"),
        F.transform(F.coalesce("include_patterns", F.array().cast("array<string>")), like_pattern).alias("_c_inc"),
        F.transform(F.coalesce("exclude_patterns", F.array().cast("array<string>")), like_pattern).alias("_c_exc"),
    )
    joined = rows.join(prepared, rows["instance"] == prepared["_c_instance"], "left")
    keep = F.coalesce(F.col("_c_valid"), F.lit(True)) & keep_by_patterns(
        F.col("digest_text"),
        F.coalesce(F.col("_c_inc"), F.array().cast("array<string>")),
        F.coalesce(F.col("_c_exc"), F.array().cast("array<string>")),
    )
    return joined.filter(keep).select(*[rows[c] for c in rows.columns])


def rollup(labelled: DataFrame, with_sort_count: bool = False) -> DataFrame:
    """Merge labelled rows per cycle and group (label as ``hostgroup``).

    ``labelled`` carries ``label`` and ``weight`` (see ``label_rows_weighted``): a
    row matched by two map rows under one label counts twice in the sum and in
    ``members``; the minimum and maximum are unaffected. With ``with_sort_count``,
    ``sort_count`` is the count of the member with the greatest max_time, ties by
    greater count, NULL max_time last.
    """
    aggs = [
        F.sum(F.col("count_star") * F.col("weight")).alias("count_star"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.sum("weight").alias("members"),
    ]
    if with_sort_count:
        order = F.struct(
            F.col("max_time").isNotNull(), F.col("max_time"), F.col("count_star").isNotNull(), F.col("count_star")
        )
        aggs.append(F.max_by("count_star", order).alias("sort_count"))
    return labelled.groupBy(*SCOPE, F.col("label").alias("hostgroup"), "schemaname", "digest", "digest_text").agg(*aggs)


def tie_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in GROUP]


def top_k(groups: DataFrame, k: int = 10, by: str = "count_star") -> DataFrame:
    """Rank each cycle's groups by ``by`` descending (NULL last), ties by the group keys.

    Ranks 1..k are kept. Ranked groups holding a NULL value are set aside, so their
    rank is left empty; ``set_aside`` returns them. With the filter on
    ``row_number``, Spark keeps only k rows per cycle before and after the shuffle.
    """
    w = Window.partitionBy(*SCOPE).orderBy(F.col(by).desc_nulls_last(), *tie_order())
    return groups.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)


def complete(ranked: DataFrame) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in ("digest_text", *VALUES)]) == F.lit(False)


def publishable(ranked: DataFrame) -> DataFrame:
    return ranked.filter(complete(ranked))


def set_aside(ranked: DataFrame) -> DataFrame:
    return ranked.filter(~complete(ranked))


TOP_COLUMNS = ["instance", "scrape_id", "rank", *GROUP, *VALUES]
