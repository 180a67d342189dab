"""Replication-hostgroup map: versions, labels and the as-of label join.

Each instance's map is re-read over time; a version is the set of map rows read at
one ``scrape_id`` and it stays in force until the instance's next version. A fact
row takes the version with the greatest ``scrape_id`` not above its own.

A map row names a writer and a reader hostgroup. A fact row whose hostgroup is
either of them matches that map row once (even when both are equal) and takes its
comment as label, or the hostgroup id as decimal text when the comment is NULL. A
fact can match several map rows, so labelled outputs can repeat; a fact that
matches nothing keeps its id as text.

Jobs that know which cycles their facts come from (``cycles``, usually the outcome log) find
the version in force once per cycle. Otherwise each fact finds it by a binary search in the
instance's sorted list of version numbers, one small row per instance. Facts then join the
map on ``(instance, version, hostgroup)``, so a fact never meets other versions, however many
there are. Spark broadcasts both sides of the map while they are small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.schemas import SCOPE


def map_versions(repl: DataFrame) -> DataFrame:
    """``(instance, valid_from, valid_to)`` of each map version; ``valid_to`` NULL for the last."""
    versions = repl.select("instance", F.col("scrape_id").alias("valid_from")).distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("instance").orderBy("valid_from"))
    return versions.withColumn("valid_to", nxt)


def map_row_labels(repl: DataFrame) -> DataFrame:
    """One row per map row and each distinct hostgroup id it names, with its label.

    Columns: instance, valid_from, hostgroup, label, writer_hostgroup.
    """
    ids = F.explode(F.array_distinct(F.array("writer_hostgroup", "reader_hostgroup")))
    rows = repl.select(
        "instance", F.col("scrape_id").alias("valid_from"), ids.alias("hostgroup"), "comment", "writer_hostgroup"
    )
    label = F.coalesce(F.col("comment"), F.col("hostgroup").cast("string"))
    return rows.select("instance", "valid_from", "hostgroup", label.alias("label"), "writer_hostgroup")


def weighted_labels(repl: DataFrame) -> DataFrame:
    """Labels per version and hostgroup, with how many map rows give each.

    Columns: instance, valid_from, hostgroup, label, weight.
    """
    return map_row_labels(repl).groupBy("instance", "valid_from", "hostgroup", "label").agg(
        F.count(F.lit(1)).alias("weight")
    )


def hostgroup_labels(repl: DataFrame) -> DataFrame:
    """The label each hostgroup id gets in each map version, with its weight."""
    return weighted_labels(repl).select(
        "instance", F.col("valid_from").alias("scrape_id"), "hostgroup", "label", "weight"
    )


# How many of the sorted ``_versions`` are not above ``scrape_id``: steps of halving length.
_VERSIONS_UP_TO = """aggregate(
    reverse(sequence(0, cast(ceil(log2(size(_versions))) AS int))), 0,
    (n, s) -> if(get(_versions, n + shiftleft(1, s) - 1) <= scrape_id, n + shiftleft(1, s), n)
)"""


def cycle_versions(cycles: DataFrame, repl: DataFrame) -> DataFrame:
    """``instance, scrape_id, _version``: the map version in force at each of some cycles."""
    changes = repl.select(*SCOPE, F.col("scrape_id").alias("_version")).distinct()
    moments = cycles.select(*SCOPE).distinct().withColumn("_asked", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    known = F.last("_version", ignorenulls=True).over(Window.partitionBy("instance").orderBy("scrape_id"))
    return moments.withColumn("_version", known).filter("_asked").drop("_asked")


def _with_version(facts: DataFrame, repl: DataFrame, cycles: DataFrame | None) -> DataFrame:
    """Facts with the ``_version`` in force, found once per cycle where ``cycles`` lists them all."""
    if cycles is not None:
        return facts.join(cycle_versions(cycles, repl), SCOPE, "left")
    versions = repl.groupBy(F.col("instance").alias("_v_instance")).agg(
        F.array_sort(F.collect_set("scrape_id")).alias("_versions")
    )
    return facts.join(versions, facts["instance"] == versions["_v_instance"], "left").withColumn(
        "_version", F.expr(f"get(_versions, {_VERSIONS_UP_TO} - 1)")
    ).drop("_v_instance", "_versions")


def _in_force(facts: DataFrame, repl: DataFrame, labels: DataFrame, cycles: DataFrame | None) -> DataFrame:
    """Facts beside the rows of ``labels`` for their hostgroup in the version in force."""
    dated = _with_version(facts, repl, cycles)
    m = labels.select(*[F.col(c).alias(f"_m_{c}") for c in labels.columns])
    same = (F.col("instance") == F.col("_m_instance")) & (F.col("hostgroup") == F.col("_m_hostgroup"))
    return dated.join(m, same & (F.col("_version") == F.col("_m_valid_from")), "left")


def label_rows(
    facts: DataFrame, repl: DataFrame, label_col: str = "label", cycles: DataFrame | None = None
) -> DataFrame:
    """Every fact row once per matching map row, with ``label_col`` added; unmatched rows once."""
    joined = _in_force(facts, repl, map_row_labels(repl), cycles)
    label = F.coalesce(F.col("_m_label"), F.col("hostgroup").cast("string"))
    return joined.select(*facts.columns, label.alias(label_col))


def label_rows_weighted(facts: DataFrame, repl: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Every fact row once per distinct label, with ``label`` and ``weight`` added.

    ``weight`` is how many map rows give the label (1 for an unmatched row), so sums
    over labelled rows are ``sum(value * weight)`` without repeating the rows.
    """
    joined = _in_force(facts, repl, weighted_labels(repl), cycles)
    label = F.coalesce(F.col("_m_label"), F.col("hostgroup").cast("string"))
    weight = F.coalesce(F.col("_m_weight"), F.lit(1)).cast("bigint")
    return joined.select(*facts.columns, label.alias("label"), weight.alias("weight"))


def matched(facts: DataFrame, repl: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Fact rows with a ``matched`` flag: whether the map in force names their hostgroup."""
    ids = map_row_labels(repl).select("instance", "valid_from", "hostgroup").distinct()
    joined = _in_force(facts, repl, ids.withColumn("hit", F.lit(True)), cycles)
    return joined.select(*facts.columns, F.coalesce(F.col("_m_hit"), F.lit(False)).alias("matched"))


def with_pair(facts: DataFrame, repl: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Fact rows with the replication ``pair`` of their hostgroup in the map in force, or NULL.

    Of several pairs that name the hostgroup, the one with the smallest writer counts.
    """
    ids = F.explode(F.array_distinct(F.array("writer_hostgroup", "reader_hostgroup"))).alias("hostgroup")
    named = repl.select("instance", F.col("scrape_id").alias("valid_from"), ids, "writer_hostgroup", "reader_hostgroup")
    pairs = named.groupBy("instance", "valid_from", "hostgroup").agg(
        F.min(F.struct("writer_hostgroup", "reader_hostgroup")).alias("pair")
    )
    return _in_force(facts, repl, pairs, cycles).select(*facts.columns, F.col("_m_pair").alias("pair"))


def with_role(facts: DataFrame, repl: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Fact rows with the ``role`` of their hostgroup in the map in force.

    ``writer`` or ``reader`` if the hostgroup occurs only as that; NULL if as both or not at all.
    """
    sides = F.posexplode(F.array("writer_hostgroup", "reader_hostgroup")).alias("side", "hostgroup")
    named = repl.select("instance", F.col("scrape_id").alias("valid_from"), sides)
    roles = named.groupBy("instance", "valid_from", "hostgroup").agg(
        F.when(F.max("side") == 0, F.lit("writer")).when(F.min("side") == 1, F.lit("reader")).alias("role")
    )
    return _in_force(facts, repl, roles, cycles).select(*facts.columns, F.col("_m_role").alias("role"))


def label_collisions(repl: DataFrame) -> DataFrame:
    """Labels borne by two or more map rows of one version (NULL comments never collide)."""
    return (
        repl.filter(F.col("comment").isNotNull())
        .groupBy("instance", "scrape_id", F.col("comment").alias("label"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.array_sort(F.collect_set("writer_hostgroup")).alias("writers"),
        )
        .filter(F.col("pairs") >= 2)
    )


def topology_changes(repl: DataFrame) -> DataFrame:
    """Writers added, removed and changed between consecutive versions of a map.

    Each map row is paired with the same writer in the previous version by a full
    outer join on ``(instance, prev version, writer)``; no row meets more than one.
    """
    versions = map_versions(repl)
    prev = F.lag("valid_from").over(Window.partitionBy("instance").orderBy("valid_from"))
    steps = versions.select("instance", F.col("valid_from").alias("scrape_id"), prev.alias("prev_scrape_id"))
    steps = steps.filter(F.col("prev_scrape_id").isNotNull())
    cur = repl.join(steps, ["instance", "scrape_id"])
    cur = cur.select(
        "instance", "scrape_id", "prev_scrape_id", "writer_hostgroup",
        F.struct("reader_hostgroup", "check_type", "comment").alias("new"),
    )
    old = repl.join(
        steps.withColumnRenamed("scrape_id", "next_id").withColumnRenamed("prev_scrape_id", "scrape_id"),
        ["instance", "scrape_id"],
    ).select(
        "instance", F.col("next_id").alias("scrape_id"), F.col("scrape_id").alias("prev_scrape_id"), "writer_hostgroup",
        F.struct("reader_hostgroup", "check_type", "comment").alias("old"),
    )
    both = cur.join(old, ["instance", "scrape_id", "prev_scrape_id", "writer_hostgroup"], "full")
    return (
        both.groupBy("instance", "scrape_id", "prev_scrape_id")
        .agg(
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(
                F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
            ).alias("changed"),
        )
        .join(steps, ["instance", "scrape_id", "prev_scrape_id"], "right")
        .select(
            "instance", "scrape_id", "prev_scrape_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed")],
        )
    )
