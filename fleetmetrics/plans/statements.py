"""Jobs that read the query texts: equal queries under several digests, routing errors, tables used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.statements import name_parts, normal_form, statement_kind, tables_used
from fleetmetrics.operators import cycles, hostgroups
from fleetmetrics.schemas import DIGEST_ENTRY, SCOPE
from fleetmetrics.sources.tables import load_tables


def _executions():
    return F.coalesce(F.sum("count_star"), F.lit(0)).alias("executions")


def query_variants(spark: SparkSession, root: str) -> DataFrame:
    """Queries that run under several digests, with their totals in the latest snapshots.

    Counts are added up per digest and instance first, so each text is rewritten once for
    each of these and not for every user, schema and hostgroup.
    """
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log).filter(F.col("digest_text").isNotNull())
    per_instance = rows.groupBy("digest", "digest_text", "instance").agg(F.sum("count_star").alias("count_star"))
    return per_instance.groupBy(normal_form(F.col("digest_text")).alias("query")).agg(
        F.count_distinct("digest").alias("digests"), F.count_distinct("instance").alias("instances"), _executions()
    ).filter(F.col("digests") >= 2)


def misrouted_queries(spark: SparkSession, root: str) -> DataFrame:
    """Writes on reader hostgroups and plain reads on writer hostgroups, in the latest snapshots.

    Hostgroups that the map in force names as both, or not at all, are left out.
    """
    t = load_tables(spark, root)
    rows = cycles.latest_digest_rows(t.query_digests, t.scrape_log)
    shapes = rows.groupBy(*SCOPE, "hostgroup", "digest", "digest_text").agg(
        _executions(), F.sum("sum_time").alias("time_us")
    )
    placed = hostgroups.with_role(shapes, t.repl_hostgroups, t.scrape_log).withColumn("_kind", statement_kind(F.col("digest_text")))
    problem = F.when((F.col("_kind") == "write") & (F.col("role") == "reader"), F.lit("write_on_reader")).when(
        (F.col("_kind") == "read") & (F.col("role") == "writer"), F.lit("read_on_writer")
    )
    return placed.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        *SCOPE, "hostgroup", "digest", "digest_text", "problem", "executions", "time_us"
    )


def table_access(spark: SparkSession, root: str) -> DataFrame:
    """Tables each client user reads and writes, over the whole history.

    One row per user, schema, table and access: on how many instances and by how many query
    shapes, how often (as each entry's latest snapshot counts it) and when last, in epoch
    seconds. A name without a schema belongs to the client's default one. The text of each
    digest is read once, however many rows have it.
    """
    t = load_tables(spark, root)
    rows = cycles.gate(t.query_digests, cycles.digest_cycles(t.scrape_log))
    shapes = rows.groupBy("digest").agg(F.max("digest_text").alias("digest_text"))
    uses = shapes.select("digest", F.explode(tables_used(F.col("digest_text"))).alias("_use")).select(
        "digest", name_parts(F.col("_use.name")).alias("_parts"), F.col("_use.access").alias("access")
    )
    entries = rows.groupBy(*DIGEST_ENTRY).agg(
        F.max_by("count_star", "scrape_id").alias("count_star"), F.max("last_seen").alias("last_seen")
    )
    clients = entries.groupBy("username", F.col("schemaname").alias("_default"), "digest", "instance").agg(
        F.sum("count_star").alias("count_star"), F.max("last_seen").alias("last_seen")
    )
    schema = F.when(F.size("_parts") > 1, F.element_at("_parts", -2)).otherwise(F.col("_default"))
    return clients.join(uses, "digest").groupBy(
        "username", schema.alias("schemaname"), F.element_at("_parts", -1).alias("table_name"), "access"
    ).agg(
        F.count_distinct("instance").alias("instances"), F.count_distinct("digest").alias("digests"), _executions(),
        F.max("last_seen").alias("last_seen"),
    )
