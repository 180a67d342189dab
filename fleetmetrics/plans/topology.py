"""Jobs over the replication-hostgroup map: labels, collisions, changes and clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles, hostgroups
from fleetmetrics.operators.graph import connected_components
from fleetmetrics.sources.workdir import checkpoint_root
from fleetmetrics.sources.tables import load_tables, read_table


def hostgroup_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label of every hostgroup id in every map version, with its weight."""
    return hostgroups.hostgroup_labels(read_table(spark, root, "repl_hostgroups"))


def label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels that two or more map rows of one version share."""
    return hostgroups.label_collisions(read_table(spark, root, "repl_hostgroups"))


def topology_changes(spark: SparkSession, root: str) -> DataFrame:
    """Writers added, removed and changed by each new version of a map."""
    return hostgroups.topology_changes(read_table(spark, root, "repl_hostgroups"))


def _unmatched(rows: DataFrame, t, source: str) -> DataFrame:
    flagged = hostgroups.matched(rows.select("instance", "scrape_id", "hostgroup", "_row"), t.repl_hostgroups, t.scrape_log)
    return (
        flagged.filter(~F.col("matched"))
        .groupBy("instance", "hostgroup")
        .agg(
            F.min("scrape_id").alias("first_scrape_id"),
            F.max("scrape_id").alias("last_scrape_id"),
            F.count_distinct("_row").alias("rows"),
        )
        .select(F.lit(source).alias("source"), "instance", "hostgroup", "first_scrape_id", "last_scrape_id", "rows")
    )


def unmatched_hostgroups(spark: SparkSession, root: str) -> DataFrame:
    """Hostgroup ids of completed snapshot rows that the map in force does not name.

    Gated rows are already distinct, so each row is counted by its identifying key.
    """
    t = load_tables(spark, root)
    pool_rows = cycles.gated_pool_rows(t.conn_pool, t.scrape_log).withColumn(
        "_row", F.struct(*cycles.POOL_ROW_KEY)
    )
    digest_rows = cycles.gated_digest_rows(t.query_digests, t.scrape_log).withColumn(
        "_row", F.struct(*cycles.DIGEST_ROW_KEY)
    )
    return _unmatched(pool_rows, t, "conn_pool").unionByName(
        _unmatched(digest_rows, t, "query_digests")
    )


def _hostgroup(instance, hostgroup):
    """A graph node; hostgroups order before backends, and by id."""
    no_port, no_host = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    return F.struct(instance.alias("instance"), F.lit(0).alias("kind"), hostgroup.alias("hostgroup"),
                    no_port.alias("srv_port"), no_host.alias("srv_host"))


def _backend(instance, port, host):
    return F.struct(instance.alias("instance"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("hostgroup"),
                    port.alias("srv_port"), host.alias("srv_host"))


def clusters_of(pool_rows: DataFrame, repl: DataFrame) -> DataFrame:
    """``instance, hostgroup, cluster, hostgroups, backends`` of snapshot and map rows.

    Nodes are hostgroups and backends; edges join each pool row's hostgroup to its backend
    and each map row's writer to its reader. The smallest hostgroup id names a cluster.
    """
    at, hostgroup = F.col("instance"), F.col("hostgroup")
    writer, reader = _hostgroup(at, F.col("writer_hostgroup")), _hostgroup(at, F.col("reader_hostgroup"))
    edges = pool_rows.select(
        _hostgroup(at, hostgroup).alias("src"), _backend(at, F.col("srv_port"), F.col("srv_host")).alias("dst")
    ).unionByName(repl.select(writer.alias("src"), reader.alias("dst"))).distinct()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    found = nodes.join(connected_components(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    is_hostgroup = F.col("node.kind") == 0
    sizes = found.groupBy("root").agg(
        F.count_if(is_hostgroup).alias("hostgroups"), F.count_if(~is_hostgroup).alias("backends")
    )
    return found.filter(is_hostgroup).join(sizes, "root").select(
        "node.instance", "node.hostgroup", F.col("root.hostgroup").alias("cluster"), "hostgroups", "backends"
    )


def backend_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per instance, hostgroups connected through shared backends or replication pairs."""
    t = load_tables(spark, root)
    checkpoint_root(spark)
    return clusters_of(cycles.gated_pool_rows(t.conn_pool, t.scrape_log), t.repl_hostgroups)
