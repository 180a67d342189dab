"""Pull snapshot tables from live proxies over JDBC and append them to a history.

One collection cycle of one proxy opens its admin interface, reads the pool
statistics, the digest statistics and the replication-hostgroup map, tags every
row with ``instance`` and ``scrape_id`` and appends it to the history folder in
the layout the jobs read (``<table>.parquet``, partitioned by instance, and the
two snapshot tables by day before that). The outcome of each stage goes to
``scrape_log``: a failed stage stops the cycle, and its error text is kept.

A snapshot has a few rows per backend entry or query shape, so each table is read
in one JDBC partition, which also keeps the rows in result order for ``row_seq``.
The proxy list is configuration: each proxy is its own small Spark job, and a
fleet is collected by running ``collect_cycle`` for its proxies, from one or
several drivers.
"""

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics import schemas
from fleetmetrics.schemas import SCOPE
from fleetmetrics.sources.sinks import write_table
from fleetmetrics.sources.tables import append_by_day, table_path

# The admin statements of one cycle; the columns are those of the snapshot tables.
POOL_QUERY = (
    "SELECT hostgroup, srv_host, srv_port, status, ConnUsed, ConnFree, ConnOK, ConnERR, MaxConnUsed, "
    "Queries, Queries_GTID_sync, Bytes_data_sent, Bytes_data_recv, Latency_us "
    "FROM stats_mysql_connection_pool"
)
DIGEST_QUERY = (
    "SELECT hostgroup, schemaname, username, digest, digest_text, count_star, first_seen, last_seen, "
    "sum_time, min_time, max_time FROM stats_mysql_query_digest"
)
# The map in force, which may differ from the configured one.
MAP_QUERY = (
    "SELECT writer_hostgroup, reader_hostgroup, check_type, comment FROM runtime_mysql_replication_hostgroups"
)
CONNECT_QUERY = "SELECT 1 AS ok"


def jdbc_snapshot(spark: SparkSession, url: str, query: str, instance: str, scrape_id: int, **options) -> DataFrame:
    """The rows of ``query`` on one proxy, tagged with its cycle, ``row_seq`` in result order."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    rows = reader.load()
    order = Window.orderBy(F.monotonically_increasing_id())
    return rows.select(
        F.lit(instance).alias("instance"),
        F.lit(scrape_id).cast("bigint").alias("scrape_id"),
        F.row_number().over(order).cast("bigint").alias("row_seq"),
        *rows.columns,
    )


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = schemas.TABLES[name]
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def append_changed_map(pairs: DataFrame, history: str) -> bool:
    """Append one instance's replication map as a new version if it differs from the last one.

    ``pairs`` has a single ``instance`` and ``scrape_id``. Returns whether a version was added.
    """
    spark, path = pairs.sparkSession, table_path(history, "repl_hostgroups")
    values = [c for c in pairs.columns if c not in SCOPE]
    try:
        stored = spark.read.schema(schemas.REPL_HOSTGROUPS).parquet(path).join(pairs.select("instance").distinct(), "instance", "left_semi")
        newest = stored.agg(F.max("scrape_id")).first()[0]
    except AnalysisException:
        newest = None  # no map was ever stored
    if newest is not None:
        last = stored.filter(F.col("scrape_id") == newest).select(*values)
        if last.exceptAll(pairs.select(*values)).isEmpty() and pairs.select(*values).exceptAll(last).isEmpty():
            return False
    write_table(pairs, path, mode="append")
    return True


def collect_cycle(spark: SparkSession, instance: str, url: str, history: str, **options) -> dict:
    """Run one collection cycle of one proxy and append its rows and outcome to ``history``.

    Returns the outcome row written to ``scrape_log``.
    """
    scrape_id = int(time.time() * 1000)
    outcome = {"instance": instance, "scrape_id": scrape_id, "connect_ok": False, "pool_ok": None,
               "digest_ok": None, "error": None}
    stages = [
        ("connect_ok", CONNECT_QUERY, None),
        ("pool_ok", POOL_QUERY, "conn_pool"),
        ("digest_ok", DIGEST_QUERY, "query_digests"),
    ]
    for flag, query, table in stages:
        try:
            rows = jdbc_snapshot(spark, url, query, instance, scrape_id, **options)
            if table is None:
                rows.count()
            else:
                append_by_day(_conform(rows, table), history, table)
                if table == "conn_pool":
                    hostgroups = jdbc_snapshot(spark, url, MAP_QUERY, instance, scrape_id, **options)
                    append_changed_map(_conform(hostgroups, "repl_hostgroups"), history)
            outcome[flag] = True
        except Exception as err:  # the stage failed: record it and skip the later stages
            outcome[flag] = False
            outcome["error"] = str(err)
            break
    log = spark.createDataFrame(
        [(outcome["instance"], outcome["scrape_id"], outcome["connect_ok"], outcome["pool_ok"],
          outcome["digest_ok"], outcome["error"])],
        "instance string, scrape_id bigint, connect_ok boolean, pool_ok boolean, digest_ok boolean, error string",
    ).withColumn("logged_at", F.current_timestamp())
    write_table(log, table_path(history, "scrape_log"), mode="append")
    return outcome
