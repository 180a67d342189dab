"""Declared schemas of the input tables and the shared column lists.

Tables are always read with these schemas and bound by column name; nothing is
inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The ten numeric columns of a connection-pool row, in table order.
POOL_COUNTERS = [
    "ConnUsed",
    "ConnFree",
    "ConnOK",
    "ConnERR",
    "MaxConnUsed",
    "Queries",
    "Queries_GTID_sync",
    "Bytes_data_sent",
    "Bytes_data_recv",
    "Latency_us",
]

SCRAPE_LOG = _struct(
    ("instance", StringType()),
    ("scrape_id", LongType()),
    ("connect_ok", BooleanType()),
    ("pool_ok", BooleanType()),
    ("digest_ok", BooleanType()),
    ("error", StringType()),
    ("logged_at", TimestampType()),
)

CONN_POOL = _struct(
    ("instance", StringType()),
    ("scrape_id", LongType()),
    ("row_seq", LongType()),
    ("hostgroup", LongType()),
    ("srv_host", StringType()),
    ("srv_port", LongType()),
    ("status", StringType()),
    *[(name, LongType()) for name in POOL_COUNTERS],
)

QUERY_DIGESTS = _struct(
    ("instance", StringType()),
    ("scrape_id", LongType()),
    ("hostgroup", LongType()),
    ("schemaname", StringType()),
    ("username", StringType()),
    ("digest", StringType()),
    ("digest_text", StringType()),
    ("count_star", LongType()),
    ("first_seen", LongType()),
    ("last_seen", LongType()),
    ("sum_time", LongType()),
    ("min_time", LongType()),
    ("max_time", LongType()),
)

REPL_HOSTGROUPS = _struct(
    ("instance", StringType()),
    ("scrape_id", LongType()),
    ("writer_hostgroup", LongType()),
    ("reader_hostgroup", LongType()),
    ("check_type", StringType()),
    ("comment", StringType()),
)

EXPORTER_CONFIG = _struct(
    ("instance", StringType()),
    ("include_query_pattern", StringType()),
    ("exclude_query_pattern", StringType()),
    ("updated_at", TimestampType()),
)

TABLES = {
    "scrape_log": SCRAPE_LOG,
    "conn_pool": CONN_POOL,
    "query_digests": QUERY_DIGESTS,
    "repl_hostgroups": REPL_HOSTGROUPS,
    "exporter_config": EXPORTER_CONFIG,
}

# One collection cycle of one proxy.
SCOPE = ["instance", "scrape_id"]

# A backend entry of the pool, and a digest entry of the statistics table.
POOL_ENTRY = ["instance", "hostgroup", "srv_host", "srv_port"]
DIGEST_ENTRY = ["instance", "hostgroup", "schemaname", "username", "digest"]

# Group keys of the digest rollup, after the hostgroup has become its label.
DIGEST_GROUP = ["hostgroup", "schemaname", "digest", "digest_text"]

# The seven label columns of a published sample; a family lacking one leaves it NULL.
LABELS = ["hostgroup", "srv_host", "srv_port", "status", "schemaname", "digest", "digest_text"]
SERIES = ["instance", "metric", *LABELS]

SAMPLES = StructType(
    [
        StructField("instance", StringType()),
        StructField("scrape_id", LongType()),
        StructField("row_seq", LongType()),
        StructField("metric", StringType()),
        *[StructField(name, StringType()) for name in LABELS],
        StructField("value", DoubleType()),
    ]
)

CURRENT = StructType(
    [
        StructField("instance", StringType()),
        StructField("metric", StringType()),
        *[StructField(name, StringType()) for name in LABELS],
        StructField("value", DoubleType()),
        StructField("last_scrape_id", LongType()),
    ]
)

PATTERN_CONFIG = StructType(
    [
        StructField("instance", StringType()),
        StructField("include_patterns", ArrayType(StringType())),
        StructField("exclude_patterns", ArrayType(StringType())),
        StructField("valid", BooleanType()),
    ]
)

EXPOSITION = StructType(
    [
        StructField("instance", StringType()),
        StructField("metric", StringType()),
        StructField("kind", IntegerType()),
        StructField("line", StringType()),
    ]
)
