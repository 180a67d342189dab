"""Small histories that tests make up, stored like real ones."""

from fleetmetrics.schemas import TABLES
from fleetmetrics.sources.tables import table_path


def stored(spark, root, **tables):
    """Write ``tables``, lists of dicts without the columns that don't matter, and return ``root``."""
    for name, schema in TABLES.items():
        rows = [tuple(row.get(f.name) for f in schema) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(root, name))
    return root


def cycles(*ids, instance="p", **outcome):
    ok = {"connect_ok": True, "pool_ok": True, "digest_ok": True} | outcome
    return [{"instance": instance, "scrape_id": i, **ok} for i in ids]


def digest(scrape_id, count, time, instance="p", hostgroup=1, schema="s", user="u", digest="0xA", text="select ?"):
    return {
        "instance": instance, "scrape_id": scrape_id, "hostgroup": hostgroup, "schemaname": schema, "username": user,
        "digest": digest, "digest_text": text, "count_star": count, "sum_time": time, "first_seen": 0, "last_seen": 0,
    }


def backend(scrape_id, status, instance="p", hostgroup=1, host="db", port=3306, **counters):
    return {
        "instance": instance, "scrape_id": scrape_id, "row_seq": 1, "hostgroup": hostgroup, "srv_host": host,
        "srv_port": port, "status": status, **counters,
    }
