"""Readers and writers: snapshot files, stored tables, live proxies over JDBC."""

from fleetmetrics.sources.files import read_snapshots, read_snapshot_stream
from fleetmetrics.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables", "read_snapshots", "read_snapshot_stream"]
