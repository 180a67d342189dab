"""fleetmetrics: Spark jobs over the telemetry of a fleet of database proxies.

Each exporter cycle ("scrape") snapshots a proxy's connection pool and query-digest
statistics plus its replication-hostgroup map, and logs whether each stage worked.
This package turns that history into labelled reports, top query shapes, metric
samples, the current value of every series and a text export, in batch and with
Structured Streaming.

Layout:
    schemas      declared table schemas and shared column lists
    sources      file, table and JDBC readers, table writers
    functions    column expressions (pattern matching, label text, number text)
    operators    DataFrame -> DataFrame building blocks
    plans        one function per named query, taking (spark, root)
    streaming    the streaming forms of the cycle-by-cycle jobs
"""
