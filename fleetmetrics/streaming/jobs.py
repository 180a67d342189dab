"""Streaming jobs driven by the collection-outcome log.

Every job reads ``scrape_log`` as a file stream. No watermark is set, so an
outcome row that arrives hours late is still handled. Each micro-batch is a set
of finished cycles; the batch jobs of ``fleetmetrics.plans`` then run on exactly
those cycles, with the snapshot tables read as stored:

* the snapshot scans are narrowed to the batch's ``scrape_id`` ranges, a filter
  the Parquet reader pushes down to row groups, and then gated to the batch's
  cycles by a semi-join; of tables divided by day, only the batch's own days are
  listed. So a micro-batch reads its own cycles and not the whole history;
* the replication map and the exporter settings are read whole: the map version
  in force for a cycle can be older than any cycle of the batch.

Outputs that hold one row per cycle, group or sample are written by
``foreachBatch`` to ``<out>/batch_id=<n>`` with overwrite, so a micro-batch
replayed after a failure replaces its own earlier output instead of adding to it.
Outputs that keep one row per series or per instance are streaming aggregates:
their state lives in the checkpoint, and each micro-batch writes the rows it
changed to ``<out>/batch_id=<n>``; the current table is, per key, the row of the
greatest batch (see ``read_changes``). Every ``COMPACT_EVERY`` batches the whole
current table is written to ``<out>-compacted/upto=<n>``, and readers start there.

Cycles are deduplicated with streaming ``dropDuplicates`` on the cycle key. Its
state holds one small key per cycle (a proxy adds about ten thousand a day), not
per snapshot row; on a large fleet run it on the RocksDB state store.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fleetmetrics import schemas
from fleetmetrics.operators import exposition, metrics
from fleetmetrics.operators.cycles import cycle_spans
from fleetmetrics.operators.metrics import PREFIX
from fleetmetrics.plans import config, digests, health, pool
from fleetmetrics.plans.metrics import history_samples
from fleetmetrics.schemas import SCOPE, SERIES
from fleetmetrics.sources.files import file_stream, read_snapshot_stream, read_snapshots
from fleetmetrics.sources.sinks import write_ordered_text
from fleetmetrics.sources.tables import Tables, read_spans, read_table, table_path

# The exporter's cycle: a trigger every 9 seconds of processing time when live.
TRIGGER_SECONDS = 9

# Changelogs are compacted every this many micro-batches (about 15 minutes live).
COMPACT_EVERY = 100

BATCH_ID = StructField("batch_id", LongType())

HEALTH = StructType(
    [
        StructField("instance", schemas.StringType()),
        StructField("cycles", LongType()),
        StructField("up_cycles", LongType()),
        StructField("connect_failures", LongType()),
        StructField("pool_failures", LongType()),
        StructField("digest_failures", LongType()),
        StructField("last_scrape_id", LongType()),
        StructField("last_up", schemas.DoubleType()),
        StructField("last_success_scrape_id", LongType()),
    ]
)


def outcome_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """The outcome log as a stream of new files under ``path``, with the declared schema."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_snapshot_stream(spark, path, schemas.SCRAPE_LOG, fmt, **options)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")
    return writer.start()


def batch_tables(root: str, outcomes: DataFrame) -> Tables | None:
    """The stored tables with ``scrape_log`` replaced by one micro-batch of outcome rows.

    Snapshot scans keep only the ``scrape_id`` ranges of the batch's cycles. Returns None for
    an empty batch.
    """
    spark, spans = outcomes.sparkSession, cycle_spans(outcomes)
    if not spans:
        return None
    return Tables(
        scrape_log=outcomes,
        conn_pool=read_spans(spark, root, "conn_pool", spans),
        query_digests=read_spans(spark, root, "query_digests", spans),
        repl_hostgroups=read_table(spark, root, "repl_hostgroups"),
        exporter_config=read_table(spark, root, "exporter_config"),
    )


def ensure_folder(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create the table folder ``path`` when it is missing, holding no rows yet.

    A file stream fails on a folder that does not exist, and a job that has not
    run a micro-batch yet has written nothing. An empty write of ``schema`` with
    the ``batch_id`` partition column makes the folder without adding a file.
    """
    full = StructType([*schema.fields, BATCH_ID])
    try:
        spark.read.schema(full).parquet(path)
    except AnalysisException:
        empty = spark.createDataFrame([], full)
        empty.write.mode("append").partitionBy("batch_id").parquet(path)


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _per_cycle_writer(root: str, out: str, build, side=None):
    """A ``foreachBatch`` handler writing ``build(tables)`` of each micro-batch's cycles.

    ``side``, when given, is ``(folder, build_side)`` for a second output of the same
    cycles, such as the rows set aside as undecodable.
    """

    def handle(outcomes: DataFrame, batch_id: int) -> None:
        outcomes = outcomes.persist()
        try:
            t = batch_tables(root, outcomes)
            if t is None:
                return
            build(t).write.mode("overwrite").parquet(_batch_folder(out, batch_id))
            if side is not None:
                folder, build_side = side
                build_side(t).write.mode("overwrite").parquet(_batch_folder(folder, batch_id))
        finally:
            outcomes.unpersist()

    return handle


def _changes_writer(out: str, schema: StructType, key: list[str], compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` handler writing the keys a stateful aggregate changed.

    Every ``compact_every`` batches the current table is also written whole as a
    compacted copy, so readers skip the older change folders.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(_batch_folder(out, batch_id))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changes(changed.sparkSession, out, schema, key, batch_id)

    return handle


def read_appended(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All rows appended under ``out`` by per-cycle micro-batches, without ``batch_id``."""
    full = StructType([*schema.fields, BATCH_ID])
    return spark.read.schema(full).parquet(out).select(*schema.fieldNames())


def _compacted_folder(out: str) -> str:
    return f"{out.rstrip('/')}-compacted"


def _latest_compaction(spark: SparkSession, out: str, schema: StructType, before: int | None = None):
    """``(upto, rows)`` of the newest compacted copy of ``out`` (older than ``before``), or None."""
    full = StructType([*schema.fields, StructField("upto", LongType())])
    try:
        copies = spark.read.schema(full).parquet(_compacted_folder(out))
        if before is not None:
            copies = copies.filter(F.col("upto") < F.lit(before))
        upto = copies.agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    if upto is None:
        return None
    return upto, copies.filter(F.col("upto") == F.lit(upto)).drop("upto")


def read_changes(
    spark: SparkSession, out: str, schema: StructType, key: list[str], upto: int | None = None
) -> DataFrame:
    """The current table of a changelog: per ``key``, the row of the greatest batch.

    Starts from the newest compacted copy, when there is one, and reads only the
    change folders written after it (partition pruning on ``batch_id``). With
    ``upto``, the table as of that batch.
    """
    full = StructType([*schema.fields, BATCH_ID])
    values = [c for c in schema.fieldNames() if c not in key]
    changes = spark.read.schema(full).parquet(out)
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= F.lit(upto))
    compacted = _latest_compaction(spark, out, schema, before=upto)
    if compacted is not None:
        done, rows = compacted
        changes = changes.filter(F.col("batch_id") > F.lit(done)).unionByName(
            rows.withColumn("batch_id", F.lit(done).cast("bigint"))
        )
    latest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return changes.groupBy(*key).agg(latest).select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, out: str, schema: StructType, key: list[str], upto: int) -> None:
    """Write the current table as of batch ``upto`` as a compacted copy of ``out``.

    It is built from the previous copy and the changes since; a copy for the same
    batch, left by a replayed micro-batch, is replaced.
    """
    current = read_changes(spark, out, schema, key, upto=upto)
    current.write.mode("overwrite").parquet(f"{_compacted_folder(out)}/upto={upto}")


def run_loading(
    spark: SparkSession, path: str, name: str, out: str, checkpoint: str, fmt: str = "csv", null_value: str = "",
    once: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the typed rows of table ``name`` from every file that lands under ``path``.

    The new files of a trigger are read as a batch, so each CSV file binds by its own header.
    ``read_appended`` gives the table. A trigger that runs again replaces what it wrote.
    """
    schema = schemas.TABLES[name]
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    ensure_folder(spark, out, schema)

    def handle(landed: DataFrame, batch_id: int) -> None:
        files = [row.path for row in landed.collect()]  # names only, of this trigger's files
        if files:
            rows = read_snapshots(landed.sparkSession, files, schema, fmt, null_value)
            rows.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(file_stream(spark, path, **options).writeStream.foreachBatch(handle), checkpoint, once)


def _outcomes(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    return outcome_stream(spark, table_path(root, "scrape_log"), max_files_per_trigger=max_files_per_trigger)


def run_samples(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    once: bool = False,
    prefix: str = PREFIX,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the pool, digest and up samples of each cycle as its outcome row arrives."""
    outcomes = _outcomes(spark, root, max_files_per_trigger).dropDuplicates(SCOPE)
    ensure_folder(spark, out, schemas.SAMPLES)
    handle = _per_cycle_writer(root, out, lambda t: history_samples(t, prefix))
    return _start(outcomes.writeStream.foreachBatch(handle), checkpoint, once)


def current_series(spark: SparkSession, out: str) -> DataFrame:
    """The current-series table kept by ``run_latest_gauges`` under ``out``."""
    return read_changes(spark, out, schemas.CURRENT, SERIES)


def _export_writer(out: str, export: str, prefix: str, compact_every: int = COMPACT_EVERY):
    """Write the changed series, then rewrite the text export of the instances they touch."""
    write_changes = _changes_writer(out, schemas.CURRENT, SERIES, compact_every)

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_changes(changed, batch_id)
        spark = changed.sparkSession
        touched = spark.read.parquet(_batch_folder(out, batch_id)).select("instance").distinct()
        current = current_series(spark, out).join(touched, "instance", "left_semi")
        lines = exposition.exposition_lines(current, metrics.metric_catalog(spark, prefix), prefix)
        write_ordered_text(lines, export, exposition.LINE_ORDER, only_present=True)

    return handle


def run_latest_gauges(
    spark: SparkSession,
    samples_dir: str,
    out: str,
    checkpoint: str,
    once: bool = False,
    export: str | None = None,
    prefix: str = PREFIX,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep every series' latest sample, fed by the sample table ``run_samples`` appends.

    The state is one row per series: the value of the greatest ``(scrape_id,
    row_seq)`` seen, so a late, older cycle never overwrites a newer one and a
    replayed sample changes nothing. With ``export``, the text export of every
    instance with a changed series is rewritten after each trigger.
    """
    schema = StructType([*schemas.SAMPLES.fields, BATCH_ID])
    ensure_folder(spark, samples_dir, schemas.SAMPLES)
    ensure_folder(spark, out, schemas.CURRENT)
    samples = spark.readStream.schema(schema).parquet(samples_dir)
    state = metrics.latest_gauges(samples)
    if export is None:
        handle = _changes_writer(out, schemas.CURRENT, SERIES, compact_every)
    else:
        handle = _export_writer(out, export, prefix, compact_every)
    writer = state.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, checkpoint, once)


def run_health_samples(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    once: bool = False,
    prefix: str = PREFIX,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each cycle's up sample to a Parquet table as its outcome row arrives.

    The file sink commits each micro-batch once, and a repeated outcome row is
    dropped by the cycle key, so neither copies nor restarts add samples.
    """
    samples = metrics.health_samples(_outcomes(spark, root, max_files_per_trigger), prefix)
    writer = samples.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, once)


def run_digest_top(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rank each cycle's digests once its outcome row shows the digest stage completed."""
    outcomes = _outcomes(spark, root, max_files_per_trigger).dropDuplicates(SCOPE)
    handle = _per_cycle_writer(root, out, digests.published_top)
    return _start(outcomes.writeStream.foreachBatch(handle), checkpoint, once)


def run_pool_report(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    quarantine: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Label each cycle's pool snapshot as its outcome row arrives.

    Undecodable rows of the same cycles go to ``quarantine`` with the first
    offending column.
    """
    outcomes = _outcomes(spark, root, max_files_per_trigger).dropDuplicates(SCOPE)
    handle = _per_cycle_writer(root, out, pool.pool_report, side=(quarantine, pool.quarantined_report_rows))
    return _start(outcomes.writeStream.foreachBatch(handle), checkpoint, once)


def run_instance_health(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the per-instance health summary current as outcome rows arrive in any order."""
    outcomes = _outcomes(spark, root, max_files_per_trigger).dropDuplicates(SCOPE)
    ensure_folder(spark, out, HEALTH)
    state = health.health_summary(outcomes)
    handle = _changes_writer(out, HEALTH, ["instance"], compact_every)
    writer = state.writeStream.outputMode("update").foreachBatch(handle)
    return _start(writer, checkpoint, once)


def run_exporter(spark: SparkSession, root: str, out: str, once: bool = False, prefix: str = PREFIX):
    """The exporter fleet: check settings, then samples, current series and text export.

    Settings that do not parse are written to ``<out>/invalid_settings`` and
    returned; those instances publish pool and up series but no digest series.
    The sample stream and the current-series stream then run together (one after
    the other with ``once``); after each trigger of the second, the export under
    ``<out>/exposition`` is rewritten for the instances whose series changed. All
    progress is kept under ``<out>/checkpoints``, so a restart with the same
    ``out`` resumes where the last run stopped.

    Returns ``(invalid settings, [streaming queries])``.
    """
    invalid = config.invalid_settings(spark, root)
    invalid.write.mode("overwrite").parquet(f"{out}/invalid_settings")
    invalid = spark.read.parquet(f"{out}/invalid_settings")
    samples = run_samples(spark, root, f"{out}/samples", f"{out}/checkpoints/samples", once, prefix)
    if once:
        samples.awaitTermination()
    gauges = run_latest_gauges(
        spark, f"{out}/samples", f"{out}/current", f"{out}/checkpoints/current", once, f"{out}/exposition", prefix
    )
    return invalid, [samples, gauges]
