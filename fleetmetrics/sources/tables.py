"""The stored tables of a telemetry history, read from one folder.

A history folder holds ``<name>.parquet`` for each table of ``schemas.TABLES``. Snapshot
tables that grow by the cycle can be divided into a folder per UTC day, so that a reader of
few cycles neither lists nor opens the files of other days.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics import schemas
from fleetmetrics.sources.files import read_snapshots
from fleetmetrics.sources.sinks import write_table

DAY_MS = 86_400_000


@dataclass(frozen=True)
class Tables:
    scrape_log: DataFrame
    conn_pool: DataFrame
    query_digests: DataFrame
    repl_hostgroups: DataFrame
    exporter_config: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` in its declared columns, whatever folders it is divided into."""
    schema = schemas.TABLES[name]
    return read_snapshots(spark, table_path(root, name), schema, "parquet").select(*schema.fieldNames())


def append_by_day(rows: DataFrame, root: str, name: str) -> None:
    """Append snapshot rows to table ``name``, in a folder per day and instance.

    Every row of the table must be stored so; Spark doesn't read a mixture of layouts.
    """
    day = F.date_from_unix_date(F.floor(F.col("scrape_id") / DAY_MS).cast("int"))
    write_table(rows.withColumn("day", day), table_path(root, name), ("day", "instance"), mode="append")


def read_spans(spark: SparkSession, root: str, name: str, spans: list[tuple[int, int]]) -> DataFrame:
    """The rows of table ``name`` whose ``scrape_id`` lies in one of ``spans``, ends included.

    Of a table divided by day only the days that the spans touch are listed. Other tables are
    listed whole, and the filter skips row groups by their statistics.
    """
    schema, path = schemas.TABLES[name], table_path(root, name)
    days = {day for low, high in spans for day in range(low // DAY_MS, high // DAY_MS + 1)}
    names = ",".join(str(date(1970, 1, 1) + timedelta(days=day)) for day in sorted(days))
    try:
        rows = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/day={{{names}}}").select(*schema.fieldNames())
    except AnalysisException as err:  # not divided by day, or nothing stored on these days
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = read_table(spark, root, name)
    within = F.lit(False)
    for low, high in spans:
        within = within | F.col("scrape_id").between(low, high)
    return rows.filter(within)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Lazily bind every table of the history at ``root``; nothing is read yet."""
    return Tables(**{name: read_table(spark, root, name) for name in schemas.TABLES})
