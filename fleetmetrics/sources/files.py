"""Read snapshot files of any supported format with a declared schema.

Parquet binds columns by name natively. CSV and JSON lines are read with every
declared column as text, bound by name, then converted with ``try_cast`` so a
field that does not fit its type becomes NULL instead of failing the job; a
declared column missing from the files is NULL throughout. Text is never trimmed
or re-cased.
"""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FORMATS = ("parquet", "json", "csv")


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(raw: DataFrame, schema: StructType) -> DataFrame:
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(f"`{field.name}`")
            if not isinstance(field.dataType, StringType):
                col = col.try_cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def _reader(reader, schema: StructType, fmt: str, null_value: str = ""):
    if fmt == "parquet":
        return reader.schema(schema).format("parquet")
    if fmt == "json":
        return reader.schema(_as_text(schema)).format("json").option("mode", "PERMISSIVE")
    if fmt == "csv":
        # Header names bind the columns; without a schema every column reads as text.
        return (
            reader.format("csv")
            .option("header", "true")
            .option("inferSchema", "false")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", null_value)
            .option("mode", "PERMISSIVE")
        )
    raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")


def _by_header(spark: SparkSession, path: str | list[str]) -> list[tuple[DataFrameReader, str | list[str]]]:
    """Readers and files of each different CSV header under ``path``.

    Spark binds all files of one read by the first one's header, so each header needs
    its own. Only the names of files whose folder mixes headers pass through the driver.
    """
    # The first block of each file, whose rows stand in order.
    lines = spark.read.text(path).filter("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).persist()  # a line per file
    try:
        if headers.select("header").distinct().count() < 2:
            return [(spark.read, path)]
        groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    finally:
        headers.unpersist()
    is_pattern = not isinstance(path, str) or any(ch in path for ch in "*?[{")
    reader = (lambda: spark.read) if is_pattern else (lambda: spark.read.option("basePath", path))
    return [(reader(), [unquote(file) for file in group.files]) for group in groups]


def read_snapshots(
    spark: SparkSession, path: str | list[str], schema: StructType, fmt: str = "parquet", null_value: str = ""
) -> DataFrame:
    """Batch read of ``path``, or of several, in ``fmt`` with the declared ``schema``.

    In CSV, ``null_value`` is the field text that stands for NULL. With the default
    empty text, an empty field, quoted or not, is NULL; producers that write empty
    strings should mark NULL with another text (such as ``\\N``).
    """
    if fmt == "csv":
        parts = [_typed(_reader(r, schema, fmt, null_value).load(files), schema) for r, files in _by_header(spark, path)]
        return reduce(DataFrame.unionByName, parts)
    raw = _reader(spark.read, schema, fmt, null_value).load(path)
    return raw if fmt == "parquet" else _typed(raw, schema)


def _one_entry_glob(path: str) -> str:
    """``dir/{name}``: a glob matching exactly ``path``.

    The file stream source needs a folder as its base; as a glob, ``path`` may be
    one file as well as a folder of files.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


def file_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """The paths of the files under ``path``, in the column ``path``, as they land; none is opened."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(_one_entry_glob(path)).select("path")


def read_snapshot_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Streaming read of the files under ``path``; new files are picked up as they land.

    CSV files of a stream must hold the declared columns in their order; others fail. For files
    with headers of their own, ``streaming.jobs.run_loading`` keeps a table up to date instead.
    """
    path = _one_entry_glob(path)
    reader = spark.readStream
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "csv":
        # A stream needs its schema up front: read the declared columns as text by header name.
        reader = reader.schema(_as_text(schema)).option("enforceSchema", "false")
        reader = reader.format("csv").option("header", "true").option("multiLine", "true").option("escape", '"')
        reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        return _typed(reader.load(path), schema)
    raw = _reader(reader, schema, fmt).load(path)
    return raw if fmt == "parquet" else _typed(raw, schema)
