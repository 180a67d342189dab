"""Writers for the tables and text files the jobs produce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=("instance",), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, one folder per value of ``partition_by``.

    Rows are gathered by folder first, so small folders get one file; adaptive
    execution splits large ones over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def written(df: DataFrame, path: str, partition_by=("instance",)) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table, read back with ``df``'s schema."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_ordered_text(
    df: DataFrame, path: str, order, text_col: str = "line", partition_col: str = "instance", only_present=False
) -> None:
    """Write one text file set per ``partition_col`` with lines in ``order``.

    With ``only_present``, only the folders of values present in ``df`` are
    replaced and the others kept (dynamic partition overwrite).

    The rows are range-partitioned on the full sort key, so one large instance is
    spread over several tasks; within an instance folder, part files in name order
    hold the lines in order.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.select(partition_col, text_col).write.mode("overwrite").partitionBy(partition_col)
    if only_present:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(path)
