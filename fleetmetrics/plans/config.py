"""Exporter settings: raw include/exclude pattern settings parsed per instance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import patterns_of, setting_elements
from fleetmetrics.sources.tables import read_table


def _parsed(exporter_config: DataFrame) -> DataFrame:
    """``exporter_config`` with both parsed lists (NULL when invalid) and ``valid``.

    Three projections, so each setting is split once and each list built once.
    """
    inc, exc = F.col("include_query_pattern"), F.col("exclude_query_pattern")
    elements = exporter_config.select(
        "instance", inc, exc, setting_elements(inc).alias("_inc"), setting_elements(exc).alias("_exc")
    )
    parsed = elements.select(
        "instance", inc, exc,
        patterns_of(inc, F.col("_inc")).alias("include_patterns"),
        patterns_of(exc, F.col("_exc")).alias("exclude_patterns"),
    )
    return parsed.withColumn("valid", F.col("include_patterns").isNotNull() & F.col("exclude_patterns").isNotNull())


def parse_config(exporter_config: DataFrame) -> DataFrame:
    """One row per exporter: parsed lists (NULL when invalid) and ``valid``."""
    return _parsed(exporter_config).select("instance", "include_patterns", "exclude_patterns", "valid")


def parse_pattern_config(spark: SparkSession, root: str) -> DataFrame:
    """Each exporter's settings as pattern lists, invalid settings flagged, not fatal."""
    return parse_config(read_table(spark, root, "exporter_config"))


def invalid_settings(spark: SparkSession, root: str) -> DataFrame:
    """The exporters of which a setting is invalid, with the raw text of both."""
    invalid = _parsed(read_table(spark, root, "exporter_config")).filter(~F.col("valid"))
    return invalid.select("instance", "include_query_pattern", "exclude_query_pattern")
