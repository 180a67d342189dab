"""The metrics exposition text of the current series.

For each instance and each family with a series: a ``# HELP`` line (kind 0), a
``# TYPE … gauge`` line (kind 1) and one line per series (kind 2) of the form
``metric{name="value",…} number``, listing only the family's labels, sorted by
name. The ``up`` family prints no braces.

Help and type lines come from a join of the distinct ``(instance, metric)``
pairs with the twelve-row family catalog, which Spark broadcasts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.text import escape_label_value, number_text
from fleetmetrics.operators.metrics import DIGEST_FAMILIES, DIGEST_LABELS, POOL_FAMILIES, POOL_LABELS, PREFIX


def _label_block(labels: list[str]):
    parts = [F.concat(F.lit(f'{name}="'), escape_label_value(F.col(name)), F.lit('"')) for name in sorted(labels)]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def sample_lines(current: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Kind-2 lines of every current series."""
    pool = [f"{prefix}_{n}" for n, _, _ in POOL_FAMILIES]
    digest = [f"{prefix}_{n}" for n, _, _ in DIGEST_FAMILIES]
    labels = (
        F.when(F.col("metric").isin(pool), _label_block(POOL_LABELS))
        .when(F.col("metric").isin(digest), _label_block(DIGEST_LABELS))
        .otherwise(F.lit(""))
    )
    line = F.concat(F.col("metric"), labels, F.lit(" "), number_text(F.col("value")))
    return current.select("instance", "metric", F.lit(2).alias("kind"), line.alias("line"))


def exposition_lines(current: DataFrame, catalog: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """All lines of the export: ``instance, metric, kind, line``."""
    families = current.select("instance", "metric").distinct().join(F.broadcast(catalog), "metric")
    help_lines = families.select(
        "instance", "metric", F.lit(0).alias("kind"),
        F.concat(F.lit("# HELP "), F.col("metric"), F.lit(" "), F.col("help")).alias("line"),
    )
    type_lines = families.select(
        "instance", "metric", F.lit(1).alias("kind"),
        F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" "), F.col("type")).alias("line"),
    )
    out = help_lines.unionByName(type_lines).unionByName(sample_lines(current, prefix))
    return out.select("instance", "metric", F.col("kind").cast("int"), "line")


LINE_ORDER = ["instance", "metric", "kind", "line"]
