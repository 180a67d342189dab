"""Text forms of labels and values used by the exposition export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_63 = 9223372036854775808.0
_TWO_POW_73 = 9444732965739290427392.0


def escape_label_value(col: Column) -> Column:
    """Backslash to two backslashes, then double quote and newline escaped."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def number_text(value: Column) -> Column:
    """A double as its exact integer when integral, else its shortest decimal form.

    Below 2^63 the cast to BIGINT is exact. Integral doubles from 2^63 up are
    multiples of 1024, so they are divided exactly, cast, and scaled back in DECIMAL.
    """
    integral = value == F.floor(value)
    small = F.abs(value) < F.lit(_TWO_POW_63)
    large = F.abs(value) < F.lit(_TWO_POW_73)
    scaled = (value / F.lit(1024.0)).cast("bigint").cast("decimal(38,0)") * F.lit(1024).cast("decimal(38,0)")
    return (
        F.when(integral & small, value.cast("bigint").cast("string"))
        .when(integral & large, scaled.cast("decimal(38,0)").cast("string"))
        .otherwise(value.cast("string"))
    )
