"""Compare a Spark result with rows computed another way, as multisets."""

import math

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    return value


def rows_of(df: DataFrame, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def tuples_of(records, columns):
    return sorted((tuple(_norm(rec[c]) for c in columns) for rec in records), key=repr)


def assert_same_rows(actual: DataFrame, expected_records, columns):
    got = rows_of(actual, columns)
    want = tuples_of(expected_records, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
