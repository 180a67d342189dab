"""Keeping an operator's helper columns apart from those that its input happens to have."""

from pyspark.sql import DataFrame


def set_apart(docs: DataFrame, needed: list[str]) -> DataFrame:
    """``docs`` with all but the ``needed`` columns named by their place.

    Helper columns begin with an underscore, so none can meet a column of the user's.
    """
    return docs.toDF(*(c if c in needed else f"column {k}" for k, c in enumerate(docs.columns)))


def put_back(rows: DataFrame, docs: DataFrame, needed: list[str]) -> DataFrame:
    """The columns of ``docs`` under their own names, from rows made of ``set_apart``."""
    return rows.select(*(f"`{c}`" for c in set_apart(docs, needed).columns)).toDF(*docs.columns)
