"""Labelled documents to fit and judge classifiers with."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that fitting never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def one_label_each(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """``doc_id, _label`` of the documents that fitting may see.

    Documents of the held-out fold, null ids and null labels take no part; repeated labels of a
    document count once, as the larger one.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold))
    return usable.groupBy("doc_id").agg(F.max(label).alias("_label"))


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int) -> tuple[DataFrame, float]:
    """Up to ``most`` labelled documents of each class, and the share of ones among all labels.

    The choice among ``one_label_each`` depends only on ids. At most ``2 * most`` ids are
    broadcast to find the texts. Adds the column ``_label`` to ``docs``.
    """
    one_each = one_label_each(labels, label, folds, fold)
    share = one_each.agg(F.avg("_label")).first()[0]
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [one_each.filter(F.col("_label") == k).orderBy(*by_hash).limit(most) for k in (0, 1)]
    picked = chosen[0].unionByName(chosen[1]).withColumnRenamed("doc_id", "_labelled")
    return docs.join(F.broadcast(picked), docs["doc_id"] == picked["_labelled"]).drop("_labelled"), 0.0 if share is None else share
