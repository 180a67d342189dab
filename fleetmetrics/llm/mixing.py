"""Mixing sources to target weights.

Every source gets its weighted share of the wanted size, but never more than a number of
passes over its documents; what a source cannot use goes to the others by weight. Inside a
source, documents are taken whole: all of them as often as the target holds the source, and
a seeded part of them once more.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.llm.columns import put_back, set_apart
from fleetmetrics.sources.workdir import run_folder

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
EPOCHS = 2.0
SEED = 11

#: The documents of a source are ordered by a hash and looked at in slices of about so many.
SLICE_DOCS = 8192
#: A source's choice is close enough once it misses its target by at most this share.
CLOSE = 0.001

WORDS = r"[^\x20\x09-\x0D]+"


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def fill_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, epochs: float = EPOCHS) -> DataFrame:
    """``source, source_size, documents, target`` from one row per source.

    Sources in code point order, null last, take the weights in turn. The level that targets
    share, as a multiple of the weight, rises while sources reach their cap; each round is
    one sum over the sources and at least one more source is full after it.
    """
    # The order needs one task, over one small row per source.
    turn = (F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    weighed = weighed.withColumn("_cap", F.col("source_size") * float(epochs)).checkpoint()
    wanted = min(total, epochs) * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = F.col("_cap") <= F.lit(level) * F.col("_weight")
        count, used, free = weighed.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("_cap")).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("_weight"))),
        ).first()
        if count == full or not free:
            break
        full, level = count, max(level, (wanted - used) / free)
    share = F.least("_cap", F.lit(level) * F.col("_weight"))
    return weighed.withColumn("target", share).drop("_weight", "_cap")


def _choose(rows: pd.DataFrame, skipped: bool) -> pd.DataFrame:
    """Take the documents of a slice in turn as long as they fit, and skip the others.

    One row without a place says up to which place none was skipped and what is left of the
    target; the others name the documents taken after the first skipped one.
    """
    rows = rows.sort_values("place")
    left, close, cut, picks = float(rows["left"].iloc[0]), float(rows["close"].iloc[0]), int(rows["place"].iloc[0]) - 1, []
    for place, size in zip(rows["place"].tolist(), rows["size"].tolist(), strict=True):
        if left <= close:
            break
        if size > left:
            skipped = True
        else:
            left -= size
            if not skipped:
                cut = place
            elif size:
                picks.append(place)
    out = pd.DataFrame({"place": pd.array([None, *picks], "Int64")})
    return out.assign(source=rows["source"].iloc[0], slice=rows["slice"].iloc[0], cut=cut, left=left)


def _fill(places: DataFrame, rest: DataFrame, skipped: bool) -> DataFrame:
    """Fill ``rest`` from the slices after ``done``, up to the one in which it runs out.

    Returns the rows of ``_choose`` for that slice. Once documents were ``skipped``, those
    taken from the slices before it are named too; otherwise these are taken whole.
    """
    joined = places.withColumnRenamed("source", "_source").join(rest, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    open_ = joined.withColumn("slice", F.call_function("shiftright", "place", 63 - F.col("bits"))).filter("slice > done")
    if skipped:
        open_ = open_.filter("size > 0 AND size <= left")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = open_.groupBy("source", "slice", "left").agg(F.sum("size").alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(before), F.lit(0))
    )
    end = sums.filter("_before <= left AND _before + _size > left").select(F.col("source").alias("_source"), F.col("slice").alias("_end"), "_before")
    beside = open_.join(end, F.col("source").eqNullSafe(F.col("_source")), "left")
    last = beside.filter("slice = _end").withColumn("left", F.col("left") - F.col("_before"))
    chosen = last.select("source", "slice", "place", "size", "left", "close").groupBy("source").applyInPandas(
        lambda rows: _choose(rows, skipped), "place long, source string, slice long, cut long, left double"
    )
    if skipped:
        chosen = chosen.unionByName(beside.filter("_end IS NULL OR slice < _end").select("place", "source"), allowMissingColumns=True)
    return chosen


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, epochs: float = EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """How each source is taken: ``source, source_size, target, passes, cut``, and ``source, place``.

    Every document is taken ``passes`` times, and once more if its place is up to ``cut`` or
    in the second table. That table fills what the first document that did not fit left open,
    so for each source it has fewer rows than that document has words. Slices are gone through
    until the target is met closely or no later document fits; as places are random, few
    slices hold a document shorter than all that were skipped, and the others cost no round.
    Both are stored, so that later joins know how small they are.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mix")
    docs.select("source", _place(seed).alias("place"), size_in_words(F.col("text")).alias("size")).groupBy(
        "source", "place"
    ).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places").select("source", "place", "size", "rows")
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("rows").alias("documents"))
    targets = fill_targets(sizes, weights, total, epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("int"))
    targets = targets.withColumn("_left", F.col("target") - F.col("passes") * F.col("source_size"))
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("documents") / F.lit(SLICE_DOCS)))).cast("int")
    targets.withColumn("_bits", bits).drop("documents").write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    limits = targets.select("source", F.col("_left").alias("left"), (F.col("target") * CLOSE).alias("close"), F.col("_bits").alias("bits"))
    rest = limits.filter("left > 0").withColumn("done", F.lit(-1))
    steps = []
    while not steps or not rest.isEmpty():
        path = f"{folder}/filled-{len(steps)}"
        _fill(places.drop("rows"), rest, skipped=bool(steps)).write.parquet(path)
        steps.append(path)
        ended = spark.read.parquet(path).filter("place IS NULL").select(F.col("source").alias("_source"), "left", F.col("slice").alias("done"))
        rest = limits.drop("left").join(ended, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        rest = rest.filter((F.col("left") > F.col("close")) & (F.col("done") + 1 < F.pow(F.lit(2.0), "bits")))

    cuts = spark.read.parquet(steps[0]).filter("place IS NULL").select(F.col("source").alias("_source"), "cut")
    nothing = F.when(F.col("_left") > 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-1))
    targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "passes", F.coalesce("cut", nothing).alias("cut")
    ).write.parquet(f"{folder}/plan")
    spark.read.parquet(*steps).filter("place IS NOT NULL").select("source", "place").write.parquet(f"{folder}/picks")
    return spark.read.parquet(f"{folder}/plan"), spark.read.parquet(f"{folder}/picks")


def _with_times(docs: DataFrame, plan: DataFrame, picks: DataFrame, seed: int) -> tuple[DataFrame, Column]:
    """``docs`` beside the plan of their source in the column ``_mix``, and how often each is taken."""
    named = plan.select(F.struct("*").alias("_mix"))
    beside = docs.withColumn("_place", _place(seed)).join(named, docs["source"].eqNullSafe(F.col("_mix.source")))
    picked = picks.select(F.struct("*").alias("_pick"))
    same = (F.col("_place") == F.col("_pick.place")) & docs["source"].eqNullSafe(F.col("_pick.source"))
    more = (F.col("_place") <= F.col("_mix.cut")) | F.col("_pick").isNotNull()
    return beside.join(picked, same, "left"), F.col("_mix.passes") + more.cast("int")


def mix_sizes(docs: DataFrame, seed: int = SEED, **wanted) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per row of ``docs``; sizes count words.

    Null texts have the size zero. Rows with the same id and text are taken alike. Reruns
    with the same seed agree.
    """
    beside, times = _with_times(docs.select("doc_id", "text", "source"), *plan_mix(docs, seed=seed, **wanted), seed)
    sized = beside.select("doc_id", size_in_words(F.col("text")).alias("size"), "_mix", times.alias("_times"))
    return sized.select("doc_id", "size", "_mix.source_size", "_mix.target", (F.col("size") * F.col("_times")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = SEED, **wanted) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, in their own columns.

    Null and empty texts have no words; they are taken as often as their source as a whole.
    Rows with the same id and text are taken alike. A null source is a source of its own. An
    empty table stays empty.
    """
    named = ["doc_id", "text", "source"]
    apart = set_apart(docs, named)
    beside, times = _with_times(apart, *plan_mix(apart, seed=seed, **wanted), seed)
    return put_back(beside.withColumn("_mix", F.explode(F.array_repeat(F.lit(0), times))), docs, named)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document the default mix takes."""
    return mix_sizes(spark.read.parquet(f"{root}/documents.parquet"))
