"""Which backend entries will be SHUNNED at their next completed pool cycle.

Every gated pool row whose entry also has a row in the instance's next completed
cycle is one training example: features of the entry at this cycle, label whether
the next cycle shows it SHUNNED. A NULL counter counts as zero and sets a feature
of its own, so no entry is left out. Features come from the row and from the growth
of its running totals since the entry's previous cycle (restarts counted from
zero), all built with window functions partitioned by entry, one row per cycle.
A logistic regression (Spark ML, fitted with distributed aggregates) learns the
weights; the rows of each instance's latest completed cycle are then scored.

``shun_model_quality`` learns from the earlier cycles of each instance and judges
the later ones, next to predicting that an entry keeps its current status.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.schemas import POOL_ENTRY
from fleetmetrics.sources.tables import load_tables
from fleetmetrics.sources.workdir import checkpoint_root

FEATURES = [
    "shunned_now",
    "online_now",
    "offline_now",
    "err_growth",
    "ok_growth",
    "err_share",
    "latency_ms",
    "used_share",
    "queries_growth_log",
    "cycles_since_change",
    "counters_missing",
]

COUNTERS = ["ConnERR", "ConnOK", "ConnUsed", "ConnFree", "Queries", "Latency_us"]

# Cycles up to this share of an instance's history are for learning, in tenths.
LEARNED_TENTHS = 7


def _growth(col: str, prev: str):
    return F.when(F.col(prev).isNull(), F.lit(0)).when(F.col(col) < F.col(prev), F.col(col)).otherwise(
        F.col(col) - F.col(prev)
    )


def numbered_cycles(scrape_log: DataFrame) -> DataFrame:
    """Completed pool cycles numbered from 1 per instance (``k`` of ``last_k``)."""
    w = Window.partitionBy("instance")
    numbered = cycles.pool_cycles(scrape_log).withColumn("k", F.row_number().over(w.orderBy("scrape_id")))
    return numbered.withColumn("last_k", F.count(F.lit(1)).over(w))


def entry_features(t) -> DataFrame:
    """Feature rows of every gated pool row, with ``label`` where the next cycle shows the entry."""
    rows = cycles.gated_pool_rows(t.conn_pool, t.scrape_log).join(numbered_cycles(t.scrape_log), ["instance", "scrape_id"])
    w = Window.partitionBy(*POOL_ENTRY).orderBy("scrape_id")
    missing = F.greatest(*(F.isnull(c).cast("double") for c in COUNTERS))
    rows = rows.select(
        *POOL_ENTRY, "scrape_id", "status", "k", "last_k", missing.alias("counters_missing"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTERS),
    )
    staged = rows.select(
        "*",
        F.lag("ConnERR").over(w).alias("_prev_err"),
        F.lag("ConnOK").over(w).alias("_prev_ok"),
        F.lag("Queries").over(w).alias("_prev_q"),
        F.lag("status").over(w).alias("_prev_status"),
        F.when(F.lead("k").over(w) == F.col("k") + 1, F.lead("status").over(w)).alias("next_status"),
    )
    changed = (F.col("_prev_status").isNull() | (F.col("_prev_status") != F.col("status"))).cast("int")
    staged = staged.withColumn("_run", F.sum(changed).over(w))
    run_w = Window.partitionBy(*POOL_ENTRY, "_run").orderBy("scrape_id")
    err = _growth("ConnERR", "_prev_err").cast("double")
    ok = _growth("ConnOK", "_prev_ok").cast("double")
    pooled = (F.col("ConnUsed") + F.col("ConnFree")).cast("double")
    return staged.select(
        *POOL_ENTRY,
        "scrape_id",
        "status",
        "k",
        "last_k",
        "counters_missing",
        (F.col("status") == "SHUNNED").cast("double").alias("shunned_now"),
        (F.col("status") == "ONLINE").cast("double").alias("online_now"),
        F.col("status").startswith("OFFLINE").cast("double").alias("offline_now"),
        F.log1p(err).alias("err_growth"),
        F.log1p(ok).alias("ok_growth"),
        F.when(err + ok > 0, err / (err + ok)).otherwise(F.lit(0.0)).alias("err_share"),
        (F.col("Latency_us") / F.lit(1000.0)).alias("latency_ms"),
        F.when(pooled > 0, F.col("ConnUsed") / pooled).otherwise(F.lit(0.0)).alias("used_share"),
        F.log1p(_growth("Queries", "_prev_q").cast("double")).alias("queries_growth_log"),
        (F.row_number().over(run_w) - 1).cast("double").alias("cycles_since_change"),
        F.when(F.col("next_status").isNotNull(), (F.col("next_status") == "SHUNNED").cast("double")).alias("label"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_shun_model(examples: DataFrame):
    return _pipeline().fit(examples.filter(F.col("label").isNotNull()))


def _scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("shun_probability", vector_to_array("probability")[1])


def backend_shun_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each entry of the latest completed pool cycle is SHUNNED at its next one."""
    t = load_tables(spark, root)
    features = entry_features(t)
    # LogisticRegression caches its training rows itself while it iterates.
    model = fit_shun_model(features)
    latest = cycles.latest_cycle(cycles.pool_cycles(t.scrape_log))
    current = features.join(latest, ["instance", "scrape_id"], "left_semi")
    return _scored(model, current).select(
        *POOL_ENTRY,
        "scrape_id",
        "status",
        "shun_probability",
        (F.col("prediction") == 1.0).alias("predicted_shunned"),
    )


def _auc(scored: DataFrame, score: str) -> float:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, numBins=0).evaluate(scored)


def shun_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC and accuracy of the model and of predicting the current status, in one row.

    Measures are NULL without examples, and both AUCs without examples of both kinds.
    """
    checkpoint_root(spark)
    examples = entry_features(load_tables(spark, root)).filter(F.col("label").isNotNull())
    learned = examples.filter((F.col("k") + 1) * 10 <= F.col("last_k") * LEARNED_TENTHS)
    judged = examples.filter(F.col("k") * 10 > F.col("last_k") * LEARNED_TENTHS)
    if learned.isEmpty():  # nothing learned: the model can only repeat the current status
        scored = judged.withColumn("shun_probability", F.col("shunned_now")).withColumn("prediction", F.col("shunned_now"))
    else:
        scored = _scored(fit_shun_model(learned), judged)
    scored = scored.select("label", "shunned_now", "shun_probability", "prediction").checkpoint()
    summary = scored.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("shunned_now") == F.col("label")).cast("double")).alias("baseline_accuracy"),
    )
    examples_found, positives = summary.first()[:2]
    both = 0 < positives < examples_found
    aucs = [F.lit(_auc(scored, c) if both else None).cast("double") for c in ("shun_probability", "shunned_now")]
    return summary.select(
        "examples", "positives", aucs[0].alias("model_auc"), "model_accuracy", aucs[1].alias("baseline_auc"), "baseline_accuracy"
    )
