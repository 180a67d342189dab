"""The volume forecast on later intervals, and the shun model on held-out entries."""

import pytest
from pyspark.sql import functions as F

from fleetmetrics.operators import cycles
from fleetmetrics.plans import forecast, prediction
from fleetmetrics.plans.digests import digest_count_deltas
from fleetmetrics.schemas import POOL_ENTRY
from fleetmetrics.sources.tables import load_tables
from tests.comparing import rows_of


def test_forecast_is_the_median_interval(spark):
    five = 5 * 60 * 1000
    # Made-up delta history.
    deltas = [
        ("a", "0x01", 10 * five, 900), ("a", "0x01", 11 * five, 6), ("a", "0x01", 11 * five + 9, 4), ("a", "0x01", 12 * five, 30),
        ("a", "0x01", 13 * five, 20), ("a", "0x02", 14 * five, 7), ("b", "0x01", 3 * five, 8),
    ]
    df = spark.createDataFrame(deltas, "instance string, digest string, scrape_id bigint, executions bigint")
    got = forecast.median_forecast(forecast.interval_executions(df), horizon_minutes=10).collect()
    found = {(r.instance, r.digest, int(r.interval_start.timestamp() * 1000) // five): r.forecast_executions for r in got}
    assert found == {
        ("a", "0x01", 15): 25, ("a", "0x01", 16): 25, ("a", "0x02", 15): 7, ("a", "0x02", 16): 7, ("b", "0x01", 4): 8, ("b", "0x01", 5): 8,
    }


def test_forecast_beats_the_mean_on_later_intervals(spark, data_dir):
    series = forecast.interval_executions(digest_count_deltas(spark, f"{data_dir}/sf0.1"))
    last = series.groupBy("instance").agg(F.max("interval").alias("last"))
    # The last interval is cut short; the two before it are held out.
    dated = series.join(last, "instance").filter("interval < last").cache()
    earlier = dated.filter("interval < last - 2")
    ahead = forecast.median_forecast(earlier.drop("last"), horizon_minutes=5)
    pairs = dated.filter("interval >= last - 2").join(ahead, ["instance", "digest"])
    errors = pairs.agg(*(F.avg(F.abs(F.col("executions") - F.col(c))) for c in ("forecast_executions", "mean_executions"))).first()
    dated.unpersist()
    assert errors[0] < errors[1]


def test_shun_model_beats_current_status_on_later_cycles(spark, data_dir):
    quality = prediction.shun_model_quality(spark, f"{data_dir}/sf0.01").first()
    assert quality.examples > 100 and 0 < quality.positives < quality.examples
    assert quality.model_auc > max(0.75, quality.baseline_auc - 0.01)
    assert quality.model_accuracy >= quality.baseline_accuracy - 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_cover_every_entry_of_the_latest_cycle(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    scores = prediction.backend_shun_prediction(spark, root)
    assert scores.filter(~F.coalesce(F.col("shun_probability").between(0, 1), F.lit(False))).count() == 0
    t = load_tables(spark, root)
    wanted = cycles.latest_pool_rows(t.conn_pool, t.scrape_log)
    assert rows_of(scores, POOL_ENTRY) == rows_of(wanted, POOL_ENTRY)
