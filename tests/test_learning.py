"""Learning jobs on held-out rows: AUC thresholds for the classifiers, sane outputs for the rest."""

import os

import pytest
from pyspark.sql import functions as F

from martlake import catalog
from martlake.plans.warehouse import Warehouse

MIN_PER_LABEL = 100


@pytest.fixture(scope="module")
def big_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def auc(df):
    """Area under the ROC curve of ``score`` against ``label``, ties counting half."""
    ranked = df.select("score", "label").withColumn("r", F.expr("rank() over (order by score)"))
    ties = df.groupBy("score").agg(F.count(F.lit(1)).alias("t"))
    mid = ranked.join(ties, "score").withColumn("mid", F.col("r") + (F.col("t") - 1) / 2.0)
    s = mid.agg(F.sum(F.when(F.col("label") == 1, F.col("mid"))).alias("rs"),
                F.sum(F.col("label")).alias("n1"), F.count(F.lit(1)).alias("n")).first()
    n1, n0 = s.n1, s.n - s.n1
    return n1, n0, (s.rs - n1 * (n1 + 1) / 2) / (n1 * n0)


def _check(n1, n0, value, threshold):
    if min(n1, n0) >= MIN_PER_LABEL:
        assert value >= threshold, f"AUC {value:.3f} below {threshold}"


def test_late_delivery_auc(spark, big_dir):
    w = Warehouse.from_dir(spark, big_dir)
    truth = w.stg_orders.groupBy("order_id").agg(
        (F.to_date(F.min("order_delivered_customer_date")) > F.to_date(F.min("order_estimated_delivery_date")))
        .cast("int").alias("label"))
    scores = catalog.late_delivery_model(spark, big_dir)
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    _check(*auc(scores.join(truth, "order_id").select(F.col("late_probability").alias("score"), "label")), 0.60)


def test_low_review_auc(spark, big_dir):
    w = Warehouse.from_dir(spark, big_dir)
    truth = w.stg_reviews.groupBy("review_id", "order_id").agg(
        (F.min("review_score") <= 2).cast("int").alias("label"))
    scores = catalog.low_review_model(spark, big_dir)
    joined = scores.join(truth, ["review_id", "order_id"]).select(F.col("low_score_probability").alias("score"), "label")
    _check(*auc(joined), 0.70)


def test_review_sentiment_auc(spark, big_dir):
    w = Warehouse.from_dir(spark, big_dir)
    truth = w.stg_reviews.groupBy("review_id", "order_id").agg(
        (F.min("review_score") <= 2).cast("int").alias("label"))
    scores = catalog.review_text_sentiment(spark, big_dir)
    joined = scores.join(truth, ["review_id", "order_id"]).select(F.col("negative_probability").alias("score"), "label")
    _check(*auc(joined), 0.90)


@pytest.mark.parametrize("name,key", [
    ("delivery_time_model", ["order_id"]), ("customer_segments", ["customer_unique_id"]),
    ("delivery_hub_clusters", ["hub_id"]), ("product_recommendations", ["customer_unique_id", "rank"]),
    ("category_demand_forecast", ["product_category_name", "weeks_ahead"]),
])
def test_other_learning_jobs_have_unique_keys(spark, sf_dir, name, key):
    df = getattr(catalog, name)(spark, sf_dir)
    assert df.count() > 0
    assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0
