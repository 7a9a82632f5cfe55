"""Changes between two versions of a table."""

from pyspark.sql import functions as F

from martlake.plans.changes import _maybe_changed, apply_changes, change_feed


def test_changes_lead_from_the_older_table_to_the_newer(spark, tmp_path):
    schema = "k string, x double, n int"
    older = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 1), ("a", 1.0, 1), ("b", None, None), ("c", 0.1 + 0.2, 3), (None, 2.0, 2)], schema)
    newer = spark.createDataFrame([("a", 1.0, 1), ("b", None, None), ("b", None, None), ("c", 0.3, 3), (None, 2.0, 5)], schema)
    empty = older.limit(0)
    feed = change_feed(spark, {"t": older, "same": older, "new": empty}, {"t": newer, "same": older, "new": newer}, str(tmp_path / "feed"))
    assert sorted(map(tuple, feed.collect())) == [("new", 5, 0, 0), ("same", 0, 0, 6), ("t", 2, 3, 3)]
    stored = spark.read.parquet(str(tmp_path / "feed" / "t"))
    assert sorted(map(tuple, stored.collect()), key=repr) == [("a", 1.0, 1, 0, 2), ("b", None, None, 1, 0), (None, 2.0, 2, 0, 1), (None, 2.0, 5, 1, 0)]
    rebuilt = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in apply_changes(older, stored).collect()]
    assert sorted(rebuilt, key=repr) == sorted(map(tuple, newer.collect()), key=repr)


def test_only_rows_that_may_have_changed_are_compared_by_their_values(spark, tmp_path):
    older = spark.range(20_000).select(F.col("id").cast("string").alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b"), F.when(F.col("id") % 2 == 1, "x").alias("c"))
    swapped = F.col("a").cast("int") < 40  # the null changes its column
    newer = older.select("a", F.when(swapped, F.col("c")).otherwise(F.col("b")).alias("b"), F.when(swapped, F.col("b")).otherwise(F.col("c")).alias("c"))
    both = older.selectExpr("*", "1 AS made_older", "0 AS made_newer").union(newer.selectExpr("*", "0", "1"))
    assert 80 <= _maybe_changed(both, older.columns, 20_000).count() < 400
    feed = change_feed(spark, {"t": older}, {"t": newer}, str(tmp_path / "feed"))
    assert [tuple(r) for r in feed.collect()] == [("t", 40, 40, 19_960)]
