"""The skew-aware lookup and the dense numbering against brute force."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.lookup import hot_keys, lookup
from salesmart.operators.numbering import number_rows
from salesmart.operators.topk import top_k, top_k_per_group


def _left(spark):
    # One key holds a third of the rows, nulls included, one key is absent on the right.
    hot = spark.range(0, 3000).select(F.col("id").alias("row_id"), F.lit("hot").alias("k"))
    cold = spark.range(3000, 8000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 700).cast("string"))).alias("k"))
    return hot.unionByName(cold).unionByName(
        spark.range(8000, 9000).select(F.col("id").alias("row_id"), F.lit("missing").alias("k")))


def _right(spark):
    names = spark.range(0, 700).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("name"),
                                       F.col("id").alias("value"))
    extra = spark.createDataFrame([("hot", -1), (None, -2)], "name string, value long")
    return names.unionByName(extra)


def test_lookup_equals_plain_join(spark):
    left, right = _left(spark), _right(spark)
    for how in ("left", "inner"):
        got = lookup(left, right, "k", "name", how=how, spread_by=["row_id"])
        want = left.join(right, left["k"].eqNullSafe(right["name"]), how).drop("name")
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_hot_keys_are_bounded(spark):
    hot = {r.k for r in hot_keys(_left(spark), "k", share=0.05).collect()}
    assert hot == {"hot", "missing"}


def test_lookup_plan_has_no_cartesian_product(spark):
    plan = lookup(_left(spark), _right(spark), "k", "name")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"),
                                     (F.col("id") % 5).cast("string").alias("g"))
    got = number_rows(df, ["v"], "n").select("v", "n").collect()
    want = df.select("v", F.row_number().over(Window.orderBy("v")).alias("n")).collect()
    assert sorted(got) == sorted(want)
    got_g = number_rows(df, ["v"], "n", partition_by="g").select("g", "v", "n").collect()
    want_g = df.select("g", "v", F.row_number().over(Window.partitionBy("g").orderBy("v")).alias("n")).collect()
    assert sorted(got_g) == sorted(want_g)


def test_bucketed_numbering_matches_row_number(spark):
    df = spark.range(0, 3000).select(
        F.timestamp_seconds(F.lit(1700000000) + F.col("id") * 3607).cast("timestamp_ntz").alias("t"),
        (F.col("id") % 3).cast("string").alias("g"))
    got = number_rows(df, ["t"], "n", bucket=F.to_date("t")).select("t", "n").collect()
    want = df.select("t", F.row_number().over(Window.orderBy("t")).alias("n")).collect()
    assert sorted(got) == sorted(want)
    got_g = number_rows(df, ["t"], "n", partition_by="g", bucket=F.to_date("t")).select("g", "t", "n").collect()
    want_g = df.select("g", "t", F.row_number().over(Window.partitionBy("g").orderBy("t")).alias("n")).collect()
    assert sorted(got_g) == sorted(want_g)


def test_top_k_ties_go_to_smaller_label(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "label string, m long")
    assert [tuple(r) for r in top_k(df, "m", "label", 2).collect()] == [(1, "c", 7), (2, "a", 5)]
    per = top_k_per_group(df.withColumn("g", F.lit("x")), "g", "m", "label", 3).collect()
    assert [r.label for r in sorted(per, key=lambda r: r.rank)] == ["c", "a", "b"]
