"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from protkin.operators import listing, skew
from tests.support import tuples


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_CELL", 100)


def crowded(spark, num_rows, id_column):
    """Build a skewed DataFrame: a third of the keys are 0 and the rest are null or unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_column}")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_balances_two_sided_skew_without_losing_rows(spark):
    left_df = crowded(spark, 1500, "a")
    right_df = crowded(spark, 900, "b")
    joined_df = skew.salted_join(left_df, right_df, "key")
    assert tuples(joined_df) == tuples(left_df.join(right_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_unsalted_join(spark, how):
    skewed_df = crowded(spark, 9000, "a")
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup_join(skewed_df, lookup_df, "key", how=how)
    assert tuples(joined_df) == tuples(skewed_df.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.3


def test_salted_lookup_shuffles_each_side_once(spark, capsys):
    lookup_df = spark.range(100).toDF("key").hint("merge")
    skew.lookup_join(crowded(spark, 9000, "a"), lookup_df, "key").explain()
    plan = capsys.readouterr().out
    assert "_left_slice" in plan and plan.count("Exchange") == 2


def test_salting_is_skipped_without_hot_keys(spark):
    df = spark.range(5000).toDF("key")
    assert skew.plan_salting(df, df, ["key"], share=1) == skew.SaltPlan()


@pytest.mark.parametrize("broadcast_keys", [listing.MAX_BROADCAST_KEYS, 0])
def test_salting_handles_many_hot_keys(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(listing, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(55_010).selectExpr("if(id < 55000, id % 5000, id) AS key", "id")
    salt_plan = skew.plan_salting(df, df, ["key"], share=1)
    assert len(salt_plan.keys) == 5000 and not salt_plan.keys.literals
    joined_df = skew.join_in_cells(df, df.toDF("key", "other"), ["key"], salt_plan)
    assert (
        joined_df.columns == ["key", "id", "other"]
        and joined_df.count() == 5000 * 121 + 10
    )
