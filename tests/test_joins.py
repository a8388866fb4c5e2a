import pytest
from pyspark.sql.functions import expr, spark_partition_id

from leadtime.operators.joins import HotKeys, lookup_join
from leadtime.session import session_settings
from tests.support import assert_rows_equal, create_df, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, and a sixth have a null key."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 500 END")
    return spark.range(3000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        "key int, name string",
        [(key, f"name {key}") for key in (None, *range(400))],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(facts, lookup, how, as_if_large):
    salted_df = lookup_join(facts, lookup, "key", how)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_rows_equal(salted_df, facts.join(lookup, "key", how))


def test_null_safe_join_matches_null_keys(facts, lookup, as_if_large):
    expected_df = facts.join(lookup, facts.key.eqNullSafe(lookup.key)).select(
        facts.key, "name"
    )
    assert_rows_equal(lookup_join(facts, lookup, "key", nulls_match=True), expected_df)


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    spark, facts, lookup, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(facts, lookup, "key").withColumn(
            "task", spark_partition_id()
        )
        rows_per_partition = [
            row["count"]
            for row in joined_df.filter("key = 0").groupBy("task").count().collect()
        ]
    assert sum(rows_per_partition) == facts.filter("key = 0").count()
    assert max(rows_per_partition) < 400


def test_detects_hot_values_for_multiple_keys_in_one_pass(spark, monkeypatch):
    def spy_freq_items(*args):
        calls.append(args)
        return original_freq_items(*args)

    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS one", "string(if(id % 4 = 0, -2, id)) AS other"
    )
    calls = []
    original_freq_items = type(df).freqItems
    monkeypatch.setattr(type(df), "freqItems", spy_freq_items)
    hot_keys = HotKeys(df, "one", "other", ["one", "other"])
    assert not calls
    for key, condition in [
        ("one", "one = -1"),
        ("other", "other = '-2'"),
        (["one", "other"], "one < 0 AND other = '-2'"),
    ]:
        assert_rows_equal(
            df.filter(condition).select(hot_keys.is_hot(key)).distinct(), [(True,)]
        )
    assert len(calls) == 1


def test_small_lookup_is_broadcast(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, "key", "full")
