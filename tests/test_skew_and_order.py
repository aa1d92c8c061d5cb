import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from samplelake.operators import ordering, sifting, skew
from tests.helpers import rows_of

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id for partition_id, in rows_of(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which 90% of rows have key 0 and a few have a null key."""
    return spark.range(2_000).selectExpr(
        "id", "CASE WHEN id % 10 > 0 THEN 0 WHEN id > 50 THEN id % 70 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, hot, how):
    lookup_df = spark.range(35).selectExpr("id AS key", "-id AS value")
    assert rows_of(skew.skew_join(hot, lookup_df, ["key"], "id", how)) == rows_of(
        hot.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(hot):
    key_counts = hot.groupBy("key").count()
    assert (
        largest_task_share(hot.join(key_counts, "key").filter("id < count * 9")) > 0.9
    )
    assert (
        largest_task_share(
            skew.skew_join(hot, key_counts, ["key"], "id").filter("id < count * 9")
        )
        < 0.35
    )


def test_only_hot_keys_are_salted(spark, hot):
    assert skew.find_hot_keys(hot, ["key"]) == [
        spark.sql("SELECT xxhash64(0L)").first()[0]
    ]
    assert skew.find_hot_keys(hot, ["id"]) == []


@pytest.mark.parametrize("max_words, most_kept", [(2, 5_000), (1_000, 505)])
def test_bloom_prefilter_has_no_false_negatives_regardless_of_size(
    spark, max_words, most_kept
):
    df = spark.range(5_000).selectExpr("string(id) AS name")
    keys_df = df.filter("name LIKE '%7'")
    candidates = set(rows_of(sifting.bloom_prefilter(df, keys_df, "name", max_words)))
    assert set(rows_of(keys_df)) <= candidates and len(candidates) <= most_kept


@pytest.mark.parametrize("max_words, n_portions", [(100, 1), (4, 3)])
def test_bitmap_filter_returns_exactly_the_matching_ids(spark, max_words, n_portions):
    df = spark.range(-200, 200).union(spark.range(2**63 - 3, 2**63 - 1))
    keys_df = df.filter("id % 3 = 0 OR id IN (-1, -64, 64, 127)")
    chunks = list(
        map(rows_of, sifting.bitmap_filter_in_chunks(df, keys_df, "id", max_words))
    )
    assert sorted(sum(chunks, [])) == rows_of(keys_df) and len(chunks) == n_portions


def test_tiled_join_emits_each_match_once_and_balances_partitions(hot):
    left = hot.filter("id < 200")
    right = hot.filter("id BETWEEN 100 AND 220")
    tiling = skew.plan_tiles(left, right, "key", tile_rows=16)
    pairs = skew.tiled_join(left, right, "key", tiling, "id")
    assert rows_of(tiling.keys.filter("left_tiles > 1"), "key") == [(0,)]
    assert rows_of(pairs.selectExpr("key", "a.id", "b.id AS other")) == rows_of(
        left.join(right.withColumnRenamed("id", "other"), "key")
    )
    assert largest_task_share(pairs) < 0.45


def test_row_numbers_are_contiguous_across_partitions(spark):
    keys = [-(2**63), 2**63 - 1, *random.Random(3).sample(range(10**9), 500)]
    numbered_df = ordering.with_row_number(
        spark.createDataFrame([(key,) for key in keys], "key BIGINT"), ["key"]
    )
    assert rows_of(numbered_df) == [
        (key, position) for position, key in enumerate(sorted(keys), 1)
    ]


def test_row_number_and_lead_match_window_functions_across_partitions(hot):
    df = hot.filter("key IS NOT NULL").selectExpr("*", "id div 300 AS time")
    window = "OVER (PARTITION BY key ORDER BY time, id)"
    expected = df.selectExpr(
        "*", f"row_number() {window} AS position", f"lead(id) {window} AS following"
    )
    assert rows_of(
        ordering.with_row_number_and_lead(df, "key", ["time", "id"], "id")
    ) == rows_of(expected)
