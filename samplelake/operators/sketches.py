"""Bounded-size sketches: distinct user counts, heavy hitters and a Bloom filter of known hashes."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from samplelake.functions.text import ascii_lower

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_LOG_SIZE = 14

# With six bits set in one 64-bit word per hash, 20 bits per hash give about 0.2% false positives.
_FILTER_BITS_PER_HASH = 20
_FILTER_BITS_SET = 6
_SHARD_WORDS = 256

# Pre-merge sketches in groups of this many partitions, so that no single task has to merge them all.
_MERGE_FAN_IN = 512


def daily_user_sketches(usage: DataFrame) -> DataFrame:
    """Sum the ``calls`` of known users and build a HyperLogLog ``sketch`` of their ids per day and endpoint."""
    return (
        usage.filter("user_id IS NOT NULL AND endpoint IS NOT NULL")
        .groupBy("day", "endpoint")
        .agg(
            expr("sum(calls) AS calls"),
            expr(f"hll_sketch_agg(user_id, {_SKETCH_LOG_SIZE}) AS sketch"),
        )
    )


def merge_user_sketches(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge stored and new sketches per day and endpoint, so users whose ids have since been removed still count."""
    return (
        stored.unionByName(fresh)
        .groupBy("day", "endpoint")
        .agg(expr("max(calls) AS calls"), expr("hll_union_agg(sketch) AS sketch"))
    )


def monthly_distinct_users(sketches: DataFrame) -> DataFrame:
    """Sum calls and estimate distinct users per month and endpoint. A null endpoint marks the monthly total."""
    return (
        sketches.selectExpr("*", "trunc(day, 'month') AS month")
        .groupingSets([["month", "endpoint"], ["month"]], "month", "endpoint")
        .agg(
            expr("sum(calls) AS calls"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_users"),
        )
    )


def heavy_hitters(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (user, endpoint) pairs that account for at least ``min_share`` of all calls, in a single pass.

    Each task keeps a fixed-size frequent-items sketch, sized so that the count error is less than a quarter of
    ``min_share`` of all calls. A threshold of three quarters of ``min_share`` therefore keeps every pair that
    reaches ``min_share`` and none below half of it.
    """
    max_tracked = ceil(16 / min_share)
    # The null pair is a sentinel row holding the total call count. The limit fits every pair above the threshold.
    return (
        calls.filter("user_id IS NOT NULL AND endpoint IS NOT NULL")
        .selectExpr(
            "concat(user_id, ' ', endpoint) AS pair",
            f"spark_partition_id() div {_MERGE_FAN_IN} AS branch",
        )
        .groupBy("branch")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k(pair, {max_tracked}, {max_tracked}) AS top"),
        )
        .selectExpr(
            "inline(array_append(top, struct(string(NULL) AS item, n AS count))) AS (pair, calls)"
        )
        .groupBy("pair")
        .agg(expr("sum(calls) AS calls"))
        .orderBy(desc("calls"))
        .limit(ceil(2 / min_share) + 1)
        .selectExpr("*", "max(calls) OVER () AS total")
        .filter(f"pair IS NOT NULL AND calls >= {0.75 * min_share} * total")
        .selectExpr(
            "bigint(substring_index(pair, ' ', 1)) AS user_id",
            "substr(pair, instr(pair, ' ') + 1) AS endpoint",
            "calls",
        )
    )


def build_hash_filter(samples: DataFrame) -> DataFrame:
    """Build a Bloom filter of the catalog's lowercase sha256 values, using 2.5 bytes per row.

    The filter is a table of 2 KB shards, so no task or process ever holds all of it.
    """
    n_shards = max(
        1, ceil(samples.count() * _FILTER_BITS_PER_HASH / (64 * _SHARD_WORDS))
    )
    return (
        _with_filter_address(
            samples.select(ascii_lower("sha256").alias("sha256")), n_shards
        )
        .groupBy("shard", "word_no")
        .agg(expr("bit_or(bits) AS word"))
        .groupBy("shard")
        .agg(expr("map_from_entries(collect_list(struct(word_no, word))) AS used"))
        .selectExpr(
            "shard",
            f"{n_shards}L AS n_shards",
            f"transform(sequence(0, {_SHARD_WORDS - 1}), n -> coalesce(try_element_at(used, n), 0)) AS words",
        )
    )


def probe_hash_filter(probes: DataFrame, hash_filter: DataFrame) -> DataFrame:
    """Look up distinct ``sha256`` values in the Bloom filter and add ``maybe_known``, which has no false negatives."""
    metadata = hash_filter.select("n_shards").first()
    words = hash_filter.selectExpr("shard", "posexplode(words) AS (word_no, word)")
    return (
        _with_filter_address(probes, metadata.n_shards if metadata else 1)
        .join(words, ["shard", "word_no"], "left")
        .selectExpr(
            *probes.columns, "coalesce(word & bits = bits, false) AS maybe_known"
        )
    )


def _with_filter_address(df: DataFrame, n_shards: int) -> DataFrame:
    """Add the Bloom filter ``shard``, word index (``word_no``) and bitmask (``bits``) for each ``sha256``."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(pattern, {6 * n}) & 63))"
        for n in range(_FILTER_BITS_SET)
    )
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(sha256), {n_shards * _SHARD_WORDS}) AS address",
        "xxhash64(sha256, 1) AS pattern",
    ).selectExpr(
        *df.columns,
        f"address div {_SHARD_WORDS} AS shard",
        f"int(address % {_SHARD_WORDS}) AS word_no",
        f"{bitmask} AS bits",
    )
