"""Map-side filtering by key for rows that are too wide to shuffle.

Lookup keys are packed into 64-bit words, and at most ``MAX_WORDS`` words are broadcast at a time.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from samplelake.operators.ordering import with_row_number
from samplelake.operators.skew import is_broadcastable
from samplelake.sources.scratch import materialize_with_metric

# About 100 MB as a broadcast table.
MAX_WORDS = 1 << 22


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Use a Bloom filter to keep rows whose ``key`` is in ``keys_df``, plus some false positives.

    The false positive rate is 1 in 200 with 16 million keys and 1 in 6 with 70 million. False positives add
    downstream work but do not affect the final result.
    """
    word_index = f"pmod(xxhash64({key}), {max_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    words = keys_df.groupBy(expr(f"{word_index} AS word_no")).agg(
        expr(f"bit_or({bitmask}) AS word")
    )
    return df.join(
        broadcast(words),
        expr(f"{word_index} = word_no AND (({bitmask}) & ~word) = 0"),
        "left_semi",
    )


def bitmap_filter_in_chunks(
    df: DataFrame, keys_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> Iterator[DataFrame]:
    """Yield exactly the rows whose sequence number ``key`` is in ``keys_df``, in chunks to process sequentially.

    A full chunk covers a range of at least 268 million sequence numbers. The range filter is pushed down to the scan.
    """
    if is_broadcastable(keys_df):
        yield df.join(keys_df.select(key), key, "left_semi")
        return
    bitmap = keys_df.groupBy(expr(f"shiftright({key}, 6) AS word_no")).agg(
        expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS word")
    )
    bitmap, (n_words, *bounds) = materialize_with_metric(
        bitmap, "array(count(*), min(word_no), max(word_no))"
    )
    ranges = [bounds] if n_words else []
    if n_words > max_words:
        chunks = with_row_number(bitmap, ["word_no"]).groupBy(
            expr(f"(position - 1) div {max_words} AS portion")
        )
        ranges = (
            chunks.agg(F.min("word_no"), F.max("word_no")).drop("portion").collect()
        )
    is_bit_set = expr(
        f"shiftright({key}, 6) = word_no AND getbit(word, int({key} & 63)) = 1"
    )
    for low, high in ranges:
        words = broadcast(bitmap.filter(col("word_no").between(low, high)))
        yield df.filter(col(key).between(64 * low, 64 * high + 63)).join(
            words, is_bit_set, "left_semi"
        )
