"""An inverted index of the printable strings in stored files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from samplelake.operators.skew import skew_join

# A string is a maximal run of four or more printable ASCII bytes.
_PRINTABLE_STRING_PATTERN = r"[\x20-\x7E]{4,}"


def file_strings(blobs: DataFrame) -> DataFrame:
    """Count the occurrences (``n_times``) of each ``text`` per file, sorted by hash so that lookups skip most pages."""
    # Latin-1 maps each byte to one character.
    text_sql = f"explode(regexp_extract_all(decode(content, 'ISO-8859-1'), r'{_PRINTABLE_STRING_PATTERN}', 0)) AS text"
    return (
        blobs.selectExpr("sha256", text_sql)
        .groupBy("text", "sha256")
        .agg(expr("count(*) AS n_times"))
        .withColumn("text_hash", xxhash64("text"))
        .sortWithinPartitions("text_hash", "sha256")
    )


def summarize_strings(index: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the file count, occurrence count, lowest ``sha256`` and first-seen time of each ``text``."""
    first_added = samples.groupBy("sha256").agg(expr("min(added) AS added"))
    return (
        skew_join(index, first_added, ["sha256"], "text")
        .groupBy("text")
        .agg(
            expr("count(*) AS n_files"),
            expr("sum(n_times) AS n_times"),
            expr("min(sha256) AS example_sha256"),
            expr("min(added) AS first_seen"),
        )
    )


def files_with_string(index: DataFrame, text: str) -> DataFrame:
    """Return the ``sha256`` and occurrence count for each file with an exact match for ``text``."""
    is_match = (col("text_hash") == xxhash64(lit(text))) & (col("text") == text)
    return index.filter(is_match).select("sha256", "n_times")
