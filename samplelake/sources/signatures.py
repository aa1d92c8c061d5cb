"""Read file format signatures from CSV files.

Each row has a byte offset (``position``), the hex-encoded ``magic`` bytes at that offset, and a ``description``. The
optional ``further`` column lists additional space-separated tests that must all match: ``30:4D45`` for bytes at an
offset, ``-8:4D45`` for an offset from the end of the file, and ``30+500:4D45`` to allow a match up to 500 bytes later.

The built-in collection, ``signatures.csv``, contains the published magic numbers of common formats.
"""

from importlib import resources

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

_PARSE_TEST_SQL = r"""struct(
    bigint(regexp_extract(test, r'^-?\d+', 0)) AS position,
    unhex(substring_index(test, ':', -1)) AS magic,
    try_cast(regexp_extract(test, r'\+(\d+)') AS BIGINT) AS slack
)"""


def read_signatures(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read the ``description`` and ``tests`` of the built-in signatures and any in the CSV files at ``location``."""
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(("position", "magic"), pa.string())
    )
    with resources.files(__package__).joinpath("signatures.csv").open(
        "rb"
    ) as builtin_file:
        raw_df = spark.createDataFrame(
            csv.read_csv(builtin_file, convert_options=convert_options)
        )
    if location is not None:
        raw_df = raw_df.unionByName(
            spark.read.csv(location, header=True, mode="FAILFAST"),
            allowMissingColumns=True,
        )
    raw_tests_sql = r"regexp_extract_all(concat_ws(' ', position || ':' || magic, further), r'\S+', 0)"
    return raw_df.selectExpr(
        "description", f"transform({raw_tests_sql}, test -> {_PARSE_TEST_SQL}) AS tests"
    )
