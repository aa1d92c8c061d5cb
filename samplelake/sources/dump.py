r"""Read and write table dumps in the default text format of MariaDB's ``LOAD DATA``.

A record is one line of tab-separated fields. ``\N`` is null, and a backslash, tab, line feed, carriage return
or NUL byte inside a value is escaped as ``\\``, ``\t``, ``\n``, ``\r`` or ``\0``. Unlike quoted CSV, this keeps
every record on one line, so a dump of any size is splittable across tasks. Binary values are hex-encoded.
"""

from pyspark.sql import DataFrame, SparkSession

from samplelake.sources.tables import TABLES, Table

# Maps each escape letter to the character code it represents.
_ESCAPES = {"t": 9, "n": 10, "r": 13, "0": 0}


def write_dump(df: DataFrame, location: str) -> None:
    """Write all columns of ``df``, in order, as text files in a new directory."""
    text_exprs = [
        f"hex({column})" if dtype == "binary" else f"string({column})"
        for column, dtype in df.dtypes
    ]
    fields_sql = ", ".join(
        rf"coalesce({_escape_sql(expr)}, '\\N')" for expr in text_exprs
    )
    df.selectExpr(rf"concat_ws('\t', {fields_sql})").write.text(location)


def read_dump(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a dump with a table's declared schema.

    Returns the table's columns, the raw ``record``, and a ``faults`` array. The array lists the columns with
    invalid values, which are read as null, and ``field_count`` if the record has the wrong number of fields.
    """
    table = TABLES[table_name]
    text_exprs = [
        f"{_unescape_sql(f'get(fields, {index})')} AS {column}_text"
        for index, column in enumerate(table.columns)
    ]
    cast_exprs = [
        f"{_cast_sql(f'{column}_text', dtype)} AS {column}"
        for column, dtype in table.types.items()
    ]
    return (
        spark.read.text(location)
        .selectExpr("value AS record", r"split(value, '\t') AS fields")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(*table.columns, "record", f"{_parse_errors_sql(table)} AS faults")
    )


def _escape_sql(expr: str) -> str:
    expr = rf"replace({expr}, '\\', '\\\\')"
    for letter, code in _ESCAPES.items():
        expr = rf"replace({expr}, chr({code}), '\\{letter}')"
    return expr


def _unescape_sql(field: str) -> str:
    """Build SQL to unescape a field, splitting on escaped backslashes first so they cannot start another escape."""
    expr = "part"
    for letter, code in _ESCAPES.items():
        expr = rf"replace({expr}, '\\{letter}', chr({code}))"
    return rf"""CASE WHEN NOT contains({field}, '\\') THEN {field}
                     WHEN {field} <> '\\N' THEN array_join(transform(split({field}, r'\\\\'), part -> {expr}), '\\')
                END"""


def _cast_sql(expr: str, dtype: str) -> str:
    return (
        f"try_to_binary({expr}, 'hex')"
        if dtype == "BINARY"
        else f"try_cast({expr} AS {dtype})"
    )


def _parse_errors_sql(table: Table) -> str:
    checks = {"field_count": f"size(fields) <> {len(table.columns)}"}
    for column in table.columns:
        null_allowed = "false" if column in table.required else f"{column}_text IS NULL"
        checks[column] = f"{column} IS NULL AND NOT {null_allowed}"
    errors_sql = ", ".join(
        f"if({condition}, '{error}', NULL)" for error, condition in checks.items()
    )
    return f"array_compact(array({errors_sql}))"
