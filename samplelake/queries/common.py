"""Shared query helpers: the default as-of timestamp, trial archives and reference SQL fragments."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from samplelake.sources.archive import Archive
from samplelake.sources.folders import Folder
from samplelake.sources.scratch import scratch_location

# Default as-of timestamp (2025-08-23 12:00:00 UTC), fixed so that query results are reproducible.
AS_OF = 1_755_950_400


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the archive in ``folder``."""
    return Archive(spark, folder).read(name)


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a single snapshot of the archive in ``folder``."""
    return list(map(Archive(spark, folder).read, names))


def trial_archive(spark: SparkSession, folder: str) -> Archive:
    """Return an archive that uses ``folder`` as its base and writes changes to the shared scratch folder."""
    return Archive(spark, scratch_location(spark, "trial"), base=folder)


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder for a trial run's files."""
    folder = Folder.at(spark, scratch_location(spark, "files"))
    folder.make()
    return folder


def sql_day(epoch_seconds: str) -> str:
    """Build a SQL expression that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + CAST(floor(({epoch_seconds}) / 86400) AS INTEGER))"


def sql_host(source: str) -> str:
    """Build a SQL expression that extracts the lowercase host from a source URL."""
    return f"nullif(lower(regexp_extract({source}, '://([A-Za-z0-9.-]*)', 1)), '')"


def sql_lower(text: str) -> str:
    """Build a SQL expression that lowercases ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def sql_object_key(sha256: str) -> str:
    """Build a SQL expression that derives the object key from a SHA-256 hash."""
    return f"{sha256}[1:3] || '/' || {sha256}[4:6] || '/' || {sha256}[7:9] || '/' || {sha256}"


SQL_UNSET_TIMESTAMP = "TIMESTAMP '1970-01-01 00:00:01'"

SQL_HASH_IN_KEY = r"""nullif(lower(regexp_extract(
    key, '(?:^|/)[\pZ\t-\r\x85]*([0-9a-fA-F]{64})[\pZ\t-\r\x85]*$', 1)), '')"""

_HEX = "hex(content)"
_PE_HEADER = f"2 * TRY_CAST('0x' || {_HEX}[127:128] || {_HEX}[125:126] || {_HEX}[123:124] || {_HEX}[121:122] AS BIGINT)"

SQL_FILE_TYPE = rf"""CASE
    WHEN content IS NULL THEN NULL
    WHEN octet_length(content) = 0 THEN 'empty'
    WHEN {_HEX} LIKE '4D5A%' THEN CASE
        WHEN octet_length(content) < 64 OR {_HEX}[{_PE_HEADER} + 1:{_PE_HEADER} + 8] <> '50450000' THEN 'MS-DOS'
        WHEN {_HEX}[{_PE_HEADER} + 49:{_PE_HEADER} + 52] = '0B01' THEN 'PE32'
        WHEN {_HEX}[{_PE_HEADER} + 49:{_PE_HEADER} + 52] = '0B02' THEN 'PE32+'
        ELSE 'MS-DOS' END
    WHEN {_HEX} LIKE '7F454C46%' THEN 'ELF'
    WHEN {_HEX} LIKE '504B0304%' THEN 'Zip'
    WHEN {_HEX} LIKE '255044462D%' THEN 'PDF'
    WHEN {_HEX} LIKE '1F8B%' THEN 'gzip'
    WHEN {_HEX} LIKE '89504E47%' THEN 'PNG'
    WHEN {_HEX} LIKE 'FFD8FF%' THEN 'JPEG'
    WHEN {_HEX} LIKE '47494638%' THEN 'GIF'
    WHEN try(decode(content)) IS NULL OR regexp_matches({_HEX}, '^(..)*00') THEN 'data'
    WHEN regexp_matches(try(decode(content)), '(?i)^<(!doctype html|html)') THEN 'HTML'
    WHEN starts_with(try(decode(content)), '<?xml') THEN 'XML'
    WHEN regexp_full_match({_HEX}, '([0-7].)*') THEN 'ASCII'
    ELSE 'Unicode' END"""

SQL_USAGE = f"""usage AS (
    SELECT {sql_day("ts")} AS day, endpoint, user_id, 1 AS calls FROM api_calls WHERE ts IS NOT NULL
    UNION ALL SELECT day, endpoint, user_id, call_count FROM api_calls_daily
)"""
