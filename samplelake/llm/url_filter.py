"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least frequent one in the
input URLs. An equi-join on URL tokens retrieves candidate rules, and regular expressions are evaluated only for
those candidates. The cost therefore scales with the number of candidates rather than rules times URLs.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    transform,
    translate,
    when,
)

from samplelake.operators.skew import skew_join, prefilter_by_keys
from samplelake.sources.scratch import materialize

# Every URL has the empty token, so a rule with no literal tokens is a candidate for all URLs.
_ANY_TOKEN = ""

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_CHARACTERS = r"\p{L}\p{N}"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table from a short list of (verdict, host, path) tuples. Prefer reading long lists from files."""
    rows = array(
        *(struct(*(lit(value).cast("string") for value in rule)) for rule in rules)
    )
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``page_id`` and ``url``.

    A rule has a ``verdict`` (``allow`` or ``block``), a ``host`` and a ``path``. It matches that host and all its
    subdomains if the rule's path is a prefix of the URL's. ``*`` matches any sequence of characters within the host
    or path. The matching rule with the longest combined host and path takes precedence. Ties prefer ``block``, then
    the first rule in code point order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are deduplicated by id and URL; the id may
    be null. A rule with an empty or null host matches every host, and one with an empty or null path matches every
    path. Rules without a valid verdict are ignored, as are other columns of both tables.
    """
    url = col(url_column).cast("string")
    urls = pages.select(
        col(id_column).alias("page_id"),
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    tokens = urls.withColumn("token", explode(_tokenize_url(col("host"), col("path"))))
    candidates = skew_join(
        tokens, index_rules(rules, tokens), ["token"], "page_id, url"
    )
    is_match = col("pattern").isNotNull() & rlike(
        concat("host", "path"), col("pattern")
    )
    precedence = expr(
        "struct(-length(rule) AS shortness, verdict = 'allow' AS allows, rule, verdict)"
    )
    return (
        candidates.withColumn("match", when(is_match, precedence))
        .filter(col("pattern").isNotNull() | (col("token") == _ANY_TOKEN))
        .groupBy(*urls.columns)
        .agg(F.min("match").alias("best"))
        .select(
            *urls.columns,
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def filter_allowed(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Return the rows whose URL is not blocked by ``classify_urls``, preserving all columns and duplicate rows."""
    url = coalesce(col(url_column).cast("string"), lit(""))
    rows = pages.select(url.alias("url"), struct("*").alias("row"))
    blocked = (
        classify_urls(rows, rules, default, id_column="url")
        .filter("verdict = 'block'")
        .select("url")
    )
    return skew_join(
        rows, materialize(blocked), ["url"], "string(row)", "left_anti"
    ).select("row.*")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per ``rule`` and ``verdict``, with its regex ``pattern`` and the ``token`` used as its join key.

    Rules with a token that appears in no URL cannot match and are dropped.
    """
    host = coalesce(nullif(_ascii_lower(col("host")), lit("")), lit("*"))
    path = coalesce(col("path"), lit(""))
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # Paths match by prefix, so tokenize them as if they ended in a wildcard.
    literal_tokens = _tokenize_url(
        _strip_partial_tokens(host), _strip_partial_tokens(concat(path, lit("*")))
    )
    rule_tokens = materialize(
        rules.filter(col("verdict").isin("allow", "block")).select(
            concat(host, path).alias("rule"),
            "verdict",
            pattern.alias("pattern"),
            explode(literal_tokens).alias("token"),
        )
    )
    frequencies = (
        prefilter_by_keys(url_tokens.select("token"), rule_tokens, "token")
        .groupBy("token")
        .count()
    )
    token_sort_key = (
        "struct(coalesce(count, 0) AS n_urls, -length(token) AS shortness, token)"
    )
    return materialize(
        skew_join(rule_tokens, materialize(frequencies), ["token"], "rule")
        .groupBy("rule", "verdict", "pattern")
        .agg(expr(f"min({token_sort_key}) AS rarest"))
        .filter("rarest.n_urls > 0")
        .select("rarest.token", "rule", "verdict", "pattern")
    )


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct alphanumeric tokens, prefixed with ``.`` (host) or ``/`` (path), plus the empty token."""

    def extract_tokens(text: Column, prefix: str) -> Column:
        tokens = regexp_extract_all(text, lit(f"[{_TOKEN_CHARACTERS}]+"), 0)
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(
            array(lit(_ANY_TOKEN)), extract_tokens(host, "."), extract_tokens(path, "/")
        )
    )


def _strip_partial_tokens(pattern: Column) -> Column:
    """Blank out tokens adjacent to a wildcard, since they may match only part of a URL token."""
    return regexp_replace(
        pattern, rf"[{_TOKEN_CHARACTERS}]*+\*[{_TOKEN_CHARACTERS}*]*", " "
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?^$|()\[\]{}]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
