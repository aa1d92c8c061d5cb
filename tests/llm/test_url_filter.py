import random
from fnmatch import fnmatchcase

from pyspark.sql.functions import explode, lit

from samplelake.llm import queries, url_filter
from tests.helpers import in_order, rows_of
from tests.llm.corpora import query_table

# All URLs are synthetic test data.
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://A.Example.ORG/es/x?q#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É\n.com/de/\n": ("É\n.com", "/de/\n", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://a.net/b.com/de/?http://b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
    "http://a.com#/de/": ("a.com", "", None, "allow"),
}


def test_sample_pages_match_reference_sql(spark, sample_data):
    expected = in_order(query_table(sample_data, "pages", queries.URL_VERDICTS_SQL))
    assert rows_of(queries.url_verdicts(spark, sample_data)) == expected


def test_classifies_edge_case_urls(spark, make_corpus):
    path = "/de/" + "/".join(map(str, range(30_000)))
    verdicts = EXPECTED_VERDICTS | {
        f"http://a.com{path}": ("a.com", path, "com/de/", "block")
    }
    folder = make_corpus(pages=list(enumerate(verdicts)))
    expected = [(n, *verdict) for n, verdict in enumerate(verdicts.values())]
    assert rows_of(queries.url_verdicts(spark, folder)) == expected
    assert in_order(query_table(folder, "pages", queries.URL_VERDICTS_SQL)) == expected


def test_wildcard_rules_match_brute_force(spark, like_a_cluster, make_table):
    rng = random.Random(7)

    def random_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(2, max_length)))

    urls = [(random_text("aab.", 5), "/" + random_text("ab/+", 6)) for _ in range(400)]
    rules = [
        (
            rng.choice(["allow", "block"]),
            random_text("aab.*", 4),
            "/" + random_text("ab/+*", 4),
        )
        for _ in range(300)
    ]

    def find_best_rule(host, path):
        matches = [
            (-len(h + p), verdict == "allow", h + p, verdict)
            for verdict, h, p in rules
            if (fnmatchcase(host, h) or fnmatchcase(host, f"*.{h}"))
            and fnmatchcase(path, f"{p}*")
        ]
        return min(matches)[2:] if matches else (None, "block")

    pages_df = make_table(
        "pages", [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    )
    result_df = url_filter.classify_urls(
        pages_df, url_filter.create_rule_table(spark, rules), default="block"
    )
    assert rows_of(result_df, "page_id", "rule", "verdict") == [
        (n, *find_best_rule(*url)) for n, url in enumerate(urls)
    ]


def test_indexes_each_rule_by_its_rarest_complete_token(spark):
    counts = {
        "": 9,
        ".org": 5,
        ".example": 8,
        "/en": 6,
        "/es": 2,
        "/1": 1,
        ".com": 1,
        "/de": 4,
    }
    tokens_df = spark.range(1).select(
        explode(lit([t for t, n in counts.items() for _ in range(n)])).alias("token")
    )
    index_df = url_filter.index_rules(
        url_filter.create_rule_table(spark, queries.URL_RULES), tokens_df
    )
    expected = {
        "org/": ".org",
        "example.org/es/": "/es",
        "example.org/en/1": ".org",
        "com/de/": ".com",
    }
    assert dict(rows_of(index_df, "rule", "token")) == expected


def test_filter_allowed_preserves_columns_and_duplicate_rows(spark, make_table):
    rows = [
        (1, "x://a/ok"),
        (1, "x://a/ok"),
        (None, None),
        (2, "x://a/ads/1"),
        (3, "x://b"),
        (None, "x://c.b/"),
    ]
    rules_df = url_filter.create_rule_table(
        spark, [("block", None, "/ads/"), ("block", "B", None), (None, "a", "/")] * 2
    )
    allowed_df = url_filter.filter_allowed(
        pages_df := make_table("pages", rows), rules_df
    )
    assert allowed_df.columns == pages_df.columns and rows_of(
        allowed_df, "page_id", "url"
    ) == in_order(rows[:3])


def test_handles_empty_pages_or_rules(spark, make_corpus, make_table):
    assert queries.url_verdicts(spark, make_corpus()).collect() == []
    result_df = url_filter.classify_urls(
        make_table("pages", [(1, "x://a")] * 2), url_filter.create_rule_table(spark, [])
    )
    assert rows_of(result_df) == [(1, "x://a", "a", "", None, "allow")]
