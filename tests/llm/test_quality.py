import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from samplelake.llm import quality, queries
from tests.helpers import in_order, rows_of
from tests.llm.corpora import document, odd_documents


def test_predicts_held_out_labels(spark, sample_data):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_data, name)
        for name in ("documents", "labels")
    )
    keep_by_id = dict(
        rows_of(
            queries.quality_scores(docs_df, labels_df.filter("doc_id % 3 > 0")),
            "doc_id",
            "keep",
        )
    )
    held_out = rows_of(labels_df.filter("doc_id % 3 = 0"), "doc_id", "quality")
    assert len(keep_by_id) == docs_df.count()
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if is_good]) >= 0.99
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if not is_good])
        <= 0.1
    )


def test_ambiguous_text_uses_site_prior_with_shrinkage_for_small_sites(
    like_a_cluster, make_table
):
    """Score synthetic sites where the text "g" is high quality, "b" is low quality and "?" carries no signal."""
    weights = np.zeros(len(quality._extract_features(b"?")))
    weights[[ord("g"), ord("b")]] = 12, -12
    sites = {
        "good/a": (58, 2),
        "good/b": (59, 1),
        "spam/a": (2, 58),
        "spam/b": (1, 59),
        "spam/new": (0, 0),
    }
    sites |= {
        "mixed/articles": (57, 3),
        "mixed/ads": (6, 54),
        "tiny/a": (0, 1),
        "fine/a": (95, 5),
        "unseen/a": (0, 0),
    }
    pages = [
        (site, text)
        for site, (n_good, n_bad) in sites.items()
        for text in "?" + "g" * n_good + "b" * n_bad
    ]
    documents = [
        document(n, text, source=f"http://{site}/{n}")
        for n, (site, text) in enumerate(pages)
    ]
    docs_df = make_table("documents", documents)
    scores_df = quality.score_quality(
        docs_df,
        quality.TextModel(weights, 0.0, 0.0),
        *quality.site_levels(col("source")),
    )
    scores = {pages[row.doc_id]: row for row in scores_df.collect()}

    ambiguous_scores = {site: scores[site, "?"].quality for site in sites}
    assert ambiguous_scores["unseen/a"] == pytest.approx(278 / 461, abs=0.01)
    assert (
        ambiguous_scores["spam/a"] < 0.1
        and ambiguous_scores["spam/new"] < 0.1
        and ambiguous_scores["good/a"] > 0.9
    )
    assert (
        ambiguous_scores["mixed/ads"] < 0.2
        and ambiguous_scores["mixed/articles"] > 0.85
    )
    assert (
        ambiguous_scores["spam/a"] + 0.15
        < ambiguous_scores["tiny/a"]
        < ambiguous_scores["unseen/a"]
    )
    assert all(
        row.keep == (text == "g") for (_, text), row in scores.items() if text != "?"
    )


@pytest.mark.parametrize("strength", [5, 40])
def test_estimates_prior_strength(spark, strength):
    rng = np.random.default_rng(9)
    sizes = rng.integers(1, 200, 1_500)
    n_good = rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes)))
    groups_df = spark.createDataFrame(
        [
            [int(x) for x in (*row, sizes.sum(), n_good.sum())]
            for row in zip(sizes, n_good)
        ]
    )
    assert quality._prior_strength(groups_df) == pytest.approx(strength, rel=0.15)


@pytest.mark.parametrize("has_labels", [False, True])
def test_keeps_all_non_blank_documents_without_negative_labels(
    odd_docs, make_table, has_labels
):
    ids = random.Random(10).choices(
        [None, 999, *(row[0] for row in odd_documents())], k=150 * has_labels
    )
    labels_df = make_table(
        "labels", [(doc_id, 1 if n % 5 else None) for n, doc_id in enumerate(ids)]
    )
    result_df = quality.drop_rejected(
        odd_docs, queries.quality_scores(odd_docs, labels_df)
    )
    assert result_df.columns == odd_docs.columns
    assert rows_of(result_df, "doc_id", "text") == in_order(
        row[:2] for row in odd_documents() if (row[1] or "").strip()
    )


def test_empty_corpus_returns_no_rows(spark, make_corpus):
    assert queries.document_quality(spark, make_corpus()).collect() == []
