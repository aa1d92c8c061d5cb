import random
import zlib

import numpy as np
import pytest

from samplelake.llm import byte_network, language, queries
from tests.helpers import rows_of
from tests.llm.corpora import query_table, document, generate_prose


def test_identifies_language_of_held_out_sample_documents(spark, sample_data):
    labels = dict(
        query_table(sample_data, "documents", "SELECT doc_id, lang FROM documents")
    )
    rows = queries.document_languages(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, make_corpus):
    rows = [
        document(
            n, "some text", "hidden" if zlib.crc32(b"%d" % n) % 4 == 2 else "shown"
        )
        for n in range(20)
    ]
    assert set(
        rows_of(
            queries.document_languages(spark, make_corpus(documents=rows)), "lang_pred"
        )
    ) == {("shown",)}


def test_handles_rare_language_mixed_language_text_and_edge_cases(
    like_a_cluster, make_table
):
    rng = random.Random(11)
    labelled = [
        document(n, generate_prose(rng, 60, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 300 + ["dd"] * 2)
    ]
    labelled += [
        document(None, None, "void"),
        document(1, "123", "digits"),
        document(2, "text", None),
    ]
    model = language.fit_language_model(
        make_table("documents", labelled), max_training_windows=200
    )
    assert model.languages == ["aa", "bb", "dd"]

    mixed_text = (
        f"{generate_prose(rng, 5_000, 'aa')} {generate_prose(rng, 40_000, 'bb')}"
    )
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 - 3", "und"),
        (mixed_text, "bb"),
        (generate_prose(rng, 4, "dd"), "dd"),
    ]
    rows = [document(n or None, text) for n, (text, _) in enumerate(expected)] * 2
    actual = rows_of(language.identify_languages(make_table("documents", rows), model))
    assert actual[::2] == actual[1::2] and [lang for _, lang, _ in actual[::2]] == [
        lang for _, lang in expected
    ]
    assert all((score == 0) == (lang == "und") for _, lang, score in actual)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    network = byte_network.ByteNetwork(
        *(param.astype(float) for param in byte_network._init_network(rng, 8, 3))
    )
    windows = rng.integers(0, 257, (5, byte_network.WINDOW))
    classes = rng.integers(0, 3, 5)

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(5), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (network.filters != 0 if name == "filters" else 1)
        )
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("rows", [[], [document(1, "text", None)]])
def test_language_is_undetermined_without_training_data(spark, make_corpus, rows):
    predictions_df = queries.document_languages(spark, make_corpus(documents=rows))
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0)] * len(rows)
