import json
import random
import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from samplelake.llm import queries
from samplelake.sources.scratch import materialize
from tests.helpers import SimulatedJobFailure
from tests.llm.corpora import (
    document,
    generate_low_quality_text,
    odd_documents,
    generate_prose,
)


def test_each_stage_transforms_previous_stage_output(spark, make_corpus):
    rng = random.Random(20)
    passage = generate_prose(rng, 70)
    texts = {n: generate_prose(rng, 200) for n in range(1_000, 1_060)} | {
        n: generate_low_quality_text(rng, 100) for n in range(2_000, 2_040)
    }
    texts |= {
        3_000: texts[1_000].replace(" ", "\n", 5),
        3_001: f"{texts[1_001]} {passage}",
    }
    texts |= {3_002: f"{passage} {(unique_text := generate_prose(rng, 200))}"}
    rows = [
        document(n, text, source=f"source {n % 3}") for n, text in texts.items()
    ] + odd_documents()
    folder = make_corpus(
        documents=rows,
        labels=[(n, int(n < 2_000)) for n in texts if n % 4 and n < 3_000],
    )

    docs_df = queries.read_corpus_table(spark, folder, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs.append(docs_df.collect())
    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in outputs[:-1]
    )
    filtered, deduped, cleaned = (
        {row.doc_id: row for row in output if row.doc_id in texts}
        for output in outputs[:3]
    )
    assert set(filtered) == set(texts) - set(range(2_000, 2_040))
    assert set(deduped) == set(filtered) - {3_000}
    assert cleaned[3_002].text.strip() == unique_text and cleaned[3_002].n_chars == len(
        cleaned[3_002].text
    )
    assert all(cleaned[n].text == texts[n] for n in range(1_000, 1_060))

    copy_counts = Counter(outputs[3])
    assert set(copy_counts) <= set(outputs[2]) and max(copy_counts.values()) == 2
    assert Counter(row.doc_id for row in outputs[4] if row.start == 0) == Counter(
        row.doc_id for row in outputs[3]
    )


def test_empty_corpus_returns_no_rows(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus()).collect() == []


def test_pipeline_resumes_from_failed_stage(
    spark, make_corpus, tmp_path, monkeypatch, capsys
):
    corpus = make_corpus(documents=[document(n, "text") for n in range(12)])
    calls = []
    scratch_files = []

    def make_filter_stage(factor):
        def stage(spark, docs_df, folder):
            calls.append(factor)
            filtered_df = materialize(docs_df.filter(f"doc_id % {factor} = 0"))
            scratch_files.extend(filtered_df.inputFiles())
            if calls == [2, 3]:
                raise SimulatedJobFailure("stopped")
            return filtered_df

        return f"by_{factor}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    with pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run_pipeline(spark, corpus, str(tmp_path))
    corpus_pipeline.main(["--input", corpus, "--output", str(tmp_path)])

    report = json.loads(capsys.readouterr().out)
    assert calls == [2, 3, 3]
    assert {name: stage["rows"] for name, stage in report.items()} == {
        "by_2": 6,
        "by_3": 2,
    }
    assert sorted(
        row.doc_id for row in spark.read.parquet(report["by_3"]["location"]).collect()
    ) == [0, 6]
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_pipeline(spark, make_corpus(), str(tmp_path))


def chat_digests(spark, folder):
    return queries.chat_digests(
        queries.read_corpus_table(spark, folder, "conversations")
    )


@pytest.mark.parametrize(
    "query, absent",
    [
        (queries.url_verdicts, "Python|Arrow|Cartesian|NestedLoop"),
        (chat_digests, "Python|Arrow"),
        (queries.document_languages, "Exchange"),
    ],
)
def test_query_plans_avoid_expensive_operators(
    spark, sample_data, capsys, query, absent
):
    query(spark, sample_data).explain()
    assert not re.search(absent, capsys.readouterr().out)
