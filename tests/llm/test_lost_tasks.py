"""Retrying a task that fails after producing its rows must not change the results."""

from collections import Counter

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from samplelake.llm.tokens import ID_TYPE
from tests.llm.corpora import odd_documents


def count_packed_tokens(pieces_df):
    """Assert that no packed pieces overlap, then count each (doc_id, position, token ID)."""
    rows = pieces_df.collect()
    position_counts = Counter(
        (row.sequence_id, row.offset + n) for row in rows for n in range(row.length)
    )
    assert set(position_counts.values()) == {1}
    return Counter(
        (row.doc_id, *token)
        for row in rows
        for token in enumerate(np.frombuffer(row.ids, ID_TYPE).tolist(), row.start)
    )


def test_packed_tokens_are_unchanged_when_every_write_retries_a_task(
    spark, make_corpus, monkeypatch, tmp_path
):
    folder = make_corpus(documents=odd_documents())
    baseline_df = corpus_pipeline.run(spark, folder)

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == task.attemptNumber() == 0:
            (tmp_path / str(task.stageId())).touch()
            raise OSError("lost")

    flaky_writer = property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )
    monkeypatch.setattr(type(baseline_df), "write", flaky_writer)
    assert count_packed_tokens(
        corpus_pipeline.run(spark, folder)
    ) == count_packed_tokens(baseline_df)
    assert len(list(tmp_path.iterdir())) > 2 * len(corpus_pipeline.STAGES)
