import pytest

from samplelake.llm.documents import split_by_ids
from tests.helpers import in_order, rows_of

IDS = [None, None, -(2**63), 2**63 - 1, 7, *range(-500, 1_500)]
LISTED_IDS = [None, -(2**63), 7, 7, *range(-500, 1_500, 11)]


def create_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id BIGINT")


@pytest.mark.parametrize("max_words, spares_rows", [(1, False), (16, True)])
def test_undersized_bitmap_preserves_rows_and_has_no_false_negatives(
    spark, max_words, spares_rows
):
    unmatched, candidates = map(
        rows_of,
        split_by_ids(
            create_ids_df(spark, IDS), create_ids_df(spark, LISTED_IDS), max_words
        ),
    )
    assert in_order(unmatched + candidates) == in_order(zip(IDS))
    assert set(unmatched).isdisjoint(zip(LISTED_IDS)) and bool(unmatched) == spares_rows


def test_unmatched_rows_are_not_shuffled(spark, like_a_cluster, capsys):
    unmatched_df, _ = split_by_ids(
        create_ids_df(spark, IDS), create_ids_df(spark, LISTED_IDS)
    )
    unmatched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert rows_of(unmatched_df) == in_order(zip(set(IDS) - set(LISTED_IDS)))
