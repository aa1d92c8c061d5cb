import pytest

from samplelake.llm import tokens
from tests.llm.corpora import odd_documents, write_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return tokens.read_vocabulary("byte_bpe_50k.json")


@pytest.fixture
def make_corpus(tmp_path_factory):
    """Return a factory that writes a corpus folder from lists of rows. Omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture
def make_table(spark, make_corpus):
    """Return a factory that builds a corpus table from rows, with extra columns that collide with the operators' own."""
    return lambda name, rows: spark.read.parquet(
        f"{make_corpus(**{name: rows})}/{name}.parquet"
    )


@pytest.fixture
def odd_docs(make_table):
    return make_table("documents", odd_documents())
