"""Small test corpora. All text is synthetic."""

import random
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

LONG, TEXT = pa.int64(), pa.string()

SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32()},
    "pages": {"page_id": LONG, "url": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}

# Added to every table to test for name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "row variant salt key id vector fingerprint component_id spans rest start bucket host path token rule verdict "
    "size draw copy copies rate target site evidence keep label language score place position record layout ids"
).split()

SYLLABLES = {
    "aa": "the an ing er on re st ed ou".split(),
    "bb": "sch ung ein ver keit ö ü ß zu".split(),
    "cc": "eau ment é è oi que elle ç ier".split(),
    "dd": "ка но ли сть про же вы".split(),
}


def write_corpus(folder, **tables):
    """Write each table as three Parquet files."""
    for name, columns in SCHEMAS.items():
        rows = [
            dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
            for row in tables.pop(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, TEXT))
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    assert not tables
    return str(folder)


def query_table(folder, table, sql):
    """Run SQL over one table of a corpus folder."""
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
    return connection.sql(sql).fetchall()


def generate_prose(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def generate_low_quality_text(rng, n_words):
    words = generate_prose(rng, n_words).split()
    return rng.choice(
        [" ".join(words[:1] * n_words), "!! ".join(words).upper(), " | ".join(words)]
    )


def document(doc_id, text, lang="aa", source="one"):
    return doc_id, text, lang, source, None if text is None else len(text)


@cache
def odd_documents():
    """Build edge cases: nulls, empty and long texts, exact and near duplicates, shared passages, and duplicate rows and ids."""
    rng = random.Random(1)
    base_text = generate_prose(rng, 400)
    passage = generate_prose(rng, 60, "cc")
    long_text = generate_prose(rng, 60_000, "bb")
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É\u00a0é\x1fx\x0by \0 😀",
        "<|endoftext|> a  <|endoftext|>",
    ]
    texts += [
        long_text,
        long_text[150_000:150_400],
        "ab " * 4_000,
        "ab " * 90,
        "z" * 3_000,
    ]
    texts += (
        [base_text] * 12
        + [f"{base_text} {generate_prose(rng, n)}" for n in range(1, 12)]
        + [base_text.upper().replace(" ", " \r\n")]
    )
    texts += [
        f"{generate_prose(rng, n, 'dd')} {passage[n:]} {generate_prose(rng, 30 - n, 'dd')}"
        for n in range(30)
    ]
    texts += [generate_prose(rng, rng.randint(1, 300)) for _ in range(40)]
    ids = rng.sample(range(-50, 500), len(texts))
    sources = ["hot", "hot", "hot", "Z", "a", "é", None]
    rows = [
        document(doc_id, text, rng.choice(["aa", None]), rng.choice(sources))
        for doc_id, text in zip(ids, texts)
    ]
    null_id_text = generate_prose(rng, 50)
    rows += [
        rows[-1],
        document(ids[-2], passage),
        document(None, base_text),
        document(None, null_id_text),
        document(None, null_id_text),
    ]
    return [
        *rows,
        document(2**62, passage[:200]),
        document(600, None, None, "wordless"),
    ]
