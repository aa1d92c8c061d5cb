import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from samplelake.llm import packing, queries, tokens
from tests.llm.corpora import document, odd_documents, generate_prose


def group_and_validate_sequences(pieces, capacity):
    """Group pieces by sequence ID and assert that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize(
    "name, as_text",
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_encoder_matches_reference_tokenizer_on_full_texts(name, as_text):
    rng = random.Random(4)
    vocabulary = tokens.read_vocabulary(f"{name}.json")
    parts = [
        *" \n\t\r\0\x1c\x85\xa0\u2003\u3000aé1.'日😀",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3_000)]
    texts += [f"a{chr(code)}1 {chr(code) * 2}\n\n" for code in range(0x900)] + [
        "a" * 5_000,
        generate_prose(rng, 2_000, "dd"),
    ]
    tokenizer = Tokenizer.from_str(vocabulary)
    encoder = tokens.Encoder(vocabulary, as_text)
    tokenizer.encode_special_tokens = as_text
    for batch in ([""], texts[::2], texts, texts[:5]):
        ids, offsets = encoder.encode(pa.array(batch).cast(pa.binary()))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    "max_padding, expected",
    [(None, [[7, 2], [5, 5], [6]]), (0, [[7, 2, 1], [5, 5], [5]])],
    ids=["the fullest is emitted", "the fullest is filled first"],
)
def test_best_fit_selects_window_with_least_remaining_capacity(max_padding, expected):
    pieces = [
        packing.Piece(n, length, 0, np.zeros(length))
        for n, length in enumerate([5, 7, 2, 6, 5])
    ]
    windows = packing.best_fit(pieces, capacity=10, n_open=2, max_padding=max_padding)
    assert [
        [len(piece.ids) for piece in window.pieces] for window in windows
    ] == expected


def test_packs_each_token_exactly_once_with_low_padding(spark, make_corpus, vocabulary):
    rng = random.Random(5)
    texts = [
        None,
        "",
        *(generate_prose(rng, int(rng.lognormvariate(4.5, 1.2))) for _ in range(300)),
    ]
    pieces = queries.packing_layout(
        spark, make_corpus(documents=list(map(document, range(302), texts)))
    ).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        doc_pieces = sorted(piece for piece in pieces if piece.doc_id == doc_id)
        assert [*(p.start for p in doc_pieces), len(ids)] == list(
            accumulate((p.length for p in doc_pieces), initial=0)
        )
        assert all(
            p.doc_tokens == len(ids)
            and p.ids_crc32 == zlib.crc32(ids[p.start :][: p.length])
            for p in doc_pieces
        )
    lengths = sorted(
        sum(piece.length for piece in seq)
        for seq in group_and_validate_sequences(pieces, 1024).values()
    )
    assert lengths[1] >= 1020


@pytest.mark.parametrize("max_padding", [None, 0])
def test_multilevel_merge_preserves_edge_case_documents(
    like_a_cluster, odd_docs, vocabulary, max_padding
):
    packed_df = packing.pack_documents(
        odd_docs, vocabulary, 300, 7, n_open=3, max_padding=max_padding, fan_in=2
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = [
        (doc_id, *entry)
        for doc_id, text, *_ in odd_documents()
        for entry in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        )
    ]
    actual = [
        (p.doc_id, *entry)
        for p in pieces
        for entry in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(actual) == Counter(expected)
    assert max_padding == 0 or all(piece.start % 300 == 0 for piece in pieces)

    sequences = group_and_validate_sequences(pieces, 300)
    for row in packing.padded_sequences(packed_df, 300, pad_id=1).collect():
        n_pads = 0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens
        assert (
            row.ids
            == b"".join(piece.ids for piece in sequences.pop(row.sequence_id))
            + b"\1\0\0\0" * n_pads
        )
    assert not sequences


def test_empty_corpus_returns_no_rows(spark, make_corpus):
    assert queries.packing_layout(spark, make_corpus()).collect() == []
