"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from samplelake.llm.arrays import chunks, unflatten_bytes, flatten_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_CACHE_BYTES = 16 << 20
_ENCODE_BATCH_SIZE = 1024

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits words that are encoded in a single call.
_SEPARATOR = "\0"


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary's JSON from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    Byte-level BPE never merges across word boundaries. For these vocabularies, texts are split into words, each
    word's ids are cached, and plain words are encoded with ``tiktoken``, which applies the same merges several times
    faster. Other vocabularies fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str, split_special_tokens: bool = False):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = split_special_tokens
        config = json.loads(vocabulary)
        self._merger = _build_tiktoken_encoding(config)
        # Plain words are short and contain only one- and two-byte characters that cannot start a special token.
        special_start_chars = re.escape(
            "".join({token["content"][0] for token in config["added_tokens"]})
        )
        self._plain_word = (
            rf"^[^\x00\x{{800}}-\x{{10FFFF}}{special_start_chars}]{{1,100}}$"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null, valid UTF-8 texts. Return the flattened ids and per-text offsets, plus the end offset."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self._merger else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        # Arrow's memory pool would otherwise retain its hash table allocations for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = (
            pc.index_in(words, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), self._plain_word)
        ) & bool(self._merger)
        for rows, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            cache_idx[rows] = len(self._words) + np.arange(len(rows))
            self._words = pa.concat_arrays([self._words, words.take(rows)])
            self._ids = pa.concat_arrays(
                [self._ids, *map(encode, chunks(words.take(rows), _ENCODE_BATCH_SIZE))]
            )
        return self._ids.take(cache_idx)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        delimited_text = (
            np.insert(data, offsets[1:], ord(_SEPARATOR)).tobytes().decode()
        )
        ids = self._merger.encode_to_numpy(delimited_text, allowed_special="all")
        ends = np.flatnonzero(ids == self._merger.max_token_value)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode_any(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding for plain byte-level BPE with ids in merge order. Otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or "merges" not in model
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    ):
        return None
    # The file encodes visible Latin-1 bytes as themselves and all other bytes as code points starting at U+0100.
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_byte = {byte: byte for byte in range(256) if byte not in non_printable} | dict(
        enumerate(non_printable, 0x100)
    )
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*map(chr, to_byte), *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = dict(
        zip(
            (
                token.translate(to_byte).encode("latin-1")
                for token in (*map(chr, to_byte), *merged)
            ),
            ids,
        )
    )
    special_tokens = {_SEPARATOR: max(ids) + 1}
    return tiktoken.Encoding(
        "words",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onward count as known non-whitespace.
    """
    is_end = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev1 = data[1:-1]
    current = data[2:]
    follows_word = ((prev1 > 0x20) & (prev1 < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    is_end[2:-1] = ((current == 0x20) | (current == 0x0A)) & follows_word
    return is_end
