"""Exact tokenisation of whole texts at numpy speed, by encoding each distinct word once.

A tokenizer that drops white space and never merges across letters, digits and symbols gives
the same ids for a text as for its units one by one.  ``UnitEncoder`` finds the units of a
block of texts, looks their ids up in a table that lives as long as the Python worker, and
calls the tokenizer only for units the worker has not seen.  For any other tokenizer file it
encodes the texts directly, with the same results.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermart.llm import textblocks as tb

# Text handling of the tokenizer files whose units can be encoded one by one.
_UNIT_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_UNIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WHITE_SPACE = tb.byte_class((0x20, 0x20), (0x09, 0x0D))
# A unit ends between two ASCII characters of different kinds, and after each digit.  Bytes of
# kind 0 (non-ASCII, apostrophes and the characters of special tokens) never end a unit.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in "'<|>"]] = 0
_KIND[128:] = 0

# Byte-level vocabularies write each byte as one visible character: itself where it is visible,
# else the next free one from U+0100.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_CHARACTERS = "".join(chr(_BYTE_CHARACTERS.get(b, b)) for b in range(256))
BYTE_OF_CHARACTER = {c: b for b, c in enumerate(_CHARACTERS)}

MAX_CACHED_UNITS = 2_000_000


class Encoded(NamedTuple):
    """Token ids of consecutive texts; text ``d`` has ``ids[bounds[d]:bounds[d + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def units(block: tb.Block) -> tuple[np.ndarray, tb.Words]:
    """The block's bytes, case-folded where that is safe, and its units."""
    data = block.data if b"<|" in block.data.tobytes() else tb.fold_ascii_case(block.data)
    whole = tb.words(block, _WHITE_SPACE)
    kind = _KIND[data]
    left, right = kind[:-1], kind[1:]
    cut = (left > 0) & (right > 0) & ((left != right) | (left == 2))
    cut &= ~(_WHITE_SPACE[data[:-1]] | _WHITE_SPACE[data[1:]])
    cut[block.starts[(block.starts > 0) & (block.starts < len(data))] - 1] = False
    inner = np.flatnonzero(cut) + 1
    starts = np.sort(np.concatenate([whole.starts, inner]), kind="stable")
    ends = np.sort(np.concatenate([whole.ends, inner]), kind="stable")
    return data, tb.Words(starts, ends, np.searchsorted(starts, np.append(block.starts, len(data))))


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i]:starts[i] + lengths[i]]`` for all i."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[np.arange(total) + shift]


class UnitEncoder:
    """A tokenizer with a table of the ids of all units this worker has met, up to a bound."""

    def __init__(self, path: str):
        self.path = path
        self._sentencepiece = path.endswith(".model")
        if self._sentencepiece:
            import sentencepiece

            self._library = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_unit = False
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
            with open(path, encoding="utf-8") as file:
                self.by_unit = _encodes_by_unit(json.load(file))
        self._clear()

    def _clear(self) -> None:
        self._table = tb.GrowingHashes()
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """The library's own ids of each text, without begin, end or other added tokens."""
        if self._sentencepiece:
            return self._library.encode(texts, num_threads=1)
        return [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_units(self, texts: list[str]) -> list[list[int]]:
        """Ids of units; a plain Latin word goes straight to the merge model, past all text handling."""
        found: list = [None] * len(texts)
        others = []
        merge = self._library.model.tokenize
        for k, text in enumerate(texts):
            if text.isascii() and text.isalpha():
                found[k] = [t.id for t in merge(text.lower())]
            elif text.isalpha() and max(text) < "\u0130":
                found[k] = [t.id for t in merge(codecs.charmap_decode(text.lower().encode(), "strict", _CHARACTERS)[0])]
            else:
                others.append(k)
        for k, ids in zip(others, self.encode_texts([texts[k] for k in others])):
            found[k] = ids
        return found

    def vocabulary_words(self) -> list[str]:
        """The texts of a byte-level vocabulary's entries that can be whole words."""
        end = self._library.model.end_of_word_suffix or ""
        found = []
        for entry in self._library.get_vocab(with_added_tokens=False):
            if entry.endswith(end) and len(entry) > len(end):
                raw = bytes(BYTE_OF_CHARACTER.get(c, 0xFF) for c in entry.removesuffix(end))
                found.append(raw.decode("utf-8", "ignore"))
        return found

    def _places(self, data: np.ndarray, spans: tb.Words, hashes: np.ndarray) -> np.ndarray:
        """Index of each unit in the table, after encoding those that were missing."""
        at = self._table.find(hashes)
        missing = np.flatnonzero(at < 0)
        if not len(missing):
            return at
        new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        if len(self._starts) + len(new) > MAX_CACHED_UNITS and len(self._starts):
            self._clear()
            return self._places(data, spans, hashes)
        raw = data.tobytes()
        places = missing[first]
        found = self.encode_units(
            [raw[a:b].decode("utf-8", "replace") for a, b in zip(spans.starts[places].tolist(), spans.ends[places].tolist())]
        )
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.int32)])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])
        at[missing] = self._table.size + which
        self._table.add(new)
        return at

    def unit_lengths(self, data: np.ndarray, spans: tb.Words, hashes: np.ndarray) -> np.ndarray:
        """Number of ids of each unit."""
        places = self._places(data, spans, hashes)
        return self._lengths[places]

    def encode(self, block: tb.Block) -> Encoded:
        """Ids of all texts of a block, as the library gives them for each whole text."""
        if not self.by_unit:
            raw = block.data.tobytes()
            found = self.encode_texts(
                [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.starts.tolist(), block.ends.tolist())]
            )
            bounds = np.cumsum([0, *map(len, found)])
            return Encoded(np.fromiter((i for ids in found for i in ids), np.int32, int(bounds[-1])), bounds)
        data, spans = units(block)
        places = self._places(data, spans, tb.word_hashes(data, spans))
        lengths = self._lengths[places]
        ids = ragged_take(self._ids, self._starts[places], lengths)
        return Encoded(ids, np.concatenate([[0], np.cumsum(lengths)])[spans.bounds])


def _encodes_by_unit(spec: dict) -> bool:
    """Whether the tokenizer treats texts so that their units can be encoded apart."""
    normalizers = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        normalizers == _UNIT_NORMALIZERS
        and [s.get("type") for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"].get("Regex") == _UNIT_PATTERN
        and not splits[1].get("add_prefix_space")
        and not spec.get("post_processor")
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])
            for t in spec.get("added_tokens", [])
        )
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> UnitEncoder:
    """This worker's encoder for a tokenizer file."""
    return UnitEncoder(path)


def encode_column(texts: pa.Array | pa.ChunkedArray, path: str):
    """Yield ``(first row, Encoded)`` for large blocks of a text column.

    Each is encoded in smaller ones, since finding the units takes many times the memory of the ids.
    """
    for block in tb.blocks(texts, 4 * tb.BLOCK_BYTES):
        rows = texts.slice(block.first, len(block.starts))
        parts = [encoder(path).encode(part) for part in tb.blocks(rows)]
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        yield block.first, Encoded(np.concatenate([part.ids for part in parts]), np.concatenate([[0], np.cumsum(lengths)]))
