"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes.  Sorted by where they start, their tokens fall into groups: one
ends wherever the next token starts at or after the furthest end so far, that is, where tokens of
both end together.  The tokens of a group cover the same bytes and are linked with each other.

Neither tokenizer merges a visible character with a space after it, so texts are aligned in units that
start with a space, and each distinct unit is tokenized once per Python worker.  Where a tokenizer
may merge across such places, whole texts are the units.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns, stored
from ordermart.llm.tokens import BYTE_OF_CHARACTER, ragged_take

# A pair of linked ids is one number: the first tokenizer's id, then this many bits of the second's.
SECOND_BITS = 20
FREQUENT_PAIRS = 262_144
MAX_CACHED_BYTES = 1 << 21


class Vocabulary:
    """A tokenizer file, the bytes of each of its entries, and the ids of texts that start with a space."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.entries = [
                bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(pieces)
            ]
            # The library puts a space before each text itself.
            self.encode = lambda texts: model.encode([t[1:] for t in texts], num_threads=1)
            self.by_unit = not any(" " in piece.replace("▁", " ").lstrip(" ") for piece in pieces)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = True
            with open(path, encoding="utf-8") as file:
                spec = json.load(file)
            self.entries = [b""] * (max(model.get_vocab().values()) + 1)
            for entry, i in model.get_vocab().items():
                self.entries[i] = bytes(BYTE_OF_CHARACTER.get(c, 0) for c in entry)
            self.encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            splitter = spec.get("pre_tokenizer") or {}
            self.by_unit = not spec.get("normalizer") and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        self.lengths = np.array([len(e) for e in self.entries], np.int64)

    def tokenize(self, texts: list[str], own_bytes: list[bytes]) -> tuple[list[list[int]], np.ndarray]:
        """Ids of each text, and whether their entries join to the text's own bytes."""
        found = self.encode(texts)
        same = [b"".join([self.entries[i] for i in ids]) == own for ids, own in zip(found, own_bytes)]
        return found, np.array(same, bool)


class Units(NamedTuple):
    """Aligned units: their groups as text, and the slice of ``pairs`` and ``times`` that links their tokens.

    ``counts`` has a row per unit: tokens of either side, groups and links.  Units that a tokenizer does not
    give back byte by byte are not ``same`` and have no links.
    """

    same: np.ndarray
    counts: np.ndarray
    groups: list[str]
    starts: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def token_groups(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The group of each token: a new one begins where a start reaches the furthest end before it."""
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate(ends[order])
    breaks = np.concatenate([[0], starts[order][1:] >= furthest[:-1]])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


def align_units(first: Vocabulary, second: Vocabulary, units: list[bytes]) -> Units:
    """Tokenize units with both tokenizers and link the tokens that cover the same bytes."""
    texts = [u.decode("utf-8", "replace") for u in units]
    sides = [vocabulary.tokenize(texts, units) for vocabulary in (first, second)]
    same = sides[0][1] & sides[1][1]
    kept = np.flatnonzero(same).tolist()
    ids, starts, ends, owners = [], [], [], []
    for vocabulary, (found, _) in zip((first, second), sides):
        flat = np.fromiter(chain.from_iterable(found[k] for k in kept), np.int64)
        owners.append(np.repeat(kept, [len(found[k]) for k in kept]).astype(np.int64))
        ends.append(np.cumsum(vocabulary.lengths[flat]))  # all units laid end to end
        starts.append(ends[-1] - vocabulary.lengths[flat])
        ids.append(flat)
    n_first = len(ids[0])
    ids, starts, ends, owners = map(np.concatenate, (ids, starts, ends, owners))
    side = (np.arange(len(ids)) >= n_first).astype(np.int64)
    group = token_groups(starts, ends, side) if len(ids) else ids
    n_groups = int(group.max(initial=-1)) + 1
    owner_of_group = np.zeros(n_groups, np.int64)
    owner_of_group[group] = owners

    # Each group's text: ids of the first side, a bar, ids of the second; semicolons between groups.
    order = np.lexsort((starts, side, group))
    g, s, o = group[order], side[order], owners[order]
    mark = np.where(g[1:] != g[:-1], np.where(o[1:] != o[:-1], 3, 2), s[1:] != s[:-1])
    marks = [",|;"[m] if m < 3 else "" for m in mark.tolist()] + [""]
    written = [f"{i}{m}" for i, m in zip(ids[order].tolist(), marks)]
    stops = np.searchsorted(o, np.arange(len(units) + 1)).tolist()
    groups = ["".join(written[a:b]) for a, b in zip(stops, stops[1:])]

    # Each distinct id of a group's first side with each of its second, and how often.
    keys = [np.unique(group[side == k] << SECOND_BITS | ids[side == k], return_counts=True) for k in (0, 1)]
    (left, left_n), (right, right_n) = keys
    low = (1 << SECOND_BITS) - 1
    heads = np.searchsorted(right >> SECOND_BITS, np.arange(n_groups + 1))
    partners = np.diff(heads)[left >> SECOND_BITS]
    at = ragged_take(np.arange(len(right)), heads[left >> SECOND_BITS], partners)
    pairs = np.repeat(left & low, partners) << SECOND_BITS | right[at] & low
    times = np.repeat(left_n, partners) * right_n[at]
    owner = np.repeat(owner_of_group[left >> SECOND_BITS], partners)
    sizes = np.bincount(owner, minlength=len(units))

    def per_unit(values: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(values, weights, minlength=len(units)).astype(np.int64)

    counts = [per_unit(owners[:n_first]), per_unit(owners[n_first:]), per_unit(owner_of_group), per_unit(owner, times)]
    return Units(same, np.stack(counts, axis=1), groups, np.cumsum(sizes) - sizes, sizes, pairs, times)


class Aligner:
    """Two tokenizers and the units that this worker has aligned, forgotten when they grow too many."""

    def __init__(self, first: str, second: str):
        self.first, self.second = Vocabulary(first), Vocabulary(second)
        self.by_unit = self.first.by_unit and self.second.by_unit
        self._clear()

    def _clear(self) -> None:
        self._keys, self._slots, self._bytes = tb.SortedHashes(np.zeros(0, np.uint64)), np.zeros(0, np.int64), 0
        none = np.zeros(0, np.int64)
        self.units = Units(np.zeros(0, bool), np.zeros((0, 4), np.int64), [], none, none, none, none)

    def spans(self, block: tb.Block) -> tb.Words:
        """The units of a block of texts that each start with a space."""
        data = block.data
        begins = np.zeros(len(data), bool)
        if self.by_unit:
            before = np.concatenate([np.zeros(3, np.uint8), data[:-1]])  # before[i + 2] is the byte before i
            begins = (data == 32) & (before[2:] > 32)
            # Not behind bytes that may end a white-space character of two or three bytes.
            begins &= (before[1:-1] != 0xC2) & ((before[:-2] < 0xE1) | (before[:-2] > 0xE3))
        # A last single space stays with what precedes it: alone, it would look like an empty text.
        filled = block.starts < block.ends
        begins[block.ends[filled] - 1] = False
        begins[block.starts[filled]] = True
        starts = np.flatnonzero(begins)
        return tb.Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, np.append(block.starts, len(data))))

    def slots(self, block: tb.Block, spans: tb.Words) -> np.ndarray:
        """Where each unit stands in ``self.units``, after aligning those that are new."""
        hashes = tb.word_hashes(block.data, spans)
        at, known = self._keys.find(hashes)
        if not known.all():
            if self._bytes > MAX_CACHED_BYTES:
                self._clear()
                at, known = self._keys.find(hashes)
            missing = np.flatnonzero(~known)
            new, place = np.unique(hashes[missing], return_index=True)
            raw, place = block.data.tobytes(), missing[place]
            units = [raw[a:b] for a, b in zip(spans.starts[place].tolist(), spans.ends[place].tolist())]
            old, more = self.units, align_units(self.first, self.second, units)
            insert = np.searchsorted(self._keys.keys, new)
            self._slots = np.insert(self._slots, insert, len(old.groups) + np.arange(len(new)))
            self._keys = tb.SortedHashes(np.insert(self._keys.keys, insert, new))
            self._bytes += sum(map(len, units))
            more = more._replace(starts=more.starts + len(old.pairs))
            self.units = Units(*(a + b if isinstance(a, list) else np.concatenate([a, b]) for a, b in zip(old, more)))
            at, _ = self._keys.find(hashes)
        return self._slots[at]

    def align(self, block: tb.Block) -> dict:
        """Columns of ``align_tokens`` but for the id, for texts that each start with a space."""
        spans = self.spans(block)
        slots = self.slots(block, spans)
        units, n_docs = self.units, len(block.starts)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[spans.bounds], axis=0)

        good = per_text(~units.same[slots]) == 0
        counts = per_text(units.counts[slots]) * good[:, None]
        written = [units.groups[k] for k in slots.tolist()]
        bounds = spans.bounds.tolist()
        groups = [";".join(written[a:b]) if ok else "" for a, b, ok in zip(bounds, bounds[1:], good.tolist())]

        texts = np.repeat(np.arange(n_docs), np.diff(spans.bounds))
        distinct, repeats = np.unique((texts * len(units.groups) + slots)[good[texts]], return_counts=True)
        text, slot = np.divmod(distinct, max(len(units.groups), 1))
        sizes = units.sizes[slot]
        pairs = np.repeat(text, sizes) << 2 * SECOND_BITS | ragged_take(units.pairs, units.starts[slot], sizes)
        times = np.repeat(repeats, sizes) * ragged_take(units.times, units.starts[slot], sizes)
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
        heads = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, times = pairs[heads], np.add.reduceat(times, heads) if len(heads) else times
        offsets = np.searchsorted(pairs >> 2 * SECOND_BITS, np.arange(n_docs + 1)).astype(np.int32)
        return {
            **dict(zip(("n_first", "n_second", "n_groups", "n_links"), counts.T)),
            "groups": groups,
            "pairs": pa.ListArray.from_arrays(offsets, pairs & ((1 << 2 * SECOND_BITS) - 1)),
            "times": pa.ListArray.from_arrays(offsets, times),
        }


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """This worker's aligner for two tokenizer files."""
    return Aligner(first, second)


ALIGNED_SCHEMA = (
    "doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
)


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens that two tokenizers make of every text.

    ``first`` and ``second`` are paths, readable on every executor, of a byte-level tokenizers ``.json``
    or a sentencepiece ``.model`` file; both see a space before the text, and special tokens' names inside
    texts are plain text.  Returns for every row of ``docs (doc_id, text)``: the tokens of either side, the
    groups, the links (pairs of tokens of one group), ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and the
    distinct linked ids with their times.  ``linked_ids`` splits a pair.

    A text that is null or empty, or that one of the tokenizers does not give back byte by byte, has no
    tokens: zeros, no pairs and an empty ``groups``.  Repeated rows are aligned each.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = aligner(first, second)
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                yield {"doc_id": batch.column("doc_id").slice(block.first, len(block.starts)), **own.align(block)}

    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    return map_columns(docs.select("doc_id", spaced.alias("text")), align, ALIGNED_SCHEMA)


def linked_ids(pair: str = "pair") -> tuple[F.Column, F.Column]:
    """The first and the second tokenizer's id of a pair."""
    return F.shiftright(pair, SECOND_BITS), F.col(pair).bitwiseAND((1 << SECOND_BITS) - 1)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, is_best``: how many texts link the pair, and whether no pair of its first id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pairs")
    counts = counts.withColumn("first_id", linked_ids()[0])
    most = counts.groupBy("first_id").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "first_id").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def score_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a stored result of ``align_tokens``, without its pairs.

    ``count_sum`` adds up, over a text's links, how many texts of the whole corpus hold that pair of ids.
    ``n_best`` counts the links whose pair is the most widespread one of its first id, ties included.

    The ``frequent`` most widespread pairs are looked up in a broadcast table; a text's other pairs are
    joined with the table of all counts.  The result is the same for any ``frequent``.
    """
    counts = stored(count_pairs(aligned), "pair-counts")
    top = counts.orderBy(F.desc("n_docs"), "pair").limit(frequent).toArrow()
    keys, n_docs, best = (top.column(name).to_numpy() for name in ("pair", "n_docs", "is_best"))
    order = np.argsort(keys)
    table = aligned.sparkSession.sparkContext.broadcast((keys[order], n_docs[order], best[order]))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        keys, n_docs, best = table.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            pairs = lists.flatten().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            links = np.where(known, times, 0)
            rare = np.flatnonzero(~known)
            offsets = np.searchsorted(rare, bounds).astype(np.int32)
            sums = [links * best[at], links * n_docs[at]] if len(keys) else [links, links]
            yield {
                **{name: batch.column(name) for name in kept},
                **{n: np.diff(np.concatenate([[0], np.cumsum(s)])[bounds]) for n, s in zip(("n_best", "count_sum"), sums)},
                "pairs": pa.ListArray.from_arrays(offsets, pairs[rare]),
                "times": pa.ListArray.from_arrays(offsets, times[rare]),
            }

    aligned = aligned.withColumn("_row", F.monotonically_increasing_id())
    kept.append("_row")
    types = dict(aligned.dtypes)
    schema = ", ".join(f"`{name}` {types[name]}" for name in kept)
    found = stored(
        map_columns(aligned, look_up, f"{schema}, n_best long, count_sum long, pairs array<long>, times array<long>"), "links"
    )
    rare = found.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rare = rare.select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
    rare = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("_best"), F.sum(F.col("times") * F.col("n_docs")).alias("_sum")
    )
    total = [(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n_best", "_best"), ("count_sum", "_sum"))]
    return found.join(rare, "_row", "left").select(*[c for c in kept if c != "_row"], *total)
