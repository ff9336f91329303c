"""Remove byte strings that occur more than once anywhere in the corpus.

Every window of ``WINDOW`` bytes is owned by one anchor: the smallest hash among the
``GRAM``-byte strings inside it.  Equal windows have equal anchors, so only the surroundings of
anchors that occur again need comparing.  Each of those pieces of text is one row.  The rows meet
in buckets by anchor, where their suffixes are ordered by the polynomial hash of their first
``WINDOW`` bytes, taken from prefix hashes; neighbours with equal hashes are then compared byte by byte.

A common line with a different text around it each time has more pieces than one task can hold.
Around such anchors no text is sent: each block sends two independent 64-bit hashes of every
window, once, to buckets by window, so even the most common line spreads over all of them.
All rows sent grow with the repeated text alone, however many blocks and buckets there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import blockstore as bs
from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns, stored
from ordermart.llm.tokens import ragged_take

WINDOW = 200
GRAM = 32
PIECE_BUCKET_BYTES = 2 << 20
WINDOW_BUCKET_BYTES = 8 << 20
# Every byte takes a dozen 8-byte numbers while a block is searched.
STORED_BYTES = 2 << 20
_QUESTIONS = "bucket long, block long, start long, stop long, text binary"


class _Pieces:
    """Runs of windows with the same anchor: window starts ``first..last``, all in one document."""

    def __init__(self, block: tb.Block, window: int):
        grams = tb.window_hashes(block.data, GRAM)
        place = tb.window_minima(grams, window - GRAM + 1)
        bounds = np.append(block.starts, len(block.data))
        starts = np.flatnonzero(tb.window_starts(bounds, window)) if len(place) else np.zeros(0, np.int64)
        owner = place[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)
        at = np.flatnonzero(new)
        self.first = starts[at]
        self.last = starts[np.append(at[1:], len(starts)) - 1] if len(at) else at
        self.anchors = tb.mix(grams[owner[at]])  # minima are small numbers: spread them over all buckets
        self.window = window

    def take(self, chosen: np.ndarray) -> None:
        self.first, self.last, self.anchors = self.first[chosen], self.last[chosen], self.anchors[chosen]

    def distinct(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One piece of each text, ordered by anchor; for all pieces, whether the block holds their text again."""
        text = tb.span_hashes(tb.prefix_hashes(data), self.first, self.last + self.window)
        index, group, n = bs.distinct_keys([self.anchors, text])
        return index, n[group] > 1


def _binary_values(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes up to each end as one value each."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _windows(block: tb.Block, pieces: _Pieces, chosen: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of all windows of some pieces, and both their hashes."""
    lengths = pieces.last[chosen] - pieces.first[chosen] + 1
    starts = np.repeat(pieces.first[chosen] - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
    if not len(starts):
        return starts, [np.zeros(0, np.uint64)] * 2
    return starts, [tb.window_hashes(v, pieces.window)[starts] for v in (block.data, tb.SECOND_VALUES[block.data])]


def _shared_anchors(rows: DataFrame, most: int) -> DataFrame:
    """``block, anchors, common``: places of a block's anchors with several texts around them, and with over ``most``."""
    found = rows.withColumn("pieces", F.sum("n").over(Window.partitionBy("anchor"))).where("pieces > 1")
    common = F.collect_list(F.when(F.col("pieces") > most, F.col("place"))).alias("common")
    return stored(found.groupBy("block").agg(F.collect_list("place").alias("anchors"), common), "anchors")


def _questions(row: dict, block: tb.Block, window: int, buckets: int, window_buckets: int) -> Iterator[dict]:
    """What a block asks about its repeated anchors, as rows of three kinds.

    Pieces of text go to buckets by anchor.  Pairs of hashes, for windows around common anchors, go to
    buckets below zero.  Spans without text are known to be repeated, as the block holds them twice.
    """
    pieces = _Pieces(block, window)
    _, group, n = np.unique(pieces.anchors, return_inverse=True, return_counts=True)
    shared, common = np.zeros(len(n), bool), np.zeros(len(n), bool)
    for marks, name in ((shared, "anchors"), (common, "common")):
        if row[name].is_valid:
            marks[row[name].values.to_numpy()] = True
    chosen = (shared | (n > 1))[group]
    shared, common = shared[group][chosen], common[group][chosen]
    pieces.take(chosen)
    index, twice = pieces.distinct(block.data)

    def rows(bucket: np.ndarray, start: np.ndarray, stop: np.ndarray, text: pa.Array) -> dict:
        number = np.full(len(start), row["block"].as_py())
        return {"bucket": bucket.astype(np.int64), "block": number, "start": start, "stop": stop, "text": text}

    sent = index[shared[index] & ~common[index]]
    start, stop = pieces.first[sent], pieces.last[sent] + window
    text = _binary_values(ragged_take(block.data, start, stop - start), np.cumsum(stop - start))
    yield rows(pieces.anchors[sent] % np.uint64(buckets), start, stop, text)

    starts, hashes = _windows(block, pieces, index[common[index]])
    index, group, n = bs.distinct_keys(hashes)
    pairs = np.stack([h[index] for h in hashes], 1)
    bucket = -1 - (pairs[:, 0] % np.uint64(window_buckets)).astype(np.int64)
    text = _binary_values(np.frombuffer(pairs.tobytes(), np.uint8), 16 * np.arange(1, len(pairs) + 1))
    yield rows(bucket, starts[index], starts[index] + window, text)

    again = starts[n[group] > 1]
    begins, ends = np.append(pieces.first[twice], again), np.append(pieces.last[twice], again) + window
    edges = np.diff(tb.covered(begins, ends, len(block.data)).astype(np.int8), prepend=0, append=0)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    yield rows(np.full(len(start), row["block"].as_py() % buckets), start, stop, pa.nulls(len(start), pa.large_binary()))


def _repeated_spans(questions: DataFrame, window: int) -> DataFrame:
    """``block, spans``: all stretches of each block that are repeated anywhere."""

    def compare(table: pa.Table) -> pa.Table:
        (texts,) = tb.blocks(table.column("text"), 1 << 62)
        block, start, stop = (table.column(name).to_numpy() for name in ("block", "start", "stop"))
        if table.column("bucket")[0].as_py() < 0:
            _, group, n = bs.distinct_keys(list(np.frombuffer(texts.data.tobytes(), np.uint64).reshape(-1, 2).T))
            row = np.flatnonzero(n[group] > 1)
            return pa.table({"block": block[row], "start": start[row], "stop": stop[row]})
        found = _repeated_windows(texts, window)
        new = np.ones(len(found), bool)
        new[1:] = found[1:] != found[:-1] + 1
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(found))[: len(first)] - 1
        row = np.searchsorted(texts.starts, found[first], side="right") - 1
        shift = start[row] - texts.starts[row]
        known = np.flatnonzero(texts.starts == texts.ends)
        return pa.table(
            {
                "block": np.append(block[row], block[known]),
                "start": np.append(found[first] + shift, start[known]),
                "stop": np.append(found[last] + window + shift, stop[known]),
            }
        )

    spans = questions.groupBy("bucket").applyInArrow(compare, "block long, start long, stop long")
    return stored(spans.groupBy("block").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")


def _repeated_windows(texts: tb.Block, window: int) -> np.ndarray:
    """Starts of the windows inside the texts that occur more than once."""
    data = texts.data
    starts = np.flatnonzero(tb.window_starts(np.append(texts.starts, len(data)), window))
    hashes = tb.window_hashes(data, window)[starts]
    order = np.argsort(hashes)
    ordered = hashes[order]
    pairs = np.flatnonzero(ordered[1:] == ordered[:-1])
    repeated = np.zeros(len(starts), bool)
    equal = _equal_bytes(data, starts[order[pairs]], starts[order[pairs + 1]], window)
    repeated[order[pairs[equal]]] = True
    repeated[order[pairs[equal] + 1]] = True
    for value in np.unique(ordered[pairs[~equal]]):  # different windows with one hash: order by their bytes
        group = order[np.searchsorted(ordered, value) : np.searchsorted(ordered, value, side="right")]
        seen: dict[bytes, int] = {}
        for k in group.tolist():
            other = seen.setdefault(data[starts[k] : starts[k] + window].tobytes(), k)
            repeated[[k, other]] |= other != k
    return starts[repeated]


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` bytes from each ``a`` and from each ``b`` are the same, eight at a time."""
    words = np.ndarray(max(len(data) - 7, 0), np.uint64, data, strides=(1,))
    equal = np.ones(len(a), bool)
    for offset in [*range(0, size - 7, 8), size - 8]:
        equal &= words[a + offset] == words[b + offset]
    return equal


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW, common_bytes: int = PIECE_BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs (doc_id, text)``.

    Texts are their UTF-8 bytes.  Each byte inside a string of ``window`` bytes that also starts
    anywhere else, in the same document or another, is removed; overlaps count, and all strings
    are judged on the input.  ``n_spans`` counts the maximal removed runs and ``kept`` (binary) joins
    the rest, which may split a character.  Null texts read as empty.  Repeated rows count as
    separate documents, so of exact copies of ``window`` bytes or more nothing stays.  Other columns
    are ignored.  ``window`` must exceed ``GRAM``.  Anchors with more than ``common_bytes`` of text
    around them are compared by window hashes; the result is the same.
    """
    blocks = bs.store_blocks(docs, STORED_BYTES)
    size = bs.total_size(blocks)
    buckets, window_buckets = size // PIECE_BUCKET_BYTES + 1, size // WINDOW_BUCKET_BYTES + 1
    most = common_bytes // (2 * window - GRAM)  # no piece is longer

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            pieces = _Pieces(block, window)
            index, _ = pieces.distinct(block.data)
            anchors, n = np.unique(pieces.anchors[index], return_counts=True)
            places = {"block": np.full(len(n), row["block"].as_py()), "place": np.arange(len(n))}
            yield {"anchor": anchors.view(np.int64), "n": n} | places

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            yield from _questions(row, block, window, buckets, window_buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            spans = row["spans"].values.flatten() if row["spans"].is_valid else [pa.array([], pa.int64())] * 2
            gone = tb.covered(*(places.to_numpy() for places in spans), len(block.data))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = block.starts[block.starts < block.ends]
            opens[heads] = gone[heads]
            n_gone, n_open = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
            kept, place = block.data[~gone].tobytes(), np.arange(len(n_gone)) - n_gone
            yield {
                "doc_id": row["doc_ids"].values,
                "n_bytes": block.ends - block.starts,
                "n_removed": n_gone[block.ends] - n_gone[block.starts],
                "n_spans": n_open[block.ends] - n_open[block.starts],
                "kept": [kept[a:b] for a, b in zip(place[block.starts].tolist(), place[block.ends].tolist())],
            }

    anchors = map_columns(blocks, send_anchors, "anchor long, n long, block long, place int")
    questions = map_columns(bs.beside(blocks, _shared_anchors(anchors, most)), ask, _QUESTIONS)
    return map_columns(
        bs.beside(blocks, _repeated_spans(questions, window)),
        remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )
