"""Remove word passages that occur more than once anywhere in the corpus.

A passage is ``WINDOW`` consecutive words.  Hashing every window would move the whole corpus, so
documents first hash shorter anchors, only at word positions whose remainder by ``PERIOD`` is in a
difference cover.  The cover holds two remainders at any distance, so two equal windows, wherever
they start, share an anchor at the same place within them.  Matches are then extended: the windows
around repeated anchors are compared whole, by two independent 64-bit hashes.  Among 10^13 windows
(100 TB of text) the chance that any two different ones agree in both is below 10^-11.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import blockstore as bs
from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)  # every distance below PERIOD is a difference of two of these, modulo PERIOD

_SEPARATORS = tb.byte_class((0x20, 0x20), (0x09, 0x0D))


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of a block's anchors and their hashes."""
    width = window - PERIOD + 1
    within = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    at = np.flatnonzero(np.isin(within % PERIOD, COVER) & tb.window_starts(bounds, width))
    return at, tb.window_hashes(hashes, width)[at]


def _candidates(row: dict, block: tb.Block, spans: tb.Words, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of the windows that hold a repeated anchor, and both their hashes."""
    hashes, bounds = tb.word_hashes(block.data, spans), spans.bounds
    at, anchors = _anchors(hashes, bounds, window)
    at = at[bs.repeated_anywhere([anchors], row["anchors"])]
    near = tb.covered(np.maximum(at - PERIOD + 1, 0), at + 1, len(hashes))
    starts = np.flatnonzero(near & tb.window_starts(bounds, window))
    if not len(starts):
        return starts, [np.zeros(0, np.uint64)] * 2
    second = tb.word_hashes(tb.SECOND_VALUES[block.data], spans)
    return starts, [tb.window_hashes(values, window)[starts] for values in (hashes, second)]


def _join_words(data: np.ndarray, spans: tb.Words, kept: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by single spaces."""
    chosen = spans.take(np.flatnonzero(kept))
    lengths = chosen.ends - chosen.starts
    before = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) + np.repeat(chosen.starts - before, lengths)
    out = np.full(len(source) + len(lengths), 32, np.uint8)
    out[np.arange(len(source)) + np.repeat(np.arange(len(lengths)), lengths)] = data[source]
    heads = np.concatenate([before + np.arange(len(lengths)), [len(out)]])[chosen.bounds]
    raw = out.tobytes()
    return [raw[a : max(a, b - 1)] for a, b in zip(heads[:-1].tolist(), heads[1:].tolist())]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept`` for every row of ``docs (doc_id, text)``.

    Words are separated by ASCII white space.  Each word inside a run of ``window`` words that
    also starts anywhere else, in the same document or another, is removed; all runs are judged on
    the input.  ``kept`` joins the other words by single spaces.  Every copy of a passage goes, so
    of exact copies nothing stays.  Null and empty texts have no words.  Repeated rows count as
    separate documents; other columns are ignored.  ``window`` must exceed ``PERIOD``.
    """
    blocks = bs.store_blocks(docs)

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            spans = tb.words(block, _SEPARATORS)
            _, anchors = _anchors(tb.word_hashes(block.data, spans), spans.bounds, window)
            yield bs.key_rows(row["block"], [anchors])

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            spans = tb.words(block, _SEPARATORS)
            yield bs.key_rows(row["block"], _candidates(row, block, spans, window)[1])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in bs.open_blocks(batches):
            spans = tb.words(block, _SEPARATORS)
            starts, windows = _candidates(row, block, spans, window)
            starts = starts[bs.repeated_anywhere(windows, row["windows"])]
            gone = tb.covered(starts, starts + window, len(spans.starts))
            n_gone = np.concatenate([[0], np.cumsum(gone)])
            yield {
                "doc_id": row["doc_ids"].values,
                "n_words": np.diff(spans.bounds),
                "n_removed": np.diff(n_gone[spans.bounds]),
                "kept": pa.array(_join_words(block.data, spans, ~gone), pa.binary()),
            }

    anchors = bs.shared_keys(blocks, send_anchors, "anchors")
    with_anchors = bs.beside(blocks, anchors)
    windows = bs.shared_keys(with_anchors, send_windows, "windows", width=2)
    return map_columns(
        bs.beside(with_anchors, windows), remove, "doc_id long, n_words long, n_removed long, kept string"
    )
