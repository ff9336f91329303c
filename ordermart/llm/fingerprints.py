"""Winnowed fingerprints of documents, and documents set beside their neighbours.

A fingerprint keeps, of every ``WINDOW`` consecutive ``GRAM``-byte hashes of a text, the smallest,
the rightmost of equal ones.  Any stretch of ``WINDOW + GRAM - 1`` bytes that two texts share
therefore gives both the same mark, and a mark's position says where it stands.

Short texts keep every hash, and the shortest those of all byte pairs too.  A long text's marks
are among all its hashes, so texts on both sides of a limit still share marks.  Two thirds of the
characters of any text thus leave a mark of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns
from ordermart.llm.tokens import ragged_take

GRAM = 8
WINDOW = 32
_PAIR = 2
BLOCK_TEXT_BYTES = 16 << 20


def marks(block: tb.Block, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of a block's texts: hashes, positions within their texts, and each text's bounds.

    A text of fewer characters than three times ``gram + window`` has all its grams as marks, and one
    of fewer than three times ``gram`` all its byte pairs too.  A single byte is hashed as it is; an
    empty text has no mark.
    """
    sizes, edges = block.ends - block.starts, np.append(block.starts, len(block.data))
    n_chars = np.diff(np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[edges])

    def every(texts: np.ndarray, width: int) -> np.ndarray:
        count = np.maximum(sizes[texts] - width + 1, 0)
        return ragged_take(np.arange(len(block.data)), block.starts[texts], count)

    grams = tb.window_hashes(block.data, gram)
    place = tb.window_minima(grams, window)
    place = place[tb.window_starts(edges, gram + window - 1)[: len(place)]]
    chosen = np.union1d(place, every(n_chars < 3 * (gram + window), gram))
    pairs = every(n_chars < 3 * gram, _PAIR)
    single = block.starts[sizes == 1]
    at = np.concatenate([chosen, pairs, single])
    hashes = np.concatenate(
        [grams[chosen], tb.window_hashes(block.data, _PAIR)[pairs], tb.window_hashes(block.data, 1)[single]]
    )
    order = np.argsort(at, kind="stable")
    at, hashes = at[order], hashes[order]
    bounds = np.searchsorted(at, edges)
    return hashes, at - np.repeat(block.starts, np.diff(bounds)), bounds


def fingerprint(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, hashes, positions`` for every row of ``docs (doc_id, text)``.

    Hashes stand in text order, with the byte position of each.  Null and empty texts have
    none.  Equal texts have equal fingerprints; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                hashes, positions, bounds = marks(block, gram, window)
                ends = pa.array(bounds.astype(np.int32))
                yield {
                    "doc_id": batch.column("doc_id").slice(block.first, len(block.starts)),
                    "hashes": pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))),
                    "positions": pa.ListArray.from_arrays(ends, pa.array(positions.astype(np.int64))),
                }

    return map_columns(docs.select("doc_id", "text"), cut, "doc_id long, hashes array<long>, positions array<long>")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct marks of two fingerprints that both have; 1 if neither has any."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def in_id_order(docs: DataFrame, block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Deal ``docs (doc_id, text)`` into blocks of consecutive ids, each with its next document.

    Documents run by descending id, and the first follows the last.  Only ids are sorted; every
    text moves once, and one text per block goes to a second block as its ``next``.  Returns the
    rows ``block, next, doc_id, text``; null ids read as the smallest.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("doc_id")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    ranges = (
        docs.select(key)
        .repartitionByRange(count, "doc_id")
        .groupBy(F.spark_partition_id())
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .toPandas()  # one row per block
        .sort_values("low")
    )
    highs = ranges["high"].to_numpy(np.int64)

    @F.pandas_udf("array<struct<block:int,next:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        block = np.searchsorted(highs, ids.to_numpy(np.int64))
        last = highs[block] == ids.to_numpy(np.int64)
        return pd.Series(
            [
                [(b, False), ((b + 1) % len(highs), True)] if end else [(b, False)]
                for b, end in zip(block.tolist(), last.tolist())
            ]
        )

    rows = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    return rows.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")


def _marks_of(texts: list[str]) -> list[np.ndarray]:
    found = []
    for block in tb.blocks(pa.array(texts, pa.large_string())):
        hashes, _, bounds = marks(block)
        found += [hashes[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return found


def compare_with_edits(docs: DataFrame, block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Fingerprint every text beside an edited form of it and the next document.

    The edited text has its last third (rounded down, in code points) replaced by as many code
    points from the start of the next document, by descending doc_id; the first document follows
    the last.  Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``; fingerprints are the marks' hashes as hex digits in text order, and the last two
    columns the likeness of the text's fingerprint to the edited text's and the next document's.

    Null texts read as empty.  Repeated ids keep all their rows, ordered by text.  An empty table
    gives no rows; a single document is its own next.
    """

    def compare(table: pa.Table) -> pa.Table:
        frame = table.sort_by([("next", "ascending"), ("doc_id", "descending"), ("text", "ascending")])
        own = frame.column("next").to_pylist().count(False)
        texts = frame.column("text").to_pylist()[: own + 1]
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts[:own], texts[1:])]
        plain, changed = _marks_of(texts), _marks_of(edited)
        return pa.table(
            {
                "doc_id": frame.column("doc_id")[:own],
                "n_chars": [len(t) for t in texts[:own]],
                "edited": edited,
                "fingerprint": [m.astype(">u8").tobytes().hex() for m in plain[:own]],
                "edited_fingerprint": [m.astype(">u8").tobytes().hex() for m in changed],
                "near_edited": [likeness(a, b) for a, b in zip(plain, changed)],
                "near_next": [likeness(a, b) for a, b in zip(plain, plain[1:])],
            }
        )

    schema = (
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    found = in_id_order(docs, block_bytes).groupBy("block").applyInArrow(compare, schema)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
