"""Find benchmark text inside training documents by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with fewer words is one
window.  The fingerprint of a full window is the smallest of its ``GRAM``-word hashes, so two equal
windows always have equal fingerprints and most windows of a document can be dismissed by
looking its fingerprint up in a bit table of fixed size.  Windows that remain are extended: the
hash of all their words is joined with those of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns, stored

WINDOW = 10
GRAM = 5
_TABLE_BITS = 22

# Words are runs of digits, letters and non-ASCII characters, after lowering A-Z.
_SEPARATORS = tb.byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def _word_hashes(block: tb.Block) -> tuple[np.ndarray, tb.Words]:
    folded = block._replace(data=tb.fold_ascii_case(block.data))
    spans = tb.words(folded, _SEPARATORS)
    return tb.word_hashes(folded.data, spans), spans


def _windows(hashes: np.ndarray, bounds: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and full hash of every run of ``length`` words inside one document."""
    full = tb.window_hashes(hashes, length)
    starts = np.flatnonzero(tb.window_starts(bounds, length)) if len(full) else np.zeros(0, np.int64)
    if length < window:
        return starts, full[starts], full[starts]
    grams = tb.window_hashes(hashes, min(GRAM, length))
    place = tb.window_minima(grams, length - min(GRAM, length) + 1)
    return starts, grams[place[starts]], full[starts]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All windows of ``benchmark (item_id, text)``: ``item_id, length, fingerprint, hash``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                hashes, spans = _word_hashes(block)
                sizes = np.diff(spans.bounds)
                for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
                    starts, prints, full = _windows(hashes, spans.bounds, length, window)
                    owner = np.searchsorted(spans.bounds, starts, side="right") - 1
                    keep = np.minimum(sizes[owner], window) == length
                    yield {
                        "item_id": batch.column("item_id").take(pa.array(block.first + owner[keep])),
                        "length": np.full(int(keep.sum()), length, np.int32),
                        "fingerprint": prints[keep].view(np.int64),
                        "hash": full[keep].view(np.int64),
                    }

    ids = F.col("item_id").cast("string").alias("item_id")
    schema = "item_id string, length int, fingerprint long, hash long"
    return map_columns(benchmark.select(ids, "text"), cut, schema).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, n_words, spans, items`` for every row of ``docs (doc_id, text)``.

    ``spans`` are the (start, length) word windows that also stand in a benchmark item, in order;
    ``items`` the ids of those items as sorted strings.  Both are empty for clean documents, for
    null and wordless texts, and when the benchmark is empty.  Items without words are never
    found; an item without an id still marks words but is not listed.  Repeated rows are judged
    each; other columns of both tables are ignored.
    """
    items = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    slot = F.shiftrightunsigned("fingerprint", 64 - _TABLE_BITS).cast("int").alias("slot")
    # At most 2**_TABLE_BITS slots and `window` lengths reach the driver, whatever the benchmark's size.
    slots = items.select(slot).distinct().toArrow().column("slot").to_numpy()
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[slots] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        wanted = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                hashes, spans = _word_hashes(block)
                n = len(block.starts)
                found = [np.zeros((0, 4), np.int64)]
                for length in lengths:
                    starts, prints, full = _windows(hashes, spans.bounds, length, window)
                    keep = wanted[prints >> np.uint64(64 - _TABLE_BITS)]
                    starts, full = starts[keep], full[keep].view(np.int64)
                    owner = np.searchsorted(spans.bounds, starts, side="right") - 1
                    found.append(np.stack([owner, starts - spans.bounds[owner], np.full(len(starts), length), full], 1))
                found = np.concatenate(found)
                found = found[np.argsort(found[:, 0], kind="stable")]
                windows = pa.StructArray.from_arrays(
                    [pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2].astype(np.int32)), pa.array(found[:, 3])],
                    ["start", "length", "hash"],
                )
                yield {
                    "doc_id": batch.column("doc_id").slice(block.first, n),
                    "n_words": np.diff(spans.bounds),
                    "windows": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(found[:, 0], np.arange(n + 1)).astype(np.int32)), windows
                    ),
                }

    schema = "doc_id long, n_words long, windows array<struct<start:int,length:int,hash:long>>"
    marked = map_columns(docs.select("doc_id", "text"), search, schema)
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "document-windows")
    candidates = marked.select("row", F.explode("windows").alias("w")).select("row", "w.*")
    hits = (
        candidates.join(items.select("length", "hash", "item_id"), ["length", "hash"])
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    none = F.array().cast("array<struct<start:int,length:int>>")
    return marked.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", none).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def covered_words(spans) -> F.Column:
    """Number of words inside at least one of the sorted (start, length) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen, span):
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + new).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])
