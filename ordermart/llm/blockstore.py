"""Documents as stored blocks of text that later passes can send questions about.

Removing repeated passages takes several passes over all texts, each of which must learn what
other documents hold.  Texts are packed once into compressed blocks of about a megabyte.  A pass
asks about hashes or pieces of text, and the next pass reads the blocks beside the answers.  A value
is sent once per block however often the block holds it, so even the most repeated passage arrives
no more than once per block.

Questions travel as rows that Spark groups (``shared_keys``), so their cost grows with the text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns, stored

# Every byte takes some sixty while a block is searched.
STORED_BYTES = 1 << 20


def store_blocks(docs: DataFrame, size: int = STORED_BYTES) -> DataFrame:
    """Write ``docs (doc_id, text)`` as blocks of about ``size`` bytes: ``block, size, doc_ids, ends, data``; null text is empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in tb.blocks(batch.column("text"), size):
                n = len(block.starts)
                ids = batch.column("doc_id").slice(block.first, n).cast(pa.int64())
                yield {
                    "size": [len(block.data)],
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids),
                    "ends": [block.ends.astype(np.int64).tobytes()],
                    "data": [pa.compress(block.data.tobytes(), "zstd", asbytes=True)],
                }

    schema = "size long, doc_ids array<long>, ends binary, data binary"
    packed = map_columns(docs.select("doc_id", "text"), pack, schema)
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def total_size(blocks: DataFrame) -> int:
    """Bytes of text in all blocks."""
    return blocks.agg(F.sum("size")).first()[0] or 0


def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, tb.Block]]:
    """Each stored block of a task's batches, with its row's other columns."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            ends = np.frombuffer(row["ends"].as_py(), np.int64)
            raw = pa.decompress(row["data"].as_py(), row["size"].as_py(), "zstd", asbytes=True)
            yield row, tb.Block(0, np.frombuffer(raw, np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def distinct_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each combination of keys, in their order; for all places, which one and how many are equal."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group, np.bincount(group)


def key_rows(block: pa.Scalar, keys: list[np.ndarray]) -> dict:
    """A row for each distinct combination of a block's keys, numbered in their order."""
    index, _, _ = distinct_keys(keys)
    rows = {f"key{k}": key[index].view(np.int64) for k, key in enumerate(keys)}
    return rows | {"block": np.full(len(index), block.as_py()), "place": np.arange(len(index))}


def shared_keys(blocks: DataFrame, questions: Callable, name: str, width: int = 1) -> DataFrame:
    """Store which keys of each block another block has too: ``block, <name>``, a list of the keys' places.

    ``questions`` maps a task's batches to ``key_rows`` of ``width`` keys.  The keys are shuffled once.  A
    key has at most one row per block, so even one that all texts hold stays millions of times smaller
    than the corpus, and Spark spills it if need be.
    """
    keys = [f"key{k}" for k in range(width)]
    # Keys and places hardly compress: side by side, they leave the rest of a row in one piece that does.
    rows = map_columns(blocks, questions, ", ".join(["block long", *(f"{key} long" for key in keys), "place int"]))
    found = rows.withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where("blocks > 1")
    return stored(found.groupBy("block").agg(F.collect_list("place").alias(name)), name)


def beside(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with its answers, null if it asked nothing.  Both grow with the corpus: neither is broadcast."""
    return blocks.join(answers.hint("merge"), "block", "left")


def repeated_anywhere(keys: list[np.ndarray], shared: pa.Scalar) -> np.ndarray:
    """For each key of a block, in any order, whether it occurs again in the block or in another."""
    _, group, n = distinct_keys(keys)
    repeated = n > 1
    if shared.is_valid:
        repeated[shared.values.to_numpy()] = True
    return repeated[group]
