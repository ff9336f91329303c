"""Token counts of whole texts without moving or counting their words first.

Lookups have two tiers.  A tokenizer's vocabulary lists the words that are frequent in text at
large, so their lengths form a small broadcast table, bounded by the vocabulary.  Units outside it
are encoded once per Python worker and kept in that worker's cache.  The corpus is read once and
nothing is shuffled; counts are exact whatever the table holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns
from ordermart.llm.tokens import UnitEncoder, encoder, units


def frequent_lengths(library: UnitEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words in a tokenizer's vocabulary, and the number of ids of each."""
    words = library.vocabulary_words()
    raw = [word.encode() for word in words]
    ends = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    hashes = tb.word_hashes(data, tb.Words(ends[:-1], ends[1:], np.array([0, len(raw)])))
    keys, first = np.unique(hashes, return_index=True)
    return keys, np.array([len(ids) for ids in library.encode_units(words)], np.int64)[first]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row of ``docs (doc_id, text)``.

    ``tokenizer`` is the path of a tokenizers ``.json`` or sentencepiece ``.model`` file, readable
    on every executor.  Counts are those of the library for the whole text, without begin, end
    or other added tokens.  A null text counts as an empty one: no bytes, no tokens.  Repeated
    rows are counted each; other columns are ignored.
    """
    library = encoder(tokenizer)
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(library)) if library.by_unit else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = encoder(tokenizer)
        if table is not None:
            keys, lengths = table.value
            frequent_hashes, lengths = tb.SortedHashes(keys), np.append(lengths, 0)
        for batch in batches:
            ids = batch.column("doc_id")
            for block in tb.blocks(batch.column("text"), 4 * tb.BLOCK_BYTES):
                if table is None:
                    n = np.diff(own.encode(block).bounds)
                else:
                    data, spans = units(block)
                    hashes = tb.word_hashes(data, spans)
                    place, known = frequent_hashes.find(hashes)
                    each = lengths[place]
                    rare = np.flatnonzero(~known)
                    each[rare] = own.unit_lengths(data, spans.take(rare), hashes[rare])
                    n = np.diff(np.concatenate([[0], np.cumsum(each)])[spans.bounds])
                yield {
                    "doc_id": ids.slice(block.first, len(block.starts)),
                    "n_bytes": block.ends - block.starts,
                    "n_tokens": n,
                }

    return map_columns(docs.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long")
