"""Pack tokenised documents into fixed-length training sequences, by reciprocal classes.

A piece of a document belongs to class j if j pieces of its length fit into one sequence but
j + 1 do not; each class fills its sequences with exactly j pieces.  A length that would leave
more than a small share of a sequence empty is cut at the next class's size, and the rest is
classed again.  Every task packs its own documents, so nothing is shuffled.  The few pieces
left in a task's open sequences at its end are laid end to end and cut at the capacity; the
very last ones at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordermart.llm.frames import map_columns
from ordermart.llm.tokens import encode_column, ragged_take

# Share of a sequence that its class may leave empty before lengths are cut.
SLACK = 0.02

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def cut_lengths(totals: np.ndarray, capacity: int, slack: float = SLACK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of the given lengths into pieces: (document, start, length) of each piece."""
    whole = totals // capacity
    docs = np.repeat(np.arange(len(totals)), whole)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    found = [(docs, starts, np.full(len(docs), capacity, np.int64))]
    doc, start, rest = np.arange(len(totals)), whole * capacity, totals - whole * capacity
    while True:
        doc, start, rest = doc[rest > 0], start[rest > 0], rest[rest > 0]
        if not len(doc):
            break
        fits = capacity // rest
        slot = np.where(fits * rest >= (1 - slack) * capacity, rest, np.maximum(1, capacity // (fits + 1)))
        found.append((doc, start, slot))
        start, rest = start + slot, rest - slot
    docs, starts, lengths = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((starts, docs))
    return docs[order], starts[order], lengths[order]


class _Pieces:
    """Columns of pieces whose sequence is still open, with their ids in one array."""

    def __init__(self, ids, at, **columns):
        self.ids, self.at, self.columns = ids, at, columns

    @staticmethod
    def none() -> _Pieces:
        empty = np.zeros(0, np.int64)
        return _Pieces(np.zeros(0, np.int32), empty, doc_id=pa.array([], pa.int64()), start=empty, length=empty, doc_tokens=empty)

    def joined(self, other: _Pieces) -> _Pieces:
        columns = {
            k: pa.concat_arrays([v, other.columns[k]]) if isinstance(v, pa.Array) else np.concatenate([v, other.columns[k]])
            for k, v in self.columns.items()
        }
        return _Pieces(np.concatenate([self.ids, other.ids]), np.concatenate([self.at, other.at + len(self.ids)]), **columns)

    def take(self, chosen: np.ndarray) -> _Pieces:
        lengths = self.columns["length"][chosen]
        columns = {k: v.take(pa.array(chosen)) if isinstance(v, pa.Array) else v[chosen] for k, v in self.columns.items()}
        return _Pieces(ragged_take(self.ids, self.at[chosen], lengths), np.cumsum(lengths) - lengths, **columns)

    def rows(self, sequence: np.ndarray, offset: np.ndarray) -> dict:
        ends = np.append(self.at, len(self.ids)).astype(np.int64) * 4
        data = pa.py_buffer(self.ids.astype("<u4").tobytes())
        binary = pa.Array.from_buffers(pa.large_binary(), len(self.at), [None, pa.py_buffer(ends.tobytes()), data])
        return self.columns | {"ids": binary, "sequence_id": sequence, "offset": offset}


def _close_full(pieces: _Pieces, capacity: int, next_id: int) -> tuple[dict, _Pieces, int]:
    """Fill as many whole sequences of each class as there are pieces for; return the rest."""
    lengths = pieces.columns["length"]
    fits = capacity // lengths
    order = np.argsort(fits, kind="stable")
    fits = fits[order]
    first = np.searchsorted(fits, fits)
    rank = np.arange(len(fits)) - first
    size = np.searchsorted(fits, fits, side="right") - first
    full = rank < size // np.maximum(fits, 1) * fits
    done = pieces.take(order[full])
    opens = rank[full] % fits[full] == 0
    sequence = np.cumsum(opens) - 1
    before = done.at - done.at[opens][sequence]
    return done.rows(next_id + sequence, before), pieces.take(np.sort(order[~full])), next_id + int(opens.sum())


def _close_rest(pieces: _Pieces, capacity: int, next_id: int) -> dict:
    """Lay the remaining pieces end to end and cut them where sequences end."""
    total = len(pieces.ids)
    ends = list(range(capacity, total + 1, capacity))
    at = ends[-1] if ends else 0
    while at < total:
        at += 1 << ((total - at).bit_length() - 1)
        ends.append(at)
    ends = np.array(ends, np.int64)
    cuts = np.unique(np.concatenate([pieces.at, ends[:-1]]))
    owner = np.searchsorted(pieces.at, cuts, side="right") - 1
    lengths = np.diff(np.append(cuts, total))
    within = cuts - pieces.at[owner]
    out = _Pieces(
        pieces.ids,
        cuts,
        doc_id=pieces.columns["doc_id"].take(pa.array(owner)),
        start=pieces.columns["start"][owner] + within,
        length=lengths,
        doc_tokens=pieces.columns["doc_tokens"][owner],
    )
    sequence = np.searchsorted(ends, cuts, side="right")
    return out.rows(next_id + sequence, cuts - np.concatenate([[0], ends])[sequence])


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, slack: float = SLACK) -> DataFrame:
    """Pack every row of ``docs (doc_id, text)`` into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null text is an empty one, so it is
    that single id.  Returns one row per piece: ``ids`` are little-endian unsigned 32-bit
    integers, ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them,
    and ``offset`` is the piece's place in sequence ``sequence_id``, without gaps from 0.
    Each id lies in exactly one piece.  Repeated rows are packed each; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        next_id = TaskContext.get().partitionId() << 36
        opened = _Pieces.none()
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            for first, encoded in encode_column(batch.column("text"), tokenizer):
                n = np.diff(encoded.bounds)
                ids = np.insert(encoded.ids, encoded.bounds[1:], end_id)
                begins = encoded.bounds[:-1] + np.arange(len(n))
                doc, start, length = cut_lengths(n + 1, capacity, slack)
                new = _Pieces(
                    ids,
                    begins[doc] + start,
                    doc_id=doc_ids.take(pa.array(first + doc)),
                    start=start,
                    length=length,
                    doc_tokens=n[doc] + 1,
                )
                rows, opened, next_id = _close_full(opened.joined(new), capacity, next_id)
                yield rows
        if len(opened.at):
            yield _close_rest(opened, capacity, next_id)

    return map_columns(docs.select("doc_id", "text"), pack, PIECES_SCHEMA)
