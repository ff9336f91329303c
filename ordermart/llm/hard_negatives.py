"""Hard negatives by threshold joins over vectors of whole numbers.

A hard negative of an anchor and one of its positives has another label, yet scores nearly as high:
its score lies in a window below the positive's.  Both searches, for positives and for negatives,
join anchors with rows above a threshold and lower it until every window is full.  A join reads
only as many leading components as the threshold needs: what the norm of the rest cannot lift to the
threshold is never completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.vectors import matrix, meet_in_cells, one_per_id, usable_vectors

# Thresholds tried in turn, as shares of the largest possible score; the last one admits every row.
THRESHOLDS = (0.8, 0.5, 0.35, 0.2, 0.0, -1.0)

_ANCHORS_PER_STEP = 256
_TILE_ROWS = 16_384


class Index:
    """A bounded run of vectors whose components can be read from the first on, with the norms of the rest."""

    def __init__(self, vectors: np.ndarray, largest: float):
        norm = max(np.sqrt((vectors**2).sum(axis=1)).max(), 1.0)
        # Sums of whole numbers are exact in single precision up to 2**24, in double up to 2**53.
        self.vectors = vectors.astype(np.float32 if norm * largest < 2**24 else np.float64)
        self.rest = rest_norms(vectors)

    def join(self, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor, the rows that score at least its threshold, and their scores."""
        width = anchors.shape[1]
        rest = rest_norms(anchors)
        # Components are left out of the index while no row could reach a threshold by them alone.
        reach = rest * self.rest.max(axis=0)
        indexed = int((reach >= thresholds[:, None]).any(axis=0).sum())
        cut = min(indexed, width)
        partial = anchors[:, :cut].astype(self.vectors.dtype) @ self.vectors[:, :cut].T
        for a in range(len(anchors)):
            slack = rest[a, cut] * self.rest[:, cut]
            rows = np.flatnonzero(partial[a] + slack * (1 + 1e-6) + 1e-6 >= thresholds[a])
            scores = partial[a, rows].astype(np.float64) + self.vectors[rows, cut:].astype(np.float64) @ anchors[a, cut:]
            above = scores >= thresholds[a]
            yield rows[above], scores[above].astype(np.int64)


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """For each row and each ``k`` up to its width, the norm of the components from ``k`` on."""
    squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def fill_windows(
    rows: pa.Table, anchors: pa.Table, same_label: bool, tops: np.ndarray, lows: np.ndarray, size: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(anchor, window, ids, scores)``: the best ``size`` rows of each window.

    Window ``w`` of anchor ``a`` takes scores from ``lows[a, w]`` to ``tops[a, w]``, of rows with the
    anchor's label or with any other; equal scores are ordered by id.
    """
    ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows)
    own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    asked = matrix(anchors)
    norms = np.sqrt((asked**2).sum(axis=1))
    for first in range(0, len(ids), _TILE_ROWS):
        tile = slice(first, first + _TILE_ROWS)
        index = Index(vectors[tile], norms.max())
        highest = norms * index.rest[:, 0].max() + 1
        for start in range(0, len(own_ids), _ANCHORS_PER_STEP):
            open_anchors = np.arange(start, min(start + _ANCHORS_PER_STEP, len(own_ids)))
            for share in THRESHOLDS:
                thresholds = np.maximum(share * highest[open_anchors], lows[open_anchors].min(axis=1))
                unfilled = []
                for a, threshold, (near, scores) in zip(open_anchors, thresholds, index.join(asked[open_anchors], thresholds)):
                    near = near + first
                    wanted = ((labels[near] == own_labels[a]) == same_label) & (ids[near] != own_ids[a])
                    near, scores = near[wanted], scores[wanted]
                    order = np.lexsort((ids[near], -scores))
                    near, scores = near[order], scores[order]
                    begins = np.searchsorted(-scores, -tops[a])
                    ends = np.minimum(begins + size, np.searchsorted(-scores, -lows[a], side="right"))
                    if share > THRESHOLDS[-1] and ((threshold > lows[a]) & (ends - begins < size)).any():
                        unfilled.append(a)
                        continue
                    for w, (begin, end) in enumerate(zip(begins, ends)):
                        if end > begin:
                            yield a, w, ids[near[begin:end]], scores[begin:end]
                open_anchors = np.array(unfilled, np.int64)
                if not len(open_anchors):
                    break


def _columns(found: list[tuple], names: tuple[str, ...]) -> dict:
    return {name: np.concatenate(parts) for name, parts in zip(names, zip(*found))} if found else dict.fromkeys(names, [])


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score less.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  A score is
    the inner product with the anchor after every component ``x`` became ``floor(scale * x)``; it is
    exact below 2**53.  An anchor's positives are its ``positives`` best other rows of the same label.
    Negatives have scores between ``low_percent`` and ``high_percent`` of the positive's; the best
    ``negatives`` of them return, ranked from 1.  Equal scores are ordered by id.

    Rows without a label or a usable vector (see ``usable_vectors``) take no part; of rows that share
    an id, one does.  An anchor without positives, or a positive without such negatives, gives no rows.
    """
    labelled = rows.withColumn("label", F.col(label).cast("long")).withColumn("_is_anchor", F.coalesce(anchors, F.lit(False)))
    usable = usable_vectors(labelled.where("label is not null"), vec_id, vector, "label", "_is_anchor")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = usable.withColumn("vector", whole)
    sizes = usable.agg(F.count("*"), F.count_if("_is_anchor")).first()
    table, asked = usable.drop("_is_anchor"), usable.where("_is_anchor").drop("_is_anchor")

    def best_positives(block: pa.Table, asked: pa.Table) -> dict:
        block, asked = one_per_id(block), one_per_id(asked)
        anchor_ids = asked.column("vec_id").to_numpy()
        everything = np.full((len(asked), 1), 2**62)
        found = [
            (np.full(len(ids), anchor_ids[a]), ids, scores)
            for a, _, ids, scores in fill_windows(block, asked, True, everything, -everything, positives)
        ]
        return _columns(found, ("anchor_id", "positive_id", "positive_score"))

    pairs = meet_in_cells(table, asked, sizes, best_positives, "anchor_id long, positive_id long, positive_score long")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = pairs.withColumn("_rank", F.row_number().over(best_first)).where(F.col("_rank") <= positives)
    of_anchor = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("_rank", "positive_id", "positive_score"))).alias("positives")
    )  # at most `positives` entries for each anchor

    def best_negatives(block: pa.Table, asked: pa.Table) -> dict:
        block, asked = one_per_id(block), one_per_id(asked)
        anchor_ids = asked.column("vec_id").to_numpy()
        lists = asked.column("positives").to_pylist()
        tops, lows = np.full((2, len(lists), positives), -(2**62))
        lows += 2**63 - 1
        for a, entries in enumerate(lists):
            for w, entry in enumerate(entries):
                tops[a, w] = high_percent * entry["positive_score"] // 100
                lows[a, w] = -(-low_percent * entry["positive_score"] // 100)
        found = []
        for a, w, ids, scores in fill_windows(block, asked, False, tops, lows, negatives):
            positive = lists[a][w]
            same = [np.full(len(ids), v) for v in (anchor_ids[a], positive["positive_id"], positive["positive_score"])]
            found.append((*same, ids, scores))
        return _columns(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = meet_in_cells(table, asked.join(of_anchor, "vec_id"), sizes, best_negatives, schema)
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = mined.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
