"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their components after several learned rotations.  Codes
are cut into bytes, and each byte is an index of its own.  If two codes differ in at most ``radius``
of their bits, then at least one of their bytes differs in at most ``radius / bytes`` bits, so
visiting the buckets that near in every index finds every code within the radius.  Those are
ranked by their exact inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.vectors import matrix, meet_in_cells, one_per_id, usable_vectors

SAMPLE_ROWS = 8_192
SAMPLE_QUERIES = 1_024
ROTATIONS = 4
ROTATION_STEPS = 30
SHARE_WITHIN_RADIUS = 0.99

_TILE_ROWS = 16_384
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
_BYTE_DISTANCE = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


class Codes(NamedTuple):
    """How vectors become codes, and within how many bits of a query its neighbours lie."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The code of each vector as a row of bytes, filled up to whole 64-bit words."""
        bits = np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1)
        return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Number of differing bits between each of the codes and one code."""
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A rotation that brings centred vectors near the corners of a cube, found by alternating steps."""
    width = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(np.where(vectors @ rotation > 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def learn_codes(sample: np.ndarray, share: float, k: int) -> Codes:
    """Codes for vectors like those of ``sample``, which holds ``share`` of them all.

    The radius takes in nearly all of the sample's nearest pairs.  A vector's ``k`` nearest of all are
    about as near as its ``k * share`` nearest in the sample.
    """
    sample = sample.astype(np.float64)
    centre = sample.mean(axis=0)
    rotations = np.hstack([learn_rotation(sample - centre, seed) for seed in range(ROTATIONS)])
    codes = Codes(centre.astype(np.float32), rotations.astype(np.float32), 0)
    coded = codes.of(sample)
    near = min(max(1, round(k * share)), len(sample) - 1)
    gaps = [0]
    for q in range(min(len(sample), SAMPLE_QUERIES) if near else 0):
        products = sample @ sample[q]
        products[q] = -np.inf
        gaps.extend(distances(coded[np.argpartition(-products, near - 1)[:near]], coded[q]))
    return codes._replace(radius=int(np.quantile(gaps, SHARE_WITHIN_RADIUS)))


class Tile:
    """A bounded run of codes with, for each byte and each value of it, the rows whose byte is near."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        near = _BYTE_DISTANCE <= radius // codes.shape[1]
        self._rows = [np.packbits(near[:, codes[:, part]], axis=1) for part in range(codes.shape[1])]

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """All rows within the radius of a code; if they are fewer than ``least``, the nearest codes."""
        probed = self._rows[0][code[0]].copy()
        for rows, value in zip(self._rows[1:], code[1:]):
            probed |= rows[value]
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        rows = rows[distances(self.codes[rows], code) <= self.radius]
        if len(rows) >= least:
            return rows
        gaps = distances(self.codes, code)
        return np.flatnonzero(gaps <= np.partition(gaps, min(least, len(gaps)) - 1)[min(least, len(gaps)) - 1])


def nearest_neighbours(
    rows: DataFrame, queries: F.Column, k: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row chosen by ``queries``, the ``k`` rows found with the largest inner product.

    Returns ``query_id, rank, vec_id, score``: rank from 1, ties to the smaller id, score in double
    precision from the vectors as given.  A row is no neighbour of itself.  All rows are indexed; only
    the rotations and the radius come from a sample of ``SAMPLE_ROWS`` rows (those whose ids hash
    lowest).  Rows without a usable vector (see ``usable_vectors``) and zero vectors take no part;
    of rows that share an id, one does.  An empty table gives no rows.
    """
    rows = rows.withColumn("_is_query", F.coalesce(queries, F.lit(False)))
    usable = usable_vectors(rows, vec_id, vector, "_is_query").where(F.exists("vector", lambda x: x != 0))
    total, n_queries = usable.agg(F.count("*"), F.count_if("_is_query")).first()
    lowest = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = matrix(lowest) if len(lowest) else np.zeros((1, 1), np.float32)
    codes = learn_codes(sample, len(lowest) / max(total, 1), k)

    def search(block: pa.Table, asked: pa.Table) -> dict:
        block, asked = one_per_id(block), one_per_id(asked)
        ids, query_ids = block.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        vectors, query_vectors = matrix(block), matrix(asked).astype(np.float64)
        query_codes = codes.of(query_vectors)
        found = []
        for first in range(0, len(ids), _TILE_ROWS):
            tile = Tile(codes.of(vectors[first : first + _TILE_ROWS]), codes.radius)
            for q in range(len(query_ids)):
                near = first + tile.within(query_codes[q], k + 1)
                near = near[ids[near] != query_ids[q]]
                scores = (vectors[near] * query_vectors[q]).sum(axis=1)
                if len(near) > k:
                    at_least = np.partition(scores, len(near) - k)[len(near) - k]
                    near, scores = near[scores >= at_least], scores[scores >= at_least]
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_ids[q]), ids[near[best]], scores[best]))
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))

    asked = usable.where("_is_query").select("vec_id", "vector")
    schema = "query_id long, vec_id long, score double"
    pairs = meet_in_cells(usable.select("vec_id", "vector"), asked, (total, n_queries), search, schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
