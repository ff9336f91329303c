"""A text-quality score learned from trusted good texts and unlabelled ones.

The classifier minimises the non-negative risk of positive-unlabelled learning: good texts
count as themselves, unlabelled texts as bad ones less the share of good texts among them,
and that difference is never allowed below zero.  It is an additive model over binned shape
statistics of a text, so it never sees ids, sources or languages.  With squared loss the risk depends on
the unlabelled texts only through the means and products of their features, which Spark sums over all of
them.  A final logistic fit on the labelled rows turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns, stored

# Most labelled rows of each kind (good ones, all) that the model is fitted on.
SAMPLE_ROWS = 20_000
ACCEPT_SCORE = 0.3
_BINS = 12
_STEPS = 1000

_WHITE_SPACE = tb.byte_class((0x20, 0x20), (0x09, 0x0D))
_UPPER = tb.byte_class((65, 90))
_DIGIT = tb.byte_class((48, 57))
_SYMBOL = tb.byte_class((33, 47), (58, 64), (91, 96), (123, 126))
_SENTENCE = tb.byte_class((33, 33), (44, 44), (46, 46), (63, 63))


def text_shape(block: tb.Block) -> np.ndarray:
    """Shape statistics of each text of a block, one row per text; zeros for an empty one."""
    spans = tb.words(block, _WHITE_SPACE)
    n_words, size = np.diff(spans.bounds), np.maximum(block.ends - block.starts, 1)
    words = np.maximum(n_words, 1)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    hashes = tb.word_hashes(block.data, spans)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs = tb.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.unique(pairs, return_index=True)[1]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[block.ends] - total[block.starts]

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, len(n_words)) / words

    data = block.data
    first, last = data[spans.starts], data[spans.ends - 1]
    symbol = _SYMBOL[data]
    return np.stack(
        [
            np.log1p(n_words),
            (spans.bounds[1:] > spans.bounds[:-1]) * per_word(spans.ends - spans.starts),
            per_text(_UPPER[data]) / size,
            per_text(_DIGIT[data]) / size,
            per_text(symbol) / size,
            per_text(_SENTENCE[data]) / size,
            per_text(data == 10) / size,
            per_word(same),
            np.bincount(owner[distinct], minlength=len(n_words)) / words,
            per_word(_UPPER[first]),
            per_word(symbol[spans.starts]),
            per_word(symbol[spans.ends - 1] & ~_SENTENCE[last]),
            per_word(_UPPER[last]),
        ],
        1,
    ).astype(np.float32)


class QualityModel(NamedTuple):
    edges: np.ndarray
    weights: np.ndarray
    scale: float
    shift: float

    def margin(self, shapes: np.ndarray) -> np.ndarray:
        return _binned(shapes, self.edges) @ self.weights

    def score(self, shapes: np.ndarray) -> np.ndarray:
        return _logistic(self.scale * self.margin(shapes) + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _binned(shapes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A one for every edge that a statistic exceeds, and a constant."""
    above = shapes[:, :, None] > edges[None]
    return np.concatenate([above.reshape(len(shapes), -1), np.ones((len(shapes), 1))], 1).astype(np.float32)


def _descend(gradient, size: int, rate: float = 0.05) -> np.ndarray:
    """Minimise by gradient steps with adaptive step sizes."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, _STEPS + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x


def fit(good: np.ndarray, edges: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit on shape statistics of labelled rows and on the summed ``feature_products`` of unlabelled ones.

    The share of good texts among the unlabelled ones is estimated by their share among the
    labelled rows.
    """
    prior = float(np.clip(labels.mean(), 0.01, 0.99))
    p = _binned(good, edges).astype(np.float64)
    # Mean products of the features; the last feature is constant, so its row holds their means.
    on_good, on_all = p.T @ p / len(p), unlabelled / unlabelled[-1, -1]

    def loss(products: np.ndarray, w: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean of ``(1 + sign * margin)**2 / 4`` and its gradient."""
        pull = products @ w
        return (1 + 2 * sign * products[-1] @ w + w @ pull) / 4, (pull + sign * products[-1]) / 2

    def gradient(w: np.ndarray) -> np.ndarray:
        as_good = prior * loss(on_good, w, -1)[1]
        (all_bad, pull_all), (good_bad, pull_good) = loss(on_all, w, 1), loss(on_good, w, 1)
        as_bad = pull_all - prior * pull_good
        # Below zero the difference is overfitted: step back up on it alone.
        return (as_good + as_bad if all_bad >= prior * good_bad else -as_bad) + 1e-3 * w

    model = QualityModel(edges, _descend(gradient, p.shape[1]), 1.0, 0.0)
    margin = model.margin(labelled)
    wanted = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))

    def calibrate(x: np.ndarray) -> np.ndarray:
        off = _logistic(x[0] * margin + x[1]) - wanted
        return np.array([np.mean(off * margin), np.mean(off)])

    scale, shift = _descend(calibrate, 2)
    return model._replace(scale=float(scale), shift=float(shift))


def bin_edges(shapes: DataFrame) -> np.ndarray:
    """Edges that cut each statistic into bins of about equally many rows."""
    shares = [float(q) for q in np.linspace(0, 1, _BINS + 2)[1:-1]]
    width = shapes.agg(F.max(F.size("shape"))).first()[0]
    found = shapes.agg(*[F.percentile_approx(F.get("shape", F.lit(k)), shares).alias(f"s{k}") for k in range(width)]).first()
    return np.array(list(found), np.float32)


def feature_products(shapes: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of any two features; each task hands on one matrix."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((edges.size + 1, edges.size + 1))
        for batch in batches:
            features = _binned(_matrix(batch.column("shape")), edges)
            total += features.T @ features
        yield {"cell": np.arange(total.size), "total": total.ravel()}

    cells = map_columns(shapes.select("shape"), add_up, "cell long, total double")
    summed = cells.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()
    return summed.column("total").to_numpy().reshape(edges.size + 1, -1)


def _matrix(shapes: pa.Array) -> np.ndarray:
    return shapes.flatten().to_numpy().reshape(len(shapes), -1) if len(shapes) else np.zeros((0, 1), np.float32)


def _sample(rows: DataFrame, *columns: str) -> DataFrame:
    """At most SAMPLE_ROWS rows, picked by a hash of their statistics."""
    return rows.orderBy(F.xxhash64("shape", "doc_id")).limit(SAMPLE_ROWS).select(*columns)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs (doc_id, text)``; higher is better.

    Learns only from rows for which the condition ``learn_from`` on doc_id holds: good texts are
    those with ``quality = 1`` in ``labels (doc_id, quality)``, unlabelled ones all of ``docs``.
    Fitting takes at most SAMPLE_ROWS labelled rows of each kind and all unlabelled ones; every row is scored, empty and null
    texts too.  Without any good text all scores are 0.5.  Repeated rows are scored each.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                shape = text_shape(block)
                flat = pa.array(shape.ravel())
                yield {
                    "doc_id": batch.column("doc_id").slice(block.first, len(shape)),
                    "shape": pa.ListArray.from_arrays(pa.array(np.arange(len(shape) + 1, dtype=np.int32) * shape.shape[1]), flat),
                }

    shapes = stored(map_columns(docs.select("doc_id", "text"), measure, "doc_id long, shape array<float>"), "text-shapes")
    known = shapes.where(learn_from)
    judged = known.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")

    sample = _sample(judged, "shape", "quality").toPandas()
    good = _sample(judged.where("quality = 1"), "shape").toPandas()
    model = None
    if len(good):
        edges = bin_edges(known)
        labelled, labels = np.stack(sample["shape"].to_numpy()), sample["quality"].to_numpy(np.float64)
        model = fit(np.stack(good["shape"].to_numpy()), edges, feature_products(known, edges), labelled, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = _matrix(batch.column("shape"))
            score = shared.value.score(rows) if shared.value else np.full(len(rows), 0.5)
            yield {"doc_id": batch.column("doc_id"), "score": score.astype(np.float64)}

    return map_columns(shapes, judge, "doc_id long, score double")
