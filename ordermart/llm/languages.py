"""Language identification with interpolated Kneser-Ney character models.

Each language has a model over runs of four symbols: letters lowered, everything else a space.
A letter of an alphabet is one symbol; one of the scripts with thousands of letters is three, each
of a few dozen kinds.  So the number of different runs levels off at what a language's spelling
allows, however large the corpus, and the models keep every run they were trained on.  Spark counts the runs of all training texts; the models are sorted hash arrays with a
log probability per language, so scoring a text is one search per symbol.  A text gets the
language with the lowest cross-entropy per symbol.  It is flagged as unlike its language
when that entropy is above almost all of that language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.frames import map_columns

ORDER = 4
# From here on come kana, ideographs, Hangul and other scripts of many letters.
_LARGE_SCRIPTS = 0x3000
UNKNOWN = "und"
_DISCOUNT = 0.75
_FLAGGED_SHARE = 0.002
# Symbols of text whose likelihood weighs the languages in a score.
_STRETCH = 10


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point, that of its lower-case letter; 0 for anything but a letter."""
    codes = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = chr(point).lower()
            codes[point] = ord(low) if len(low) == 1 else point
    return codes


def _symbols(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit symbols of the letters, and where each letter's symbols start, with the end."""
    large = letters >= _LARGE_SCRIPTS
    if not large.any():
        return letters.astype(np.uint16), np.arange(len(letters) + 1)
    starts = np.concatenate([[0], np.cumsum(np.where(large, 3, 1))])
    symbols = np.repeat(letters, np.diff(starts))
    first, split = starts[:-1][large], letters[large]
    for place, part in enumerate((split >> 12, split >> 6 & 63, split & 63)):
        symbols[first + place] = _LARGE_SCRIPTS + 0x1000 * place + part
    return symbols.astype(np.uint16), starts


def character_runs(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each symbol or single gap of the texts the run ending there, packed in 64 bits.

    Also returns the texts' bounds among the runs and the number of letters in each text.
    """
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    found = _letter_codes()[points]
    heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    edges = heads[np.append(block.starts, len(block.data))]
    letters = np.diff(np.concatenate([[0], np.cumsum(found > 0)])[edges])
    codes, begins = _symbols(found)
    edges = begins[edges]
    before = np.zeros(len(codes), np.uint16)
    before[1:] = codes[:-1]
    before[edges[:-1][edges[:-1] < len(codes)]] = 0
    keep = (codes > 0) | (before > 0)
    place = np.concatenate([[0], np.cumsum(keep)])
    codes, bounds = codes[keep].astype(np.uint64), place[edges]
    depth = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    runs = codes.copy()
    for back in range(1, ORDER):
        earlier = np.zeros(len(codes), np.uint64)
        earlier[back:] = codes[:-back]
        earlier[depth < back] = 0
        runs |= earlier << np.uint64(16 * back)
    return runs, bounds, letters


def count_runs(texts: DataFrame) -> DataFrame:
    """``lang, run, n`` over all rows of ``texts (lang, text)``, counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                mine = batch.filter(pc.equal(batch.column("lang"), name)).column("text")
                parts = [np.unique(character_runs(b)[0], return_counts=True) for b in tb.blocks(mine, 8 * tb.BLOCK_BYTES)]
                for runs, n in parts:
                    yield {"lang": [name] * len(runs), "run": runs.view(np.int64), "n": n}

    found = map_columns(texts.select("lang", "text"), count, "lang string, run long, n long")
    return found.groupBy("lang", "run").agg(F.sum("n").alias("n"))


class _Model:
    """One language: smoothed probabilities of seen runs and the weight of each seen context."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, letters: int):
        self.levels = []
        counts = counts.astype(np.float64)
        for length in range(ORDER, 0, -1):
            context, group = np.unique(runs >> np.uint64(16), return_inverse=True)
            total = np.bincount(group, counts)
            kinds = np.bincount(group, minlength=len(context))
            self.levels.append([runs, np.maximum(counts - _DISCOUNT, 0) / total[group], context, _DISCOUNT * kinds / total])
            # A shorter run counts once for each symbol seen before it.
            runs, counts = np.unique(runs & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)
        self.uniform = 1.0 / letters

    def probability(self, runs: np.ndarray) -> np.ndarray:
        """P(last symbol | the ones before), mixing all shorter contexts."""
        result, weight = np.zeros(len(runs)), np.ones(len(runs))
        for depth, (keys, own, contexts, rest) in enumerate(self.levels):
            short = runs & np.uint64((1 << 16 * (ORDER - depth)) - 1)
            at = np.minimum(np.searchsorted(keys, short), len(keys) - 1)
            result += weight * np.where(keys[at] == short, own[at], 0)
            short >>= np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, short), len(contexts) - 1)
            weight = weight * np.where(contexts[at] == short, rest[at], 1)
        return result + weight * self.uniform


class LanguageModels(NamedTuple):
    """Models by language; ``scores`` holds log probabilities of all runs seen in training."""

    names: list[str]
    models: list[_Model]
    runs: np.ndarray
    scores: np.ndarray
    limits: np.ndarray

    def log_probabilities(self, runs: np.ndarray, table: tb.SortedHashes) -> np.ndarray:
        at, known = table.find(tb.mix(runs))
        found = self.scores[np.minimum(at, len(self.scores) - 1)]
        new, back = np.unique(runs[~known], return_inverse=True)
        if len(new):
            found[~known] = np.stack([np.log(m.probability(new)) for m in self.models], 1)[back]
        return found

    def entropies(self, block: tb.Block, table: tb.SortedHashes) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text under each language, and its letters."""
        runs, bounds, letters = character_runs(block)
        sums = np.zeros((len(runs) + 1, len(self.names)))
        np.cumsum(self.log_probabilities(runs, table), axis=0, out=sums[1:])
        lengths = np.maximum(np.diff(bounds), 1)
        return (sums[bounds[:-1]] - sums[bounds[1:]]) / lengths[:, None], letters


def train(texts: DataFrame) -> LanguageModels | None:
    """Fit a model for every language of ``texts (lang, text)``; None if no text has letters.

    Rows without a language or a text are left out.  All other rows count.
    """
    texts = texts.where("lang is not null and text is not null").select("lang", "text")
    counts = count_runs(texts).toPandas()  # short rows, whose number levels off; see above
    found = {}
    for name, rows in counts.groupby("lang"):
        runs, n = rows["run"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
        order = np.argsort(runs)
        found[name] = runs[order], n[order]
    if not found:
        return None
    names = sorted(found)
    letters = len(np.unique(np.concatenate([r & np.uint64(0xFFFF) for r, _ in found.values()]))) + 1
    models = [_Model(*found[name], letters) for name in names]
    runs = np.unique(np.concatenate([found[name][0] for name in names]))
    runs = runs[np.argsort(tb.mix(runs))]
    scores = np.stack([np.log(m.probability(runs)) for m in models], 1).astype(np.float32)
    fitted = LanguageModels(names, models, runs, scores, np.full(len(names), np.inf))
    entropies = identify(texts, fitted, keep="lang").where("lang = language").groupBy("language")
    limit = F.percentile_approx("entropy", F.lit(1 - _FLAGGED_SHARE), F.lit(1000)).alias("limit")
    by_name = {r.language: r.limit for r in entropies.agg(limit).collect()}  # one row per language
    return fitted._replace(limits=np.array([by_name.get(name, np.inf) for name in names]))


def identify(docs: DataFrame, models: LanguageModels | None, keep: str = "doc_id") -> DataFrame:
    """Return ``<keep>, language, score, entropy, unlike`` for every row of ``docs (<keep>, text)``.

    ``score`` is the share of the chosen language when each is weighed by the likelihood of an
    average stretch of the text; ``unlike`` flags texts whose entropy is beyond the language's
    calibrated limit.  Null texts and texts without letters get ``und`` with score 0, as does
    every text when ``models`` is None.  Ties go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fitted = shared.value
        table = tb.SortedHashes(tb.mix(fitted.runs)) if fitted else None
        for batch in batches:
            for block in tb.blocks(batch.column("text"), tb.BLOCK_BYTES // 2):
                n = len(block.starts)
                known = np.zeros(n, bool)
                best, entropy, score, names = np.zeros(n, np.int64), np.zeros(n), np.zeros(n), np.array([UNKNOWN], object)
                limits = np.full(1, np.inf)
                if fitted:
                    each, letters = fitted.entropies(block, table)
                    known, best, names, limits = letters > 0, each.argmin(1), np.array(fitted.names, object), fitted.limits
                    entropy = each.min(1)
                    score = 1 / np.exp(_STRETCH * (entropy[:, None] - each)).sum(1)
                yield {
                    keep: batch.column(keep).slice(block.first, n),
                    "language": np.where(known, names[best], UNKNOWN).tolist(),
                    "score": np.where(known, score, 0.0),
                    "entropy": np.where(known, entropy, 0.0),
                    "unlike": known & (entropy > limits[best]),
                }

    kind = docs.schema[keep].dataType.simpleString()
    schema = f"{keep} {kind}, language string, score double, entropy double, unlike boolean"
    return map_columns(docs.select(keep, "text"), judge, schema)
