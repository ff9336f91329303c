"""Link documents whose sets of word shingles are alike, and name the groups they form.

Equal sets are one set from the start.  Sets that agree on any of several bands of minimum hashes
are dealt to the same partition of similar sets; two sets at the threshold miss each other with a
chance below one in ten million.  Inside a partition a token-group matrix finds the links: sets
stand in small groups, each with the union of its tokens, and a set is only compared with members
of groups whose union covers enough of it and which it isn't connected with yet.

A partition larger than ``CHUNK_SETS`` is worked in chunks: twice with different chunks, which
connects what is densely linked, then every set outside the partition's largest component meets
every chunk.  Any link that is still missing has such a set at one end, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import textblocks as tb
from ordermart.llm.components import components
from ordermart.llm.frames import map_columns, stored

SHINGLE = 5
PERCENT = 75
BANDS = 60
BAND_HASHES = 5
CHUNK_SETS = 1024
_GROUP_SETS = 16

_SEPARATORS = tb.byte_class((0x20, 0x20), (0x09, 0x0D))


def shingle_sets(block: tb.Block, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, sorted, and each text's bounds among them."""
    folded = block._replace(data=tb.fold_ascii_case(block.data))
    spans = tb.words(folded, _SEPARATORS)
    words = tb.word_hashes(folded.data, spans)
    sizes = np.diff(spans.bounds)
    at = np.flatnonzero(tb.window_starts(spans.bounds, width))
    shingles = [tb.window_hashes(words, width)[at] if len(at) else np.zeros(0, np.uint64)]
    owners = [np.searchsorted(spans.bounds, at, side="right") - 1]
    for size in range(1, width):
        short = np.flatnonzero(sizes == size)
        if len(short):
            shingles.append(tb.window_hashes(words, size)[spans.bounds[short]])
            owners.append(short)
    shingles, owners = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(sizes) + 1))


def _band_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each non-empty set, one key per band of minimum hashes."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (BANDS, BAND_HASHES), dtype=np.uint64)
    keys = np.zeros((len(heads), BANDS), np.uint64)
    for band in range(BANDS if len(heads) else 0):
        for seed in seeds[band]:
            mixed = (shingles ^ seed) * np.uint64(0xD6E8FEB86659FD93)
            least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), heads)
            keys[:, band] = tb.mix(keys[:, band] + least)
        keys[:, band] += np.uint64(band)
    return keys


def _describe(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, signature, keys`` per row; equal sets have equal signatures."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block)
                n, full = len(block.starts), np.diff(bounds) > 0
                keys = _band_keys(shingles, bounds)
                prefix = tb.prefix_hashes(shingles)
                spans = tb.span_hashes(prefix, bounds[:-1], bounds[1:]).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                yield {
                    "doc_id": batch.column("doc_id").slice(block.first, n),
                    "n_shingles": np.diff(bounds),
                    "signature": pa.array(spans, mask=~full),
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                }

    schema = "doc_id long, n_shingles long, signature long, keys array<long>"
    return map_columns(docs.select("doc_id", "text"), describe, schema)


def link_sets(tokens: np.ndarray, bounds: np.ndarray, labels: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Merge the labels of all sets that are alike, directly or through others.

    Set ``k`` is ``tokens[bounds[k]:bounds[k + 1]]``, distinct tokens.  Sets that start with equal
    labels are taken as connected and not compared.
    """
    n, sizes = len(labels), np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    # Similar sets side by side: order them by their smallest token.
    order = np.argsort(np.minimum.reduceat(tokens, bounds[:-1]), kind="stable") if n else np.arange(0)
    group = np.empty(n, np.int64)
    group[order] = np.arange(n) // _GROUP_SETS
    _, tokens = np.unique(tokens, return_inverse=True)
    # The matrix, by token: which groups hold it.
    cells = np.unique(tokens * (n + 1) + group[owner])
    cell_group, cell_start = cells % (n + 1), np.searchsorted(cells // (n + 1), np.arange(tokens.max(initial=-1) + 2))
    marked = np.zeros(tokens.max(initial=-1) + 1, bool)
    labels = labels.copy()
    members = [order[k : k + _GROUP_SETS] for k in range(0, n, _GROUP_SETS)]
    for x in range(n):
        own = tokens[bounds[x] : bounds[x + 1]]
        other = labels != labels[x]
        other[x:] = False
        if not other.any():
            continue
        lengths = cell_start[own + 1] - cell_start[own]
        reach = np.repeat(cell_start[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
        overlap = np.bincount(cell_group[reach], minlength=len(members))
        opened = np.flatnonzero(100 * overlap >= percent * sizes[x])
        found = np.concatenate([members[g] for g in opened.tolist()]) if len(opened) else np.zeros(0, np.int64)
        found = found[other[found]]
        found = found[(100 * sizes[found] >= percent * sizes[x]) & (100 * sizes[x] >= percent * sizes[found])]
        if not len(found):
            continue
        marked[own] = True
        begins = np.cumsum(sizes[found]) - sizes[found]
        flat = np.repeat(bounds[found] - begins, sizes[found]) + np.arange(int(sizes[found].sum()))
        shared = np.add.reduceat(marked[tokens[flat]].astype(np.int64), begins)
        marked[own] = False
        alike = found[100 * shared >= percent * (sizes[x] + sizes[found] - shared)]
        merged = np.unique(np.append(labels[alike], labels[x]))
        if len(merged) > 1:
            labels[np.isin(labels, merged)] = merged[0]
    return labels


def _link_chunks(rows: DataFrame, *keys: str) -> DataFrame:
    """Links found among the texts that share ``keys``, as ``a, b``; rows are ``id, component, text``."""

    def link(table: pa.Table) -> pa.Table:
        labels = table.column("component").to_numpy()
        sets, sizes = [np.zeros(0, np.uint64)], []
        for block in tb.blocks(table.column("text")):
            shingles, bounds = shingle_sets(block)
            sets.append(shingles)
            sizes.append(np.diff(bounds))
        merged = link_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), labels)
        links = np.unique(np.stack([labels, merged], 1)[labels != merged], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return rows.groupBy(*keys).applyInArrow(link, "a long, b long")


def _relabel(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows with their component replaced by what the links connect it with."""
    found = components(links).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return rows.join(found, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")


def near_duplicate_groups(docs: DataFrame, chunk_sets: int = CHUNK_SETS) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    A text's set holds its distinct runs of ``SHINGLE`` words, split at ASCII white space with A-Z
    lowered; a shorter text is one run, and one without words has an empty set and no links.
    Two texts are linked when their sets share at least ``PERCENT`` percent of their union.
    ``component_id`` is the smallest doc_id reachable by links, the text's own included.  Rows
    without an id have no component.  Repeated rows are linked like any equal texts; other columns
    are ignored.
    """
    described = stored(_describe(docs), "shingle-sets")
    sets = described.where("signature is not null and doc_id is not null")
    first = sets.groupBy("signature").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    bands = first.select(F.col("first.doc_id").alias("id"), F.explode("first.keys").alias("key"))
    least = F.min("id").over(Window.partitionBy("key"))
    near = stored(bands.select("id", least.alias("least")).where("id != least").distinct(), "same-band")
    partitions = components(near.select(F.col("id").alias("a"), F.col("least").alias("b")))

    sized = partitions.groupBy("component").agg(F.count("*").alias("size"))
    placed = partitions.join(sized, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("part"), F.ceil(F.col("size") / chunk_sets).alias("chunks")
    )
    # Both sides grow with the corpus, so neither is broadcast even where one happens to be small.
    texts = docs.select("doc_id", "text").join(placed.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    rows = stored(texts.withColumnRenamed("doc_id", "id"), "similar-texts").withColumn("component", F.col("id"))

    def chunk(salt: int) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), "chunks").alias("chunk")

    links = stored(_link_chunks(rows.withColumn("chunk", chunk(1)), "part", "chunk"), "links")
    large = rows.where("chunks > 1")
    if not large.isEmpty():
        again = _relabel(large, links)
        links = stored(links.union(_link_chunks(again.withColumn("chunk", chunk(2)), "part", "chunk")), "links")
        links = stored(links.union(_meet_all_chunks(_relabel(large, links), chunk(1), chunk_sets)), "links")

    linked = components(links).select(F.col("id").alias("first_id"), "component")
    owners = first.select("signature", F.col("first.doc_id").alias("first_id")).join(linked, "first_id", "left")
    owners = owners.select("signature", F.coalesce("component", "first_id").alias("component"))
    return described.join(owners, "signature", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _meet_all_chunks(rows: DataFrame, chunk, chunk_sets: int) -> DataFrame:
    """Links between any set outside its partition's largest component and any set at all."""
    sizes = rows.groupBy("part", "component").agg(F.count("*").alias("n"))
    parts = sizes.groupBy("part").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
    batches = F.ceil((F.col("all") - F.col("main.n")) / chunk_sets)
    parts = parts.select("part", F.col("main.component").alias("main"), batches.alias("batches")).where("batches > 0")
    rows = rows.join(parts, "part")
    # Each text is a member of its chunk in every batch; one outside also joins its own batch in every chunk.
    batch = F.pmod(F.xxhash64("id", F.lit(3)), "batches").alias("batch")
    member = F.transform(F.sequence(F.lit(0), F.col("batches") - 1), lambda b: F.struct(chunk, b.alias("batch")))
    outside = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(c.alias("chunk"), batch))
    cells = F.when(F.col("component") == F.col("main"), member).otherwise(F.array_union(member, outside))
    met = rows.select("part", "component", "text", F.explode(cells).alias("cell"))
    return _link_chunks(met.select("part", "cell.*", "component", "text"), "part", "chunk", "batch")
