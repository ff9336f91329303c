"""Neighbour search, hard-negative mining and token alignment against plain versions on small rows."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import alignment, hard_negatives, jobs, neighbours
from ordermart.llm.frames import stored
from ordermart.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors (id, vector, label): random ones, a tight cluster, exact copies."""
    rng = np.random.default_rng(5)
    near = rng.standard_normal((1, 16)) + 0.05 * rng.standard_normal((200, 16))
    rows = np.vstack([rng.standard_normal((700, 16)), near, np.repeat(rng.standard_normal((1, 16)), 60, axis=0)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = rows[rng.permutation(len(rows))].astype(np.float32)
    return [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(rows)]


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 2), (5060, [None] * 16, 0), (5080, [], 0)]
    odd += [(None, [1.0] * 16, 0), (5100, [9.0], 1), *vectors[:40]]
    rows = [(*r, "x", 7.0) for r in vectors + odd]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, vector string, score double").repartition(5)


def test_nearest_neighbours_match_brute_force(embeddings, vectors):
    table = np.array([v for _, v, _ in vectors], np.float64)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, len(table), 20))
    hits = 0
    for q, got in found.items():
        scores = (table * table[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(table)), -scores)) if i != q][:10]
        hits += len({i for _, i, _ in got} & set(order))
        assert [k for k, _, _ in got] == list(range(1, 11))
        assert got == [(k, i, scores[i]) for k, i, _ in got] and got == sorted(got, key=lambda g: (-g[2], g[1]))
    assert hits >= 0.95 * 10 * len(found)


def test_few_and_no_vectors(spark, embeddings):
    few = embeddings.where("vec_id < 4")
    found = neighbours.nearest_neighbours(few, F.lit(True), 10).orderBy("query_id", "rank").collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(i, j) for i in range(4) for j in range(4) if i != j]
    for none in (embeddings.where("false"), embeddings.where("vec_id = 5000"), embeddings.where("vec_id = 0")):
        assert neighbours.nearest_neighbours(none, F.lit(True), 10).count() == 0
        assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0


def test_hard_negatives_match_brute_force(embeddings, vectors):
    whole = np.floor(256 * np.array([v for _, v, _ in vectors], np.float64)).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 16), np.int64)])  # the zero vector takes part
    ids = np.array([*range(len(vectors)), 5020])
    labels = np.array([label for _, _, label in vectors] + [1])
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want |= {(ids[a], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(fits[:10], 1)}
    found = hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == want


def plain_groups(text):
    """Groups of ids that end at the same bytes, from whole texts and the libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_TOKENIZER))
    spaced = first.encode(" " + text, add_special_tokens=False)
    cuts_a = np.cumsum([len((" " + text)[a:b].encode()) for a, b in spaced.offsets]).tolist()
    pieces = [second.id_to_piece(i) for i in second.encode(text)]
    cuts_b = np.cumsum([1 if p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]).tolist()
    groups, a, b = [], 0, 0
    for end in sorted(set(cuts_a) & set(cuts_b)):
        groups.append((spaced.ids[a : cuts_a.index(end) + 1], second.encode(text)[b : cuts_b.index(end) + 1]))
        a, b = cuts_a.index(end) + 1, cuts_b.index(end) + 1
    return groups


# Made-up texts of ASCII letters, signs and spaces, one with the name of a special token.
TEXTS = ["the cat sat  on the mat ", " 12,345 unbelievable!!\n\n  x", "say <|endoftext|> twice <|endoftext|>", "a", " ", "cat cat\tcat"]


def test_alignment_matches_whole_texts(spark, docs):
    rows = [(i, t, "x", 0) for i, t in enumerate([*TEXTS, TEXTS[0], None, "", "cut▁here"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_best int")
    paths = tokenizer_path(jobs.BYTE_TOKENIZER), tokenizer_path(jobs.PIECE_TOKENIZER)
    groups = [plain_groups(t) if t and "▁" not in t else [] for _, t, _, _ in rows]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    n_docs = Counter(pair for text in links for pair in text)
    most = {a: max(n for (c, _), n in n_docs.items() if c == a) for a, _ in n_docs}
    aligned = stored(alignment.align_tokens(table, *paths), "test-alignment")
    for frequent in (0, 3, 1000):
        found = {r.doc_id: r for r in alignment.score_links(aligned, frequent).collect()}
        for i, own in enumerate(links):
            r, g = found[i], groups[i]
            assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
            assert (r.n_first, r.n_second) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
            assert (r.n_groups, r.n_links) == (len(g), own.total())
            assert r.count_sum == sum(k * n_docs[p] for p, k in own.items())
            assert r.n_best == sum(k for p, k in own.items() if n_docs[p] == most[p[0]])
    assert alignment.score_links(stored(alignment.align_tokens(docs.where("false"), *paths), "test-none")).count() == 0


def test_alignment_digests(spark, tmp_path):
    spark.createDataFrame([(1, TEXTS[0]), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_token_alignment(spark, str(tmp_path)).collect()}
    groups = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain_groups(TEXTS[0]))
    assert found[1].groups_sha256 == sha256(groups.encode()).hexdigest() and found[2].groups_sha256 == ""


def test_quality_model_sums_features_over_all_texts(spark):
    from ordermart.llm import quality

    # Made-up statistics; the sums must not depend on how the rows are spread.
    rng = np.random.default_rng(3)
    values = rng.random((500, 3)).astype(np.float32)
    shapes = spark.createDataFrame([(v.tolist(),) for v in values], "shape array<float>").repartition(7)
    edges = quality.bin_edges(shapes)
    assert np.allclose(edges, np.quantile(values, np.linspace(0, 1, edges.shape[1] + 2)[1:-1], axis=0).T, atol=0.02)
    features = np.hstack([(values[:, :, None] > edges[None]).reshape(500, -1), np.ones((500, 1))]).astype(float)
    assert np.array_equal(quality.feature_products(shapes, edges), features.T @ features)


def test_quality_of_null_and_unlabelled_texts(spark):
    from ordermart.llm import quality

    # Made-up texts with columns named like those that the operator makes.
    rows = [(i, t, 0.1, "x") for i, t in enumerate([None, "", "Plain words, well put.", "@@ 77 ## 12", "Plain words, well put."])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, shape string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, none, F.lit(True)).collect()} == {0.5}
    some = spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, some, F.lit(True)).collect()}
    assert len(scores) == 5 and scores[2] == scores[4] > scores[3] and all(0 <= s <= 1 for s in scores.values())
