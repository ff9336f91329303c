"""The counts and digests that the text jobs return, against plain versions, and rows that occur twice."""

import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordermart.llm import contamination, fingerprints, jobs, languages, near_duplicates, packing, passages, quality, substrings, token_counts
from ordermart.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, docs, corpus, tmp_path_factory):
    """The corpus as a folder of tables, with benchmark items cut from it."""
    path = str(tmp_path_factory.mktemp("texts"))
    docs.write.parquet(f"{path}/documents.parquet")
    words = WORD.findall(lowered(corpus[26][1]))
    items = [(7, " ".join(words[30:60])), (12, " ".join(words[40:52])), (9, None), (8, "not in any text"), (10, "ONE")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_contamination_columns(spark, folder, corpus):
    items = [(r.item_id, WORD.findall(lowered(r.text))) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = by_id(jobs.benchmark_contamination(spark, folder))
    for i, text in corpus:
        words, hit, names = WORD.findall(lowered(text)), set(), set()
        for name, item in items:
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(name))
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(names), bool(hit))
        assert row.items_sha256 == digest(",".join(sorted(names)))
    assert found[26].n_items == 2


def test_digests_of_what_is_kept(spark, folder, docs):
    kept = by_id(passages.remove_repeated_passages(docs))
    assert {i: r.kept_sha256 for i, r in by_id(jobs.repeated_passages(spark, folder)).items()} == {i: digest(r.kept) for i, r in kept.items()}
    kept = by_id(substrings.remove_repeated_substrings(docs))
    found = by_id(jobs.repeated_substrings(spark, folder))
    assert {i: r.kept_sha256 for i, r in found.items()} == {i: digest(bytes(r.kept)) for i, r in kept.items()}


def test_digests_of_edited_texts(spark, folder, corpus):
    order = [t or "" for _, t in sorted(corpus, reverse=True)]
    found = jobs.document_fingerprints(spark, folder).orderBy(F.desc("doc_id")).collect()
    for k, row in enumerate(found):
        text, other = order[k], order[(k + 1) % len(order)]
        cut = len(text) // 3
        assert (row.n_chars, row.edited_sha256) == (len(text), digest(text[: len(text) - cut] + other[:cut]))


def test_checksums_of_token_ids(spark, folder, corpus):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in corpus}

    def checksum(values):
        return zlib.crc32(b"".join(v.to_bytes(4, "little") for v in values))

    files = by_id(jobs.document_token_files(spark, folder))
    assert {i: (r.n_tokens, r.ids_crc32) for i, r in files.items()} == {i: (len(x), checksum(x)) for i, x in ids.items()}
    pieces = jobs.packed_documents(spark, folder).collect()
    for p in pieces:
        assert (p.ids_crc32, p.doc_tokens) == (checksum(ids[p.doc_id][p.start : p.start + p.length]), len(ids[p.doc_id]))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def test_repeated_rows_are_judged_alike(spark):
    # Made-up rows: each twice, with the same id and text, beside columns named like results.
    long = " ".join(f"ora{k}" for k in range(60))
    rows = [(1, long, "xx", 1.0, "a"), (2, "a few words", "yy", 0.5, "b"), (3, None, None, None, None)] * 2
    twice = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, language string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, long)], "item_id long, text string")
    path = tokenizer_path(jobs.TOKENIZER)
    results = {
        "near duplicates": near_duplicates.near_duplicate_groups(twice),
        "passages": passages.remove_repeated_passages(twice),
        "substrings": substrings.remove_repeated_substrings(twice),
        "contamination": contamination.find_contamination(twice, items),
        "fingerprints": fingerprints.fingerprint(twice),
        "languages": languages.identify(twice, languages.train(twice)),
        "quality": quality.score_quality(twice, labels, F.lit(True)),
        "token counts": token_counts.count_tokens(twice, path),
    }
    for name, result in results.items():
        found = sorted(result.collect(), key=lambda r: r.doc_id)
        assert [r.doc_id for r in found] == [1, 1, 2, 2, 3, 3], name
        assert found[::2] == found[1::2], name
    packed = packing.pack_sequences(twice, path).groupBy("doc_id").agg(F.sum("length"), F.min("doc_tokens"), F.max("doc_tokens"))
    assert [r[1:] for r in packed.orderBy("doc_id").collect() if r[1] != 2 * r[2] or r[2] != r[3]] == []
    assert packed.count() == 3
