"""Each text operator against a plain version of its rule, on small rows that include odd ones."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import (
    blockstore,
    components,
    contamination,
    fingerprints,
    languages,
    near_duplicates,
    packing,
    passages,
    quality,
    substrings,
    textblocks,
    token_counts,
    token_files,
    tokens,
)
from ordermart.llm.tokens import encoder, tokenizer_path
from ordermart.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def library_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


@pytest.mark.parametrize("chunk_sets", [1024, 4])
def test_near_duplicates_match_all_pairs(docs, corpus, chunk_sets):
    sets, owners = {}, defaultdict(list)
    root = {i: i for i, _ in corpus}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, text in corpus:
        words = SPLIT.findall(lowered(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for j in sets:
            both = len(sets[i] & sets[j])
            if j != i and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = by_id(near_duplicates.near_duplicate_groups(docs, chunk_sets))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), find(i)) for i in sets}


def test_repeated_passages_match_all_windows(docs, corpus):
    words = {i: SPLIT.findall(t or "") for i, t in corpus}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = by_id(passages.remove_repeated_passages(docs))
    for i, w in words.items():
        gone = {p for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(w), len(gone), kept)


def test_searching_a_stored_block_takes_little_memory(monkeypatch):
    # Made-up text: eight megabytes of short words.
    texts = pa.array([" ".join(f"w{k * n % 997}" for k in range(2000)) for n in range(800)])
    monkeypatch.setattr(textblocks, "_power_tables", [np.ones(1, np.uint64), np.ones(1, np.uint64)])
    block = next(textblocks.blocks(texts, blockstore.STORED_BYTES))
    tracemalloc.start()
    spans = textblocks.words(block, passages._SEPARATORS)
    passages._candidates({"anchors": pa.scalar(None, pa.list_(pa.int32()))}, block, spans, passages.WINDOW)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_components_match_a_union_of_links(spark, monkeypatch):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 430)]
    root = {i: i for link in links for i in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(root.items())
    # Links that are stars already need no round, so nothing is written.
    monkeypatch.setattr(components, "stored", None)
    stars = spark.createDataFrame([(1, 5), (7, 1), (7, 1), (2, 3), (4, 4)], "a long, b long")
    assert sorted(map(tuple, components.components(stars).collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]


@pytest.mark.parametrize("common_bytes", [substrings.PIECE_BUCKET_BYTES, 1000, 0])
def test_repeated_substrings_match_all_windows(docs, corpus, common_bytes):
    data = {i: (t or "").encode() for i, t in corpus}
    count = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    found = by_id(substrings.remove_repeated_substrings(docs, common_bytes=common_bytes))
    for i, b in data.items():
        gone = {p for k in range(len(b) - 199) if count[b[k : k + 200]] > 1 for p in range(k, k + 200)}
        spans = sum(p - 1 not in gone for p in gone)
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept) == (len(b), len(gone), spans, kept)


def test_no_bucket_gathers_the_texts_around_a_common_line(spark, monkeypatch):
    # Made-up documents: one line of 120 bytes between texts that differ each time.
    rng = random.Random(8)
    line = "".join(rng.choices("abcdefgh ", k=120))
    texts = ["".join(rng.choices("ijklmnop ", k=150)) + line + "".join(rng.choices("ijklmnop ", k=150)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7]])), "doc_id long, text string").repartition(4)
    sent = []
    compare = substrings._repeated_spans

    def repeated_spans(questions, window):
        sent.extend(len(r.text) for r in questions.where("bucket >= 0 and text is not null").collect())
        return compare(questions, window)

    monkeypatch.setattr(substrings, "_repeated_spans", repeated_spans)
    found = by_id(substrings.remove_repeated_substrings(docs, common_bytes=20_000))
    assert sent and sum(sent) <= 20_000
    assert {i for i, r in found.items() if r.n_removed} == {7, 400} and found[7].kept == b""


def test_contamination_matches_all_windows(spark, docs, corpus):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {i: pattern.findall(lowered(t)) for i, t in corpus}
    items = [("p", " ".join(words[26][30:60])), ("q", "A FEW-words"), ("r", None), ("s", "..."), ("p", "not there at all"), ("t", "one")]
    windows = defaultdict(set)
    for name, text in items:
        w = pattern.findall(lowered(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(name)
    found = by_id(contamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")))
    for i, w in words.items():
        hits = {(k, n): windows[tuple(w[k : k + n])] for n in range(1, 11) for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows}
        assert [tuple(s) for s in found[i].spans] == sorted(hits)
        assert found[i].items == sorted(set().union(*hits.values()))


def test_token_counts_and_files_match_the_library(spark, docs, corpus):
    ids = dict(zip([i for i, _ in corpus], library_ids([t for _, t in corpus])))
    counts = by_id(token_counts.count_tokens(docs, tokenizer_path(TOKENIZER)))
    assert {i: r.n_tokens for i, r in counts.items()} == {i: len(x) for i, x in ids.items()}
    path = scratch_path(spark, "test-token-files")
    token_files.write_token_files(docs, path, tokenizer_path(TOKENIZER))
    assert {r.doc_id: list(r.ids) for r in token_files.read_token_files(spark, path).collect()} == {i: [*x, 1] for i, x in ids.items()}
    start = 0
    for row in token_files.token_file_index(spark, path).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, len(ids[row.doc_id]) + 1)
        start += row.n_tokens


def test_new_words_do_not_rebuild_the_table_of_known_ones(monkeypatch):
    # Made-up words, new ones in every text.
    texts = [" ".join(f"{a}{b}{c}" for b in "abcdefghij" for c in "klmnopqrst") for a in map("x".join, zip("abcdefghijklmnopqrstuvwxyz" * 4, "a" * 26 + "b" * 26 + "c" * 26 + "d" * 26))]
    built, make = [], textblocks.SortedHashes.__init__

    def counted(self, keys):
        built.append(len(keys))
        make(self, keys)

    monkeypatch.setattr(textblocks.SortedHashes, "__init__", counted)
    own = tokens.UnitEncoder(tokenizer_path(TOKENIZER))
    found = [own.encode(block).ids.tolist() for text in texts for block in textblocks.blocks(pa.array([text]))]
    assert found == library_ids(texts)
    assert sum(built) < 20 * 100 * len(texts)


def test_frequent_words_are_mostly_single_tokens():
    keys, lengths = token_counts.frequent_lengths(encoder(tokenizer_path(TOKENIZER)))
    assert len(keys) > 10_000 and (keys[1:] > keys[:-1]).all()
    assert (lengths == 1).mean() > 0.9


def test_sentencepiece_counts_match_the_library(docs, corpus):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = by_id(token_counts.count_tokens(docs, path))
    assert {i: r.n_tokens for i, r in counts.items()} == {i: len(library.encode(t or "")) for i, t in corpus}


def test_packing_keeps_every_id_once(docs, corpus):
    ids = dict(zip([i for i, _ in corpus], library_ids([t for _, t in corpus])))
    pieces = packing.pack_sequences(docs, tokenizer_path(TOKENIZER), capacity=256).collect()
    texts, sequences = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(texts[p.doc_id]) and p.length * 4 == len(p.ids)
        texts[p.doc_id] += bytes(p.ids)
    assert texts == {i: b"".join(k.to_bytes(4, "little") for k in [*x, 1]) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) <= 256
    padding = sum(256 - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.05 * sum(sequences.values())


def test_fingerprints_of_edits_and_neighbours(docs, corpus):
    order = sorted(corpus, reverse=True)
    texts = [t or "" for _, t in order]
    found = by_id(fingerprints.compare_with_edits(docs, block_bytes=4000))
    for k, (i, _) in enumerate(order):
        cut = len(texts[k]) // 3
        assert found[i].edited == texts[k][: len(texts[k]) - cut] + texts[(k + 1) % len(texts)][:cut]
    assert found[0].fingerprint == next(r.fingerprint for i, r in found.items() if i and dict(corpus)[i] == dict(corpus)[0])
    longest = found[max(found)]
    assert longest.near_edited > 0.35 > 0.05 > longest.near_next


def test_two_thirds_of_any_text_leave_a_mark(spark):
    # Made-up texts of every short length, in letters of one byte and of mixed sizes.
    rng = random.Random(3)
    texts = ["".join(rng.choices(letters, k=n)) for n in range(1, 260) for letters in ("abcdefghij klmnop", "aé€😀 b")]
    found = fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.n_chars for r in found.where("near_edited = 0").collect()] == []
    short = found.where("n_chars between 16 and 120").agg(F.min("near_edited"), F.avg("near_edited"), F.avg("near_next")).first()
    assert short[0] > 0.1 and short[1] > 0.35 > 0.1 > short[2]


def test_every_long_shared_stretch_has_a_common_mark(docs):
    marks = by_id(fingerprints.fingerprint(docs))
    assert set(marks[25].hashes) & set(marks[26].hashes)
    assert len(marks[25].hashes) == len(marks[25].positions)


def test_languages_learned_and_unknown(spark):
    rows = [("xx", "bana nabo banu " * 3), ("yy", "krit stre krost " * 3), (None, "zzz"), ("xx", None)]
    models = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(1, "nabo"), (2, "KROST!"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert [r.language for r in languages.identify(asked, models).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und", "und"]
    assert languages.train(spark.createDataFrame([], "lang string, text string")) is None


def test_large_columns_are_encoded_in_small_blocks(monkeypatch):
    sizes = []

    class Recorder:
        def encode(self, block):
            sizes.append(len(block.data))
            return tokens.Encoded(np.arange(len(block.starts)), np.arange(len(block.starts) + 1))

    monkeypatch.setattr(tokens, "encoder", lambda path: Recorder())
    found = list(tokens.encode_column(pa.array(["word " * 20_000] * 50), "any"))
    assert max(sizes) <= textblocks.BLOCK_BYTES + 100_000
    assert sum(len(encoded.bounds) - 1 for _, encoded in found) == 50


def test_language_models_keep_every_run(spark):
    rng = random.Random(8)
    # Made-up text whose runs of four letters hardly ever repeat.
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzàâäçèéêëîïñôöùûüÿßøåæœ", k=1_300_000))
    models = languages.train(spark.createDataFrame([("xx", text)], "lang string, text string"))
    assert len(models.runs) == len({text[max(0, k - 4) : k] for k in range(1, len(text) + 1)})


def test_languages_of_large_scripts(spark):
    # Invented texts; the runs of scripts with many letters are bounded by their parts.
    texts = {"ja": "これはとてもよいほんです", "zh": "这是一本很好的书我喜欢", "ko": "이것은아주좋은책입니다"}
    models = languages.train(spark.createDataFrame([(k, v * 3) for k, v in texts.items()], "lang string, text string"))
    asked = spark.createDataFrame([(k, v[3:9]) for k, v in texts.items()], "doc_id string, text string")
    assert all(r.doc_id == r.language for r in languages.identify(asked, models).collect())


def test_held_out_languages_and_quality(spark, sf01):
    from ordermart.llm import jobs

    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = jobs.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = scratch_path(spark, "test-empty-files")
    token_files.write_token_files(none, path, tokenizer_path(TOKENIZER))
    for result in (
        near_duplicates.near_duplicate_groups(none),
        passages.remove_repeated_passages(none),
        substrings.remove_repeated_substrings(none),
        contamination.find_contamination(none, items),
        fingerprints.compare_with_edits(none),
        languages.identify(none, None),
        quality.score_quality(none, labels, F.lit(True)),
        token_counts.count_tokens(none, tokenizer_path(TOKENIZER)),
        packing.pack_sequences(none, tokenizer_path(TOKENIZER)),
        token_files.token_file_index(spark, path),
    ):
        assert result.count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("kept", F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf01)
        assert left.columns == docs.columns, name
        assert 0.8 * docs.count() < left.count() <= docs.count(), name


def test_pipeline_stages_tell_rows_apart_by_id_and_text(spark, scratch):
    import corpus_pipeline

    # Made-up documents: repeated rows, and different texts under one id.
    long, other, third = (" ".join(f"{w}{k}" for k in range(60)) for w in ("ora", "tel", "mi"))
    rows = [(1, long), (1, long), (2, "a few words"), (2, "a few words"), (3, other), (3, third), (4, other), (None, "x")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.keep_one_of_alike(spark, docs, scratch)
    once = {(1, long), (2, "a few words"), (3, other), (3, third), (None, "x")}
    assert left.count() == len(once) and {(r.doc_id, r.text) for r in left.collect()} == once
    assert {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, left, scratch).collect()} == once

    rows = [(5, long + " five"), (5, "six " + third), (6, long + " seven")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in cut} == {(5, "five"), (5, "six " + third), (6, "seven")}

    spark.createDataFrame([(1, long)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, scratch).collect()
    assert [(r.doc_id, r.text) for r in clean] == [(5, "six " + third)]


def test_quality_stage_keeps_a_good_text_under_a_rejected_id(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf01)
    rejected = docs.join(kept, "doc_id", "left_anti").orderBy("doc_id").first()
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 1")
    good = kept.where("n_chars > 500").join(labels, "doc_id", "left_semi").orderBy("doc_id").first()
    shared = spark.createDataFrame([(rejected.doc_id, good.text, good.lang, good.source, good.n_chars)], docs.schema)
    left = corpus_pipeline.keep_good_texts(spark, docs.union(shared), sf01).where(F.col("doc_id") == rejected.doc_id)
    assert [r.text for r in left.collect()] == [good.text]
