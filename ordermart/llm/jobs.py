"""One entry point per text job: each takes a session and the folder holding ``documents.parquet``.

Where a job's operator returns texts, spans or ids, the job reduces them to counts and digests,
one row per document or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import alignment, contamination, fingerprints, hard_negatives, languages, near_duplicates, neighbours, packing, passages, quality, substrings, token_counts, token_files
from ordermart.llm.frames import documents, stored, text_sha256
from ordermart.llm.tokens import tokenizer_path
from ordermart.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def fold(parts: int) -> F.Column:
    """A document's fold, fixed by its id alone, to keep training and held-out rows apart."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts.count_tokens(documents(spark, source_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token-id files and return the index read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), path, tokenizer_path(TOKENIZER))
    return token_files.token_file_index(spark, path)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_sequences(documents(spark, source_dir), tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document also stand in a benchmark item, and in which items."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = contamination.find_contamination(documents(spark, source_dir), benchmark)
    n_hit = contamination.covered_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        text_sha256(F.concat_ws(",", "items")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they are."""
    found = fingerprints.compare_with_edits(documents(spark, source_dir))
    return found.select(
        "doc_id",
        "n_chars",
        text_sha256("edited").alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = documents(spark, source_dir)
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "entropy", "unlike"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside fold 0 of 5."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    scored = quality.score_quality(documents(spark, source_dir), labels, ~held_out)
    predicted = (F.col("score") >= quality.ACCEPT_SCORE).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document remains without passages that occur more than once."""
    found = passages.remove_repeated_passages(documents(spark, source_dir))
    return found.select("doc_id", "n_words", "n_removed", text_sha256("kept").alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document remain without strings that occur more than once."""
    found = substrings.remove_repeated_substrings(documents(spark, source_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of alike documents that it belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, source_dir))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, 20)


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Up to 10 hard negatives for each of the 5 best positives of every hundredth embedding."""
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens correspond in every document, and how common those links are."""
    paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    aligned = alignment.align_tokens(documents(spark, source_dir), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(text_sha256("groups"))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    renamed = {"n_first": "n_a", "n_second": "n_b"}
    return alignment.score_links(aligned).withColumnsRenamed(renamed)
