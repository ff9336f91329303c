"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that are left and the folder with the other tables
(``labels``, ``benchmark``).  It returns documents with the same columns, except the last, which
returns packed pieces.  ``run`` stores every stage's result in the shared checkpoint folder and
hands the stored rows to the next stage.

All stages keep rows without a doc_id as they are, since no decision can be matched to them,
and ignore additional columns.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import contamination, near_duplicates, packing, passages, quality
from ordermart.llm.frames import documents, stored
from ordermart.llm.tokens import tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def _row_key(docs: DataFrame) -> Column:
    """A number for each pair of id and text, so that rows that share only their id stay apart."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key in place of its id; missing ids stay missing."""
    return docs.select(F.when(docs["doc_id"].isNotNull(), _row_key(docs)).alias("doc_id"), "text")


def _ids_of_rows(docs: DataFrame) -> DataFrame:
    """``row, doc_id``: the id behind each row key, once."""
    known = docs.where("doc_id is not null")
    return known.groupBy(_row_key(known).alias("row")).agg(F.min("doc_id").alias("doc_id"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key isn't among the ids of ``dropped``."""
    rows = dropped.select(F.col("doc_id").alias("row"))
    return docs.join(rows, _row_key(docs) == rows["row"], "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from all labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labels = _ids_of_rows(docs).join(labels, "doc_id").select(F.col("row").alias("doc_id"), "quality")
    scored = quality.score_quality(_by_row(docs), labels, F.lit(True))
    return _without(docs, scored.where((F.col("score") < quality.ACCEPT_SCORE) & F.col("doc_id").isNotNull()))


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Repeated rows are one document.
    """
    groups = near_duplicates.near_duplicate_groups(_by_row(docs)).where("doc_id is not null")
    groups = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component"))
    least = F.min(F.struct("doc_id", "row")).alias("least")
    chosen = groups.join(_ids_of_rows(docs), "row").groupBy("component").agg(least).select("least.row")
    known = docs.where("doc_id is not null")
    rows = known.select(_row_key(known).alias("row"), F.struct("*").alias("document")).dropDuplicates(["row"])
    kept = rows.join(chosen, "row", "left_semi").select("document.*")
    return kept.union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in the documents more than once; drop texts of which nothing is left.

    Texts without such a passage stay exactly as they are.
    """
    found = passages.remove_repeated_passages(_by_row(docs)).where("n_removed > 0 and doc_id is not null")
    cut = found.select(F.col("doc_id").alias("row"), "kept").dropDuplicates(["row"])
    kept = cut["kept"]
    changed = {"text": F.coalesce(kept, docs["text"]), "n_chars": F.coalesce(F.length(kept), docs["n_chars"])}
    return (
        docs.join(cut, _row_key(docs) == cut["row"], "left")
        .where(kept.isNull() | (kept != ""))
        .select(*[changed.get(name, docs[name]).alias(name) for name in docs.columns])
    )


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.find_contamination(_by_row(docs), benchmark)
    return _without(docs, found.where((F.size("spans") > 0) & F.col("doc_id").isNotNull()))


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_sequences(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_alike),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    rows = documents(spark, sf_dir)
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, sf_dir), name.replace(" ", "-"))
    return rows
