"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept.  ``run`` writes every
stage's result as Parquet to the shared checkpoint folder and reads it back,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm import decontaminate, jaccard, packing, suffixes, toxicity
from dimstack.llm.common import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    bad = toxicity.score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group with a similarity of 0.8 or more on five-word shingles."""
    groups = jaccard.similar_groups(docs, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long strings that occur earlier; those with nothing left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = suffixes.remove_repeats(docs, length=100, keep_text=True, carry=others)
    cut = cut.where("n_removed = 0 or trim(kept) <> ''").select("doc_id", F.col("kept").alias("text"), "n_removed", "carried.*")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents, placed in sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_sequences(packing.token_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated text", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
