"""The corpus operators applied to whole tables of a folder, with the parameters we run them with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm import (
    alignment,
    decontaminate,
    infilling,
    jaccard,
    licenses,
    packing,
    quality,
    recurrent,
    sharding,
    suffixes,
    tokencount,
    topk,
    toxicity,
)
from dimstack.llm.common import table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.scan_licenses(table(spark, folder, "documents"))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with equal row counts and the corpus's mixture of sources."""
    placed = sharding.interleaved_shards(table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return topk.exact_top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    path = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_sequences(packing.token_pieces(table(spark, folder, "documents"), path))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    return tokencount.count_tokens(table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_quality(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four documents in five."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles, and each one's number of links."""
    return jaccard.similar_groups(table(spark, folder, "documents"), width=4, percent=85, count_links=True)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    return suffixes.remove_repeats(table(spark, folder, "documents"), length=100)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's id."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level BPE and a SentencePiece BPE cover every document."""
    paths = [_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(table(spark, folder, "documents"), *paths)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    rows = infilling.fill_in_middle(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text, 256)
    text = infilling.restored(F.col("output"), F.col("form"))
    return rows.withColumn("restored_sha256", digest(text)).withColumn("output", digest(F.col("output"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("output").alias("output_sha256"), "restored_sha256"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-probability of every document, by a model trained on six documents in seven."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return recurrent.score_texts(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
