"""Cut a corpus into shards that all have the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked; a row's
fractional rank says how far through its source it stands.  Sorting all rows
by fractional rank interleaves the sources in proportion, and equal cuts of
that order give shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.common import numbered, staged

SLICES = 4096


def interleaved_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """One row per document: id, ``source``, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in its shard).

    A null text counts as empty.  Rows with a null or empty source form one
    source.  Repeated ids are separate rows.  Copies of a text are not kept
    together: a group may hold more rows than a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col), F.crc32(text.cast("binary")))
    rows = staged(
        docs.select(
            F.col(id_col),
            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            shuffled.alias("_shuffle"),
        ),
        "shards",
    )
    ties = [F.col("_shuffle"), F.col(id_col), F.col("text_crc32")]
    slice_ = F.shiftrightunsigned(F.col("_shuffle"), 52).cast("int")
    ranked = numbered(rows, ["source"], slice_, ties).withColumnRenamed("group_rows", "_source_rows")
    # Each source starts at its own point between 0 and 1, so that many small sources spread over all shards.
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    ranked = ranked.withColumn("_part", (F.col("number") + start) / F.col("_source_rows")).drop("number")
    ordered = numbered(
        staged(ranked, "shards"), [], F.floor(F.col("_part") * SLICES).cast("int"), [F.col("_part"), F.col("source"), *ties]
    )
    shard = F.floor(F.expr(f"number * {shards} div group_rows")).cast("int")
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        id_col, "source", "size", "text_crc32", "shard", (F.col("number") - first).alias("slot")
    )
