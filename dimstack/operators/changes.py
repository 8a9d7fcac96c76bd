"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str], buckets: int = 4096) -> DataFrame:
    """Keys whose row was inserted, dropped or changed, with old and new values.

    Rows fall into ``buckets`` by their key, and each bucket's rows combine
    into one fingerprint per version.  Only buckets whose fingerprints differ
    are joined, so a small correction of a large table shuffles few rows.
    Keys must be unique within a version and not null.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("_bucket")
    row = F.xxhash64(*keys, *[F.struct(F.col(v).isNull(), v) for v in values]).cast("decimal(20,0)")
    marks = [
        rows.groupBy(bucket).agg(F.sum(row).alias(f"_{name}"), F.count(F.lit(1)).alias(f"_{name}_rows"))
        for name, rows in (("before", before), ("after", after))
    ]
    same = F.col("_before").eqNullSafe(F.col("_after")) & F.col("_before_rows").eqNullSafe(F.col("_after_rows"))
    differing = marks[0].join(marks[1], "_bucket", "full").where(~same).select("_bucket")

    def version(rows: DataFrame, name: str) -> DataFrame:
        some = rows.select("*", bucket).join(F.broadcast(differing), "_bucket", "left_semi")  # at most ``buckets`` numbers
        return some.select(*keys, F.struct(*values).alias(name))

    both = version(before, "_old").join(version(after, "_new"), list(keys), "full")
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "dropped").otherwise("changed")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *keys,
        change.alias("change"),
        *[F.col(f"_{side}")[v].alias(f"{side}_{v}") for side in ("old", "new") for v in values],
    )
