"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.sources import storage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(folder, f"{name}.parquet"))


def staged(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    that several later steps can use it and survive the loss of an executor."""
    path = storage.run_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_slice(cols: Sequence[str | Column], slices: int = 4096, seed: int = 0) -> Column:
    """An even, repeatable split of rows into ``slices`` by their values."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(slices)).cast("int")


def numbered(rows: DataFrame, keys: Sequence[str], slice_: Column, order: Sequence[Column]) -> DataFrame:
    """Number the rows of each key from 0 without gathering a key in one task.

    ``slice_`` splits a key into ordered slices, and ``order`` sorts within a
    slice.  Each slice is numbered by itself, and the small table of slice
    sizes gives where each one starts.  Adds ``number`` and ``group_rows``.
    ``rows`` is read twice, so stage it first if it is costly; the key columns
    must not be null.
    """
    sliced = rows.withColumn("_slice", slice_)
    by = [*keys, "_slice"]
    sizes = sliced.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    before = F.sum("_rows").over(group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(
        *by, F.coalesce(before, F.lit(0)).alias("_start"), F.sum("_rows").over(group).alias("group_rows")
    )
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
    return (
        sliced.withColumn("_place", place)
        .join(starts, by)
        .withColumn("number", F.col("_start") + F.col("_place"))
        .drop("_slice", "_place", "_start")
    )
