"""Exact distinct counts over any range of periods, from one bitmap per period.

Members (users, devices) get dense numbers once, so that a bitmap has a bit
for each of them.  A range of periods is then answered by combining its
bitmaps, without reading the rows they came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_members(members: DataFrame, known: DataFrame, member: str, slices: int = 1) -> DataFrame:
    """Numbers for the distinct ``members`` that ``known`` lacks: ``member``, slice, position.

    Positions run from 1 without gaps within a slice and continue after the
    known ones, so numbers never change.  ``slices`` spreads the numbering over tasks.
    """
    new = members.where(F.col(member).isNotNull()).select(member).distinct().join(known, member, "left_anti")
    new = new.withColumn("slice", F.pmod(F.xxhash64(member), F.lit(slices)).cast("int"))
    taken = known.groupBy("slice").agg(F.max("position").alias("_taken"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy(member))
    return (
        new.withColumn("_place", place)
        .join(taken, "slice", "left")
        .select(member, "slice", (F.coalesce("_taken", F.lit(0)) + F.col("_place")).cast("long").alias("position"))
    )


def presence_bitmaps(rows: DataFrame, numbers: DataFrame, member: str, *periods: str) -> DataFrame:
    """Per value of ``periods`` and group of up to 32,768 members, the bitmap of those with a row.

    Rows without a member keep their period: it gets a row with null ``slice`` and ``bucket``.
    """
    present = rows.select(*periods, member).distinct().join(numbers, member, "left")
    bucket = F.bitmap_bucket_number("position").alias("bucket")
    return present.groupBy(*periods, "slice", bucket).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("members")
    )


def rolling_distinct(bitmaps: DataFrame, period: str, windows: Sequence[int]) -> DataFrame:
    """Distinct members of the last n days, for every day between the first
    and last period (a date) and every n in ``windows``: day, window_days, members.

    Several bitmaps of a day are combined, and each group of members is
    ordered by day once, for all windows.
    """
    bitmaps = bitmaps.groupBy(period, "slice", "bucket").agg(F.bitmap_or_agg("members").alias("members"))
    first, last = bitmaps.agg(F.min(period), F.max(period)).first()
    groups = bitmaps.select("slice", "bucket").distinct()  # one without members keeps the days that had none
    days = groups.withColumn("day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    found = days.join(bitmaps.withColumnRenamed(period, "day"), ["day", "slice", "bucket"], "left")
    order = Window.partitionBy("slice", "bucket").orderBy(F.unix_date("day"))
    counts = [
        F.bitmap_count(F.bitmap_or_agg("members").over(order.rangeBetween(1 - n, 0))).alias(f"last_{n}") for n in windows
    ]
    sums = found.select("day", *counts).groupBy("day").agg(*[F.sum(f"last_{n}").alias(f"last_{n}") for n in windows])
    each = F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"last_{n}").alias("members")) for n in windows])
    return sums.select("day", F.inline(each))
