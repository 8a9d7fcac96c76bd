"""Table-level operators: snapshots, spines, schema conformance, keys, upsert.

These are the relational building blocks that the modelling operators and
jobs share.  None of them collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.ordering import key_value, nulls_last_key
from dimstack.sources import storage


def scan_snapshot(df: DataFrame, period_col: str, period=None) -> DataFrame:
    """The whole table, or only its rows for one period.

    The filter is on a plain column, so it reaches the Parquet scan as a
    pushed filter, or prunes directories when the table is partitioned by it.
    """
    return df if period is None else df.where(F.col(period_col) == F.lit(period))


def first_period(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row with the smallest value of ``col``: where a cumulation starts."""
    return df.agg(F.min(col).alias(alias or col))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to a declared schema, binding columns by name.

    Columns not in the schema are dropped.  A fractional value bound to an
    integer column is rounded half to even first, as a database insert does;
    other casts are plain.
    """
    out = []
    source = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        c = F.col(field.name)
        fractional = isinstance(source.get(field.name), (T.FloatType, T.DoubleType, T.DecimalType))
        if isinstance(field.dataType, T.IntegralType) and fractional:
            c = F.rint(c)
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending, nulls last.

    ``order_by`` defaults to every non-key column in table order, which makes
    the choice deterministic and leaves exact copies as one row.  Columns keep
    their order and types.  Planned as ``min`` over an ordering struct, so the
    reduction is combined on the map side before the shuffle by key.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    payload = [c for c in others if c not in order]
    key = nulls_last_key(order + payload)
    picked = df.groupBy(*keys).agg(F.min(key).alias("_first"))
    index = {name: i for i, name in enumerate(order + payload)}
    return picked.select(
        *[F.col(c) if c in keys else key_value("_first", index[c]).alias(c) for c in df.columns]
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Keys held by more than one row, with the number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    name: str = "row_num",
    folder: str | None = None,
    chunk: int = 100_000,
) -> DataFrame:
    """Every row with its 1-based position inside its key, ordered by
    ``order_by`` (default: all other columns) ascending, nulls last; exact
    copies take consecutive numbers.

    Exact copies are first collapsed into one row with a count (combined on
    the map side), the distinct rows are range-partitioned by (key, order),
    which splits a hot key across tasks, and stored so each row keeps its
    partition number.  A row's position is the rows before it in its
    partition plus the rows of its key in earlier partitions; copies are then
    expanded in chunks of at most ``chunk`` rows.  ``folder`` holds the
    stored rows (a new folder under the checkpoint directory by default).
    """
    keys = list(keys)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    spark = df.sparkSession
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort = [F.col(c).asc_nulls_last() for c in order + rest]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = distinct.repartitionByRange(*[F.col(k).asc_nulls_last() for k in keys], *sort)
    path = storage.join(folder or storage.run_folder(spark, "number_duplicates"), "ranged")
    storage.write_table(ranged.withColumn("_part", F.spark_partition_id()), path)
    stored = spark.read.parquet(path)
    within = Window.partitionBy(*keys, "_part").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    local = stored.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    totals = stored.groupBy(*keys, "_part").agg(F.sum("_copies").alias("_in_part"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_offset"),
    )
    match = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    starts = local.join(offsets, match).select(*df.columns, "_copies", (F.col("_offset") + F.col("_before")).alias("_start"))
    chunks = starts.select(
        *df.columns,
        "_copies",
        "_start",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    first = F.col("_start") + F.col("_chunk") * chunk + 1
    last = F.least(F.col("_start") + F.col("_copies"), F.col("_start") + (F.col("_chunk") + 1) * chunk)
    numbered = chunks.select(*df.columns, F.explode(F.sequence(first, last)).alias(name))
    return numbered.withColumn(name, F.col(name).cast("int"))


def primary_key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values that a primary key would reject: repeated, or with a null part.

    Rows with a null key part are grouped together (nulls compare equal) and
    counted in full.
    """
    any_null = _any_null(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) > 1) | any_null)
    )


def enum_violations(df: DataFrame, col: str, labels: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Non-null values of ``col`` outside the closed label set, with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(labels)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "table") -> DataFrame:
    """``df`` unchanged, but any job that consumes it fails on a repeated or null key.

    The check runs inside the consuming job (a count per key followed by
    ``raise_error``), so a write of ``df`` fails before it commits anything.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    bad = (F.col("_key_rows") > 1) | _any_null(keys)
    message = f"{what}: key ({', '.join(keys)}) is repeated or null"
    return (
        df.withColumn("_key_rows", n)
        .where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
        .drop("_key_rows")
    )


def require_labels(df: DataFrame, col: str, labels: Sequence[str], what: str = "table") -> DataFrame:
    """``df`` unchanged, but consuming jobs fail if ``col`` leaves the label set."""
    message = f"{what}: {col} outside ({', '.join(labels)})"
    ok = F.col(col).isNotNull() & F.col(col).isin(list(labels))
    return df.where(F.when(~ok, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``.

    New keys are inserted as the update rows; for keys in both, the listed
    ``update_cols`` come from the update and every other column from the
    target; keys only in the target are kept unchanged.  An update batch that
    holds one key twice fails the job.  Output columns follow ``target``.
    """
    keys = list(keys)
    updates = require_unique_keys(updates, keys, "update batch")
    t = target.withColumn("_in_target", F.lit(True))
    u = updates.select(*target.columns).withColumn("_in_update", F.lit(True))
    joined = t.alias("t").join(u.alias("u"), keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("u._in_update"), F.col(f"u.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.`{c}`")).otherwise(F.col(f"u.`{c}`")).alias(c))
    return joined.select(*out)


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond
