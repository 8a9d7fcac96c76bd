"""Where jobs keep their tables, and how they write and read them.

Tables are Parquet, and each write says what it replaces: the whole table
(``replace_table``), one named partition even if nothing is left in it
(``replace_partition``), or the partitions that the new rows fall into
(``write_table``).
Jobs called without an explicit warehouse get a fresh folder of their own under
the session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage.  Only in local mode, when that setting is unset, do we
create a private local folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up locally if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can keep their tables and survive the loss of executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimstack-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return join(checkpoint_root(spark), "dimstack", f"{job}-{uuid.uuid4().hex[:12]}")


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
) -> None:
    """Store ``df`` as Parquet.

    ``mode="overwrite"`` replaces only the partitions present in ``df``
    (dynamic partition overwrite); ``mode="append"`` adds files.
    """
    _writer(df, partition_by).mode(mode).option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (), rebalance: bool = True
) -> None:
    """Store ``df`` as the whole table: partitions it doesn't hold are gone afterwards.

    ``rebalance=False`` writes rows where they are, without a shuffle: right for
    a large ``df`` whose tasks each hold much of only a few partitions.
    """
    writer = _writer(df, partition_by) if rebalance else df.write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Store ``df`` as the partition ``column = value``, also when it is empty."""
    df.drop(column).write.mode("overwrite").parquet(partition_path(path, column, value))


def _writer(df: DataFrame, partition_by: list[str] | tuple[str, ...]) -> DataFrameWriter:
    """A writer whose tasks each hold few partitions, so that files stay large;
    the rebalance can still split a partition over several tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or no rows if nothing was stored at ``path`` yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into a folder of this run and read it back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = run_folder(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` for which the table at ``path`` holds data files.

    Uses the file listing of the table (no job is run).  A missing or empty
    table has no partitions; a table that can't be read raises.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise
    prefix = f"{column}="
    values = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith(prefix):
                values.add(unquote(part[len(prefix):]))
    return sorted(values)


def partition_path(table: str, column: str, value) -> str:
    return join(table, f"{column}={value}")


def read_partition(spark: SparkSession, table: str, schema: StructType, column: str, value) -> DataFrame | None:
    """One partition of a stored table, listing only that partition's folder,
    or ``None`` when the table has no such partition."""
    try:
        df = (
            spark.read.schema(schema)
            .option("basePath", table)
            .parquet(partition_path(table, column, value))
        )
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.select(*schema.fieldNames())
