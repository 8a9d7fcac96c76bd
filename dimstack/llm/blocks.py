"""Corpus-wide totals of what documents hold, brought back to the documents.

One row for every word or token of every document would shuffle many times
the corpus.  So documents are handled in blocks: each block lists its distinct
items once, with their number in the block.  The lists are summed over the
corpus, and the totals return to the blocks that asked for them.  However
common an item is, it costs one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.common import staged


def sliced(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most_bytes`` of text in ``column``; no row is split."""
    start, size = 0, 0
    for i, text in enumerate(batch.column(column)):
        size += text.as_buffer().size if text.is_valid else 0
        if size >= most_bytes:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def encoded_blocks(
    docs: DataFrame,
    encode: Callable[[pa.RecordBatch], tuple[list[pa.Array], pa.Array, pa.Array]],
    schema: str,
    item: str,
    job: str,
    most_bytes: int = 16 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Encode documents block by block, and list each block's distinct items.

    ``encode`` takes rows of ``docs`` (the second column is the text) and
    returns their columns of type ``schema``, the distinct items in them (of
    type ``item``) and how often each counts.  The results are the encoded
    rows with their ``block``, and block, place, item, number for every item.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in sliced(batch, 1, most_bytes):
                rows, items, numbers = encode(part)
                first = pa.array([0] + [len(items)] * part.num_rows, pa.int32())  # the first row carries the lists
                lists = [pa.ListArray.from_arrays(first, x) for x in (items, numbers)]
                blocks = pa.array([block] * part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([blocks, *rows, *lists], names=names)
                block += 1

    full = f"block long, {schema}, items array<{item}>, numbers array<long>"
    names = docs.sparkSession.createDataFrame([], full).columns
    both = staged(docs.mapInArrow(run, full), job, "zstd")
    listed = both.select("block", F.posexplode(F.arrays_zip("items", "numbers")).alias("place", "_item"))
    return both.drop("items", "numbers"), listed.select(
        "block", "place", F.col("_item.items").alias("item"), F.col("_item.numbers").alias("number")
    )
