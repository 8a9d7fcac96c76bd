"""Remove text that repeats earlier text, for every repeated string of a given length.

Every window of ``length`` bytes holds one smallest fingerprint of its short
substrings, its anchor.  Neighbouring windows with one anchor form a segment.
Equal windows have equal anchors, so only segments whose anchor occurs again
can hold repeats:

1. Segments that are equal as a whole need no closer look: all but the first
   are repeats.
2. Where segments with one anchor differ, each shard of documents builds a
   suffix array of their text by Larsson-Sadakane refinement.  Kasai's common
   prefixes show which windows are equal within the shard.
3. The shards' remaining windows are merged: each shard finds its windows by
   binary search in the sorted list of all, which tells where each one starts
   first.

A shard sends an equal window only once, so text that is everywhere costs one
entry for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.common import staged
from dimstack.llm.hashing import Prefixes, mix

REACH = 64  # substrings that a window chooses its anchor from; a power of two
PIECE = 4_000_000  # bytes handled at once


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to ``PIECE`` bytes: the bytes, and the row, offset in
    its text and place of each part.  Parts of a long text overlap so that each
    window lies in exactly one."""
    raw, rows, offsets, places, size = [], [], [], [], 0
    for row, text in enumerate(texts):
        whole = text.as_py() or b""
        for at in range(0, max(1, len(whole) - length + 1), PIECE):
            part = whole[at : at + PIECE + length - 1]
            if len(part) < length:
                continue
            if raw and size + len(part) > PIECE:
                yield np.frombuffer(b"".join(raw), np.uint8), *(np.array(x) for x in (rows, offsets, [*places, size]))
                raw, rows, offsets, places, size = [], [], [], [], 0
            raw.append(part)
            rows.append(row)
            offsets.append(at)
            places.append(size)
            size += len(part)
    if raw:
        yield np.frombuffer(b"".join(raw), np.uint8), *(np.array(x) for x in (rows, offsets, [*places, size]))


def segments(text: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start, windows and inner-repeat flag of each segment."""
    sums = Prefixes(text)
    low = mix(sums.windows(length - REACH + 1))
    twice = np.zeros(len(low), bool)
    step = 1
    while step < REACH:  # smallest value of each run of REACH, and whether it occurs in it twice
        a, b = low[:-step], low[step:]
        twice = np.where(a < b, twice[:-step], twice[step:]) | (a == b)
        low = np.minimum(a, b)
        step *= 2
    inside = np.zeros(len(low) + 1, np.int8)
    inside[places[:-1]] += 1
    np.add.at(inside, places[1:] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
    new[places[:-1]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(low))
    again = np.add.reduceat(twice, starts, dtype=np.int64) > 0
    keep = inside[starts]
    starts, ends, again = starts[keep], ends[keep], again[keep]
    return low[starts], mix(sums.of(starts, ends + length - 1)), starts, ends - starts, again | (ends - starts > REACH)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes or more.

    Starts from eight bytes at once; each round doubles the sorted length and
    sorts again only what is still tied.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray(size, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1  # the end of the text comes first

    def heads(new: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place where each suffix's group starts."""
        return at[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]

    sorted_keys = keys[order]
    new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    rank[order] = heads(new, np.arange(size))
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    done = 8
    while done < depth and len(tied):
        suffixes = order[tied]
        group, following = rank[suffixes], rank[np.minimum(suffixes + done, size)] + 1
        key = group * (size + 2) + following
        inner = np.argsort(key, kind="stable")
        order[tied] = suffixes[inner]
        key = key[inner]
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = heads(new, tied)
        tied = tied[~(new & np.append(new[1:], True))]
        done *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int, lanes: int = 16_384) -> np.ndarray:
    """Length shared by each suffix and the one before it in ``order``, up to ``limit`` or a little more.

    Kasai's rule: going one byte on in the text, a suffix shares at most one
    byte less with its predecessor.  Many stretches of text advance together,
    comparing eight bytes at a time.
    """
    size = len(text)
    before = np.empty(size, np.int64)
    before[order[0]] = size
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(limit + 24, np.uint8)]).tobytes()
    eight = np.ndarray(len(padded) - 8, "<u8", padded, strides=(1,))
    shared = np.zeros(size, np.int64)
    stretch = -(-size // lanes)
    at = np.arange(0, size, stretch)
    length = np.zeros(len(at), np.int64)
    for step in range(stretch):
        live = at + step < size
        # Suffixes equal up to the limit may be in any order, so the rule says nothing after them.
        at, length = at[live], np.where(length[live] < limit, np.maximum(length[live] - 1, 0), 0)
        here, there = at + step, before[at + step]
        active = np.flatnonzero(length < limit)
        while len(active):
            n = length[active]
            differ = eight[here[active] + n] ^ eight[there[active] + n]
            lowest = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
            length[active] = n + same
            active = active[(same == 8) & (n + 8 < limit)]
        length = np.minimum(length, size - np.maximum(here, there))
        shared[here] = length
    return shared[order]


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window start, the earliest given start (by place in ``starts``) of an equal window."""
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length)
    group = np.cumsum(shared < length)
    of = np.empty(len(text), np.int64)
    of[order] = group
    own = of[starts]
    first = np.full(int(group[-1]) + 1, len(starts), np.int64)
    np.minimum.at(first, own, np.arange(len(starts)))
    return first[own]


_SEGMENT = np.dtype([("content", "<u8"), ("windows", "<i4"), ("again", "?")])
_SHARES = "bucket int, key binary, id binary, start binary, more binary"
_RUNS = "id long, start long, windows long, look boolean"


def _shares(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Entries packed by the bucket of their key, in their given order."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    held = np.flatnonzero(np.diff(cuts))
    packed = [[c[order[cuts[i] : cuts[i + 1]]].tobytes() for i in held] for c in (keys, *columns)]
    yield _packed(held, *packed)


def _packed(buckets, *columns) -> pa.RecordBatch:
    arrays = [pa.array(buckets, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", "key", "id", "start", "more"])


def _settled(ids: np.ndarray, starts: np.ndarray, windows: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Repeats found within a shard, which need no merging: their buckets are negative."""
    if len(ids):
        columns = (x.astype(np.int64).tobytes() for x in (ids, starts, windows))
        yield _packed([-1 - int(ids[0]) % buckets], [b""], *([c] for c in columns))


def _gathered(batches: Iterator[pa.RecordBatch], more: np.dtype) -> tuple[list, list]:
    """Entries to merge, and runs already settled, each as columns."""
    kinds = ((np.uint64, np.int64, np.int64, more), (np.uint64, np.int64, np.int64, np.int64))
    found: tuple = ([[], [], [], []], [[], [], [], []])
    for batch in batches:
        for row, bucket in enumerate(batch.column(0).to_pylist()):
            for into, column in zip(found[bucket < 0], batch.columns[1:], strict=True):
                into.append(column[row].as_py())
    return tuple([np.frombuffer(b"".join(c), k) for c, k in zip(f, kind, strict=True)] for f, kind in zip(found, kinds, strict=True))


def _runs(ids: np.ndarray, starts: np.ndarray, windows: np.ndarray, look: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(x.astype(np.int64)) for x in (ids, starts, windows)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(look.astype(bool))], names=["id", "start", "windows", "look"])


def _by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows in the order in which text counts as earlier."""
    return batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))


def _looked(batch: pa.RecordBatch, length: int, most: int = 1_500_000) -> Iterator[tuple]:
    """The text of the segments to look into, joined: bytes, and the place, id and start of each window."""
    raw, places, ids, starts, size = [], [], [], [], 0
    for id_, text, firsts, counts in zip(*(c for c in batch.columns), strict=True):
        text, begin, end = text.as_py(), None, None
        for a, n in [*zip(firsts.as_py(), counts.as_py(), strict=True), (None, 0)]:
            if a == end and a is not None and end - begin < most:
                end += n
                continue
            if begin is not None:
                if size and size + end - begin > most:
                    yield np.frombuffer(b"".join(raw), np.uint8), *(np.concatenate(x) for x in (places, ids, starts))
                    raw, places, ids, starts, size = [], [], [], [], 0
                raw.append(text[begin : end + length - 1])
                places.append(np.arange(size, size + end - begin))
                starts.append(np.arange(begin, end))
                ids.append(np.full(end - begin, id_.as_py()))
                size += len(raw[-1])
            begin, end = a, (a or 0) + n
    if raw:
        yield np.frombuffer(b"".join(raw), np.uint8), *(np.concatenate(x) for x in (places, ids, starts))


def repeated_runs(docs: DataFrame, length: int = 100, buckets: int = 256) -> DataFrame:
    """Runs of windows that also start earlier: id, start and number of windows.

    ``docs`` has the columns ``id`` (long, not null) and ``raw`` (binary).
    """

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_id, batches):
            ids = batch.column(0).to_numpy()
            for text, rows, offsets, places in _pieces(batch.column(1), length):
                anchor, content, start, windows, again = segments(text, places, length)
                part = np.searchsorted(places, start, side="right") - 1
                own, start = ids[rows[part]], offsets[part] + start - places[part]
                order = np.lexsort((np.arange(len(anchor)), content, anchor))
                copy = np.zeros(len(anchor), bool)
                copy[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
                yield from _settled(own[copy], start[copy], windows[copy], buckets)
                more = np.empty(len(anchor), _SEGMENT)
                more["content"], more["windows"], more["again"] = content, windows, again
                yield from _shares(anchor[~copy], buckets, own[~copy], start[~copy], more[~copy])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (anchor, ids, start, more), (_, *settled) = _gathered(batches, _SEGMENT)
        yield _runs(*settled, np.zeros(len(settled[0])))
        if len(anchor):
            order = np.lexsort((start, ids, more["content"], anchor))
            anchor, ids, start, more = anchor[order], ids[order], start[order], more[order]
            new = np.append(True, anchor[1:] != anchor[:-1])
            first = new | np.append(True, more["content"][1:] != more["content"][:-1])
            kinds = np.add.reduceat(first, np.flatnonzero(new), dtype=np.int64)[np.cumsum(new) - 1]
            look = first & ((kinds > 1) | more["again"])
            hit = look | ~first
            yield _runs(ids[hit], start[hit], more["windows"][hit], look[hit])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_id, batches):
            for text, places, ids, starts in _looked(batch, length):
                first = repeats(text, places, length) == np.arange(len(places))
                again = np.flatnonzero(~first)
                joined = np.append(True, (np.diff(again) > 1) | (np.diff(places[again]) > 1))[: len(again)]
                heads = again[joined]
                yield from _settled(ids[heads], starts[heads], np.diff(np.append(np.flatnonzero(joined), len(again))), buckets)
                keys = mix(Prefixes(text).of(places[first], places[first] + length))
                yield from _shares(keys, buckets, ids[first], starts[first], np.zeros(int(first.sum()), bool))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, ids, starts, _), (_, *settled) = _gathered(batches, np.dtype("?"))
        yield _runs(*settled, np.zeros(len(settled[0])))
        if len(keys):
            order = np.lexsort((starts, ids, keys))
            earliest = order[np.searchsorted(keys[order], keys)]
            late = earliest != np.arange(len(keys))
            yield _runs(ids[late], starts[late], np.ones(late.sum()), np.zeros(late.sum()))

    shares = docs.mapInArrow(publish, _SHARES)
    found = staged(shares.repartition("bucket").mapInArrow(compare, _RUNS), "suffixes")
    spots = found.where("look").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("spots"))
    looked = docs.join(spots, "id").select("id", "raw", "spots.start", "spots.windows")
    late = looked.mapInArrow(search, _SHARES).repartition("bucket").mapInArrow(merge, _RUNS)
    return found.where("not look").unionByName(late).select("id", "start", "windows")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    keep_text: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts
    earlier: in a document with a smaller id, or before in the same document.

    Returns ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every
    document, with ``kept`` (the remaining text; a cut character is dropped)
    if asked for.  The columns named in ``carry`` come back as they are, in a
    struct ``carried``.  A null text is empty, and stays null in ``kept``.  Ids
    must be integers that don't repeat; documents with a null id are left as
    they are.
    """
    raw = F.col(text_col).cast("string").cast("binary").alias("raw")
    carried = [F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried")] if carry else []
    docs = docs.select(F.col(id_col).cast("long").alias("id"), raw, *carried)
    runs = repeated_runs(docs.where("id is not null").select("id", F.coalesce("raw", F.lit(b"")).alias("raw")), length)
    runs = runs.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_text, *["carried"] * bool(carry)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, starts, windows in zip(*batch.columns[1:4], strict=True):
                text, spans, removed = raw.as_py() or b"", 0, 0
                if starts.is_valid:
                    level = np.zeros(len(text) + 1, np.int32)
                    begin = np.array(starts.as_py())
                    np.add.at(level, np.minimum(begin, len(text)), 1)
                    np.add.at(level, np.minimum(begin + windows.as_py() + length - 1, len(text)), -1)
                    gone = np.cumsum(level[:-1]) > 0
                    removed, spans = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                else:
                    kept = text
                rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if raw.is_valid else None))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)] + [pa.array([r[3] for r in rows], pa.string())]
            kept = [pa.array([r[4] for r in rows], pa.string())] * keep_text
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *kept, *batch.columns[4:]], names=names)

    schema = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * keep_text
    if carry:
        schema += f", carried {docs.schema['carried'].dataType.simpleString()}"
    columns = ["id", "raw", "starts", "windows", *["carried"] * bool(carry)]
    return docs.join(runs, "id", "left").select(*columns).mapInArrow(cut, schema)
