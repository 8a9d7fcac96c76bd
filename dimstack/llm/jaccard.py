"""Exact Jaccard join of documents on word n-grams, as connected groups.

A document's set holds the hashes of its word n-grams.  Equal sets share one
entry.  Sorted rare values first, two sets can only be similar enough if they
meet in their first few values (their prefix), so an index of prefixes finds
all candidates.  Its lists are kept in blocks by set size and by position in
the prefix; blocks whose sizes or positions rule a link out are skipped.

Sets in one list are often copies of each other.  Each is first compared with
the leaders of some of its lists, and what is found there answers for the
others: pairs already known to be in one group are not compared again.  The rest are
compared one by one, so no link between groups is lost.

Links are counted afterwards, inside the groups: a group is cut into blocks of
sets, and each pair of blocks is compared as a whole by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstack.llm.common import staged
from dimstack.llm.components import connected
from dimstack.llm.hashing import Prefixes, mix

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams.

    Words are split at white space after lower-casing A-Z.  A text with fewer
    words is one n-gram of all of them; without words its set is empty.
    """
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        raw, size = [], 0
        while at < len(texts) and (not raw or size < 1_000_000):
            raw.append((texts[at] or "").encode("utf-8", "replace"))
            size += len(raw[-1]) + 1
            at += 1
        text = _LOWER[np.frombuffer(b" ".join([*raw, b""]) or b" ", np.uint8)]
        inside = np.concatenate([[False], ~_SPACE[text], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        words = mix(Prefixes(text).of(starts, ends))
        limits = np.cumsum([0] + [len(r) + 1 for r in raw])
        first = np.searchsorted(starts, limits)
        grams = words[: max(0, len(words) - width + 1)].copy()
        for i in range(1, width):
            grams = grams * np.uint64(0x9FB21C651E98DF25) + words[i : len(grams) + i]
        grams = mix(grams)
        for a, b in zip(first, first[1:], strict=False):
            if b - a >= width:
                out.append(np.unique(grams[a : b - width + 1]))
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = np.uint64((int(whole) * 0x9FB21C651E98DF25 + int(w)) % 2**64)
                out.append(mix(np.array([whole])))
            else:
                out.append(np.empty(0, np.uint64))
    return out


def _key(values: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums that tell sets apart."""
    return mix(values, 11).sum(dtype=np.uint64), mix(values, 23).sum(dtype=np.uint64)


def overlaps(sets: list[np.ndarray], split: int) -> np.ndarray:
    """How many values each set before ``split`` shares with each from there on; with 0, all with all."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, cols, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    held = shared[cols]
    rows, cols = rows[held], (np.cumsum(shared) - 1)[cols[held]]
    order = np.argsort(cols)
    rows, cols = rows[order], cols[order]
    out = np.zeros((split or len(sets), len(sets) - split), np.int64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(cols, [start, start + 4096])
        held = np.zeros((len(sets), cols[b - 1] - start + 1), np.float32)
        held[rows[a:b], cols[a:b] - start] = 1
        out += (held[: split or None] @ held[split:].T).astype(np.int64)
    return out


def _frequent(docs: DataFrame, width: int, sample: int) -> np.ndarray:
    """Values common in a bounded sample of documents, the most common last.

    Only hashes of ids are sorted to choose the sample; texts stay where they are.

    They only decide the order of values, which may be any: a poor sample
    costs time, never a link.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0).to_pylist(), width)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["gram"])

    docs = docs.where("id is not null")
    last = docs.select(F.xxhash64("id").alias("hash")).orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    some = docs.where(F.xxhash64("id") <= F.lit(last).cast("long")).select("text")
    often = some.mapInArrow(grams, "gram long").groupBy("gram").count().where(f"count > {max(3, sample // 500)}")
    rows = often.orderBy(F.desc("count"), "gram").limit(50_000).collect()
    return np.array([r["gram"] for r in reversed(rows)], np.int64).view(np.uint64)


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 4,
    percent: int = 85,
    sample: int = 5_000,
    count_links: bool = False,
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document, and with ``count_links`` also ``n_links``.

    Two documents link when ``100 * intersection >= percent * union`` of their
    sets; the component is the smallest id reachable by links.  Null, empty
    and blank texts link with nothing.  Ids must be integers; a repeated id
    stands for one node, and a null id is kept with a null component.
    ``n_links`` is the number of other rows that a row links with, equal ones
    included; it is null where the id is.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    common = _frequent(docs, width, sample)
    ranked = np.argsort(common)
    known = common[ranked]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes, counts = [], [], [], []
            for values in shingle_sets(batch.column(1).to_pylist(), width):
                n = len(values)
                sizes.append(n)
                counts.append(np.minimum(np.bincount(values >> np.uint64(56), minlength=256), 255).astype(np.uint8).tobytes())
                keys.append(_key(values))
                keep = n - -(-percent * n // 100) + 1 if n else 0
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    frequent = known[at] == values
                    late = values[frequent][np.argsort(ranked[at[frequent]])]
                    values = np.concatenate([values[~frequent], late])
                prefixes.append(values[:keep].view(np.int64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0] + [len(p) for p in prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))),
                 pa.array(counts, pa.binary())],
                names=["id", "n", "key1", "key2", "prefix", "counts"],
            )

    sets = staged(docs.mapInArrow(index, "id long, n long, key1 long, key2 long, prefix array<long>, counts binary"), "jaccard")
    filled = sets.where("n > 0 and id is not null")
    classes = staged(filled.groupBy("key1", "key2").agg(F.min("id").alias("leader"), F.count("id").alias("copies"), F.first("n").alias("n")), "jaccard")
    members = filled.select("id", "key1", "key2").join(classes.select("key1", "key2", "leader"), ["key1", "key2"])
    same = members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))

    entries = filled.join(classes.select(F.col("leader").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    entries = entries.select("id", "n", F.size("prefix").alias("reach"), F.posexplode("prefix").alias("place", "value"))
    shared = entries.groupBy("value").agg(F.count("id").alias("times")).where("times > 1").select("value")
    entries = staged(entries.join(shared, "value"), "jaccard")

    # Values that no other set has come from edits, so the set with the fewest of them is closest to all of its
    # copies and leads.  A second leader, drawn by chance, serves the lists where that one belongs elsewhere.
    order = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("value"), "value"))
    edits = 1 - F.count("value").over(Window.partitionBy("id")) / F.col("reach")
    pick = entries.select("id", "n", "value", edits.alias("edits"), order.alias("order")).where("order <= 12")
    closest, drawn = (F.min(F.struct(by.alias("by"), "id", "n")) for by in (F.col("edits"), F.xxhash64("value", "id").cast("double")))
    leaders = pick.groupBy("value").agg(F.array(closest, drawn).alias("leads")).select("value", F.explode("leads").alias("lead"))
    pairs = pick.join(leaders, "value").where("id <> lead.id")
    pairs = pairs.select(F.greatest("id", "lead.id").alias("a"), F.least("id", "lead.id").alias("b"), F.col("n"), F.col("lead.n").alias("m"))
    tried = staged(_in_reach(pairs, percent).select("a", "b").distinct(), "jaccard")
    links = staged(_linked(tried, sets, docs, width, percent), "jaccard")
    groups = connected(links)

    rooted = entries.join(groups, entries["id"] == groups["node"], "left").drop("node")
    rooted = rooted.withColumn("root", F.coalesce("root", "id"))
    open_values = rooted.groupBy("value").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("value")
    rooted = staged(rooted.join(open_values, "value"), "jaccard")
    # Lists are cut into blocks by size: a set only meets its own block and the next smaller one.
    block = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + 1e-9).cast("int")
    left = rooted.select("value", F.explode(F.array(block, block - 1)).alias("block"), F.col("id").alias("a"), F.col("n"), F.col("place").alias("i"), F.col("root").alias("r"))
    right = rooted.select("value", block.alias("block"), F.col("id").alias("b"), F.col("n").alias("m"), F.col("place").alias("j"), F.col("root").alias("q"))
    rest = left.join(right, ["value", "block"]).where("r <> q and (n > m or (n = m and a > b))")
    # Values before the meeting place are not shared, so the overlap is at most what follows it.
    rest = rest.where(f"least(n - i, m - j) * {100 + percent} >= {percent} * (n + m)")
    rest = _in_reach(rest, percent).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rest = staged(rest.join(tried, ["a", "b"], "left_anti"), "jaccard")
    links = links.unionByName(_linked(rest, sets, docs, width, percent)).unionByName(same)
    roots = connected(links)
    out = [F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")]
    sets = sets.select("id", "n", "key1", "key2")
    if count_links:
        sets = sets.join(_link_counts(classes, roots, docs, width, percent), ["key1", "key2"], "left")
        out.append(F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).cast("long").alias("n_links"))
    return sets.join(roots, sets["id"] == roots["node"], "left").select(*out)


def _link_counts(classes: DataFrame, roots: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``links`` of each set that has any: the rows with an equal or a similar set, without the row itself.

    Linked sets are always in one group, so only sets of one group are compared.
    """
    rooted = classes.join(roots, classes["leader"] == roots["node"], "left").withColumn("root", F.coalesce("root", "leader"))
    blocks = F.ceil(F.greatest(F.count("n") / 256, F.sum("n") / 400_000)).alias("blocks")
    several = rooted.groupBy("root").agg(F.count("n").alias("sets"), blocks).where("sets > 1").select("root", "blocks")
    placed = rooted.join(several, "root").withColumn("block", F.pmod(F.xxhash64("key1", "key2"), "blocks"))
    placed = staged(placed.select("leader", "key1", "key2", "n", "copies", "root", "block", "blocks"), "jaccard")
    asked = staged(placed.select(F.col("leader").alias("id")).distinct(), "jaccard")
    texts = docs.join(asked, "id", "left_semi").withColumnRenamed("id", "leader")
    # Each block meets every block of its group, itself included.
    tiles = placed.join(texts, "leader").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "key1", "key2", "copies", "text")

    def count(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        keys = np.stack([tile[k].to_numpy() for k in ("key1", "key2")], axis=1)
        found = shingle_sets(tile["text"].to_pylist(), width)
        # A repeated id brings all its texts: each set is taken once, from a text that has it.
        own = {tuple(k): i for i, (k, s) in enumerate(zip(keys.tolist(), found, strict=True)) if np.array_equal(np.array(_key(s)).view(np.int64), k)}
        at = np.array(sorted(own.values()))
        found = [found[i] for i in at]
        sizes, copies, block = np.array([len(s) for s in found]), tile["copies"].to_numpy()[at], tile["block"].to_numpy()[at]
        one_block = tile["x"][0] == tile["y"][0]
        split = 0 if one_block else int(np.searchsorted(block, tile["y"][0].as_py()))
        if one_block or 0 < split < len(found):
            common = overlaps(found, split)
            near = 100 * common >= percent * (sizes[: split or None, None] + sizes[None, split:] - common)
            if one_block:
                np.fill_diagonal(near, False)
            links = near @ copies[split:]
            if not one_block:
                links = np.concatenate([links, copies[:split] @ near])
        else:
            links = np.zeros(len(found), np.int64)
        return pa.table({"key1": keys[at, 0], "key2": keys[at, 1], "more": links})

    more = tiles.groupBy("root", "x", "y").applyInArrow(count, "key1 long, key2 long, more long").groupBy("key1", "key2").agg(F.sum("more").alias("more"))
    links = classes.join(more, ["key1", "key2"], "left").select("key1", "key2", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"))
    return staged(links.where("links > 0"), "jaccard")


def _in_reach(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow a link."""
    return pairs.where(f"100 * least(n, m) >= {percent} * greatest(n, m)")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.

    Where the sorted sets stand at 256 fixed values already tells how much they
    differ at least; only pairs that pass this are compared in full.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for c in batch.columns[3:])
            least = np.abs(one - other).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * least <= (100 - percent) * batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 128) for batch in batches for at in range(0, batch.num_rows, 128)):
            one = shingle_sets(part.column(2).to_pylist(), width)
            other = shingle_sets(part.column(3).to_pylist(), width)
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)]
            hits = [100 * c >= percent * (len(x) + len(y) - c) for c, x, y in zip(common, one, other, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(hits, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("n"), F.col("counts").alias("one"))
    second = sets.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("counts").alias("other"))
    pairs = pairs.join(first, "a").join(second, "b").select("a", "b", F.col("n") + F.col("m"), "one", "other")
    pairs = staged(pairs.mapInArrow(bound, "a long, b long").distinct(), "jaccard")
    # Only texts that are still in question are shuffled: their ids are stored, so Spark knows whether they fit a broadcast.
    asked = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "jaccard")
    texts = docs.join(asked, "id", "left_semi")
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")
