"""Find benchmark passages in documents, also where they were reworded.

Benchmark items become TF-IDF vectors, and a randomised singular value
decomposition gives the latent space they span.  Overlapping windows of each
document are folded into that space; windows close to an item are candidates.
A candidate counts as a leak when the longest common subsequence of words
covers most of the item, and, if the item has an answer, the answer is there
too.  Items of a few words count only where all their words stand together.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WINDOW = 64  # words
SHORT = 8  # items with fewer words are searched as phrases


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def common_subsequence(item: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Length of the longest common subsequence of words, one bit for each word of the item."""
    places: dict[Hashable, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for word in text:
        match = places.get(word)
        if match:
            both = row & match
            row = (row + both | row - both) & everything
    return len(item) - row.bit_count()


class LatentIndex:
    """Benchmark items in latent space."""

    def __init__(self, ids: list[int], items: list[list[bytes]], answers: list[list[bytes]], idf: dict[bytes, float], basis: np.ndarray):
        self.ids, self.answers = ids, answers
        self.terms = {w: i for i, w in enumerate(idf)}
        self.items = [np.array([self.terms[w] for w in item]) for item in items]
        self.idf = np.array([*idf.values()])
        self.basis = (basis * self.idf[:, None]).astype(np.float32)
        raw = np.stack([self.basis[item].sum(axis=0) for item in self.items])
        self.vectors = raw / np.maximum(np.linalg.norm(raw, axis=1, keepdims=True), 1e-9)
        self.sizes = np.array([len(item) for item in self.items])
        self.flat = np.concatenate(self.items)
        self.first = np.cumsum(self.sizes) - self.sizes

    def search(self, text: str | None, near: float, cover: float) -> Iterator[tuple[int, float, int]]:
        """Leaked items of a document: id, covered share, first word of the window."""
        words = words_of(text)
        codes = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        starts = np.arange(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)
        margin = self.sizes.max()
        best: dict[int, tuple[float, int]] = {}
        there = np.zeros(len(self.terms) + 1, bool)  # the last place takes all unknown words
        for at in range(0, len(starts), 16):
            some = starts[at : at + 16]
            # Words that are missing can't be in a subsequence: most items are out of reach here.
            part = codes[max(0, some[0] - margin) : some[-1] + WINDOW + margin]
            there[part] = True
            there[-1] = False
            able = np.flatnonzero(np.add.reduceat(there[self.flat], self.first, dtype=np.int64) >= cover * self.sizes)
            there[part] = False
            if not len(able):
                continue
            windows = [codes[a : a + WINDOW] for a in some]
            latent = np.stack([self.basis[w[w >= 0]].sum(axis=0) for w in windows])
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            for row, place in zip(*np.nonzero(latent @ self.vectors[able].T >= near), strict=True):
                item, first = int(able[place]), int(some[row])
                target = self.items[item]
                around = slice(max(0, first - len(target)), first + WINDOW + len(target))
                share = common_subsequence(target.tolist(), codes[around].tolist()) / len(target)
                answer = self.answers[item]
                if share >= cover and share > best.get(item, (0, 0))[0] and common_subsequence(answer, words[around]) == len(answer):
                    best[item] = (share, first)
        for item, (share, first) in best.items():
            yield self.ids[item], share, first


class PhraseIndex:
    """Short benchmark items, by their first word."""

    def __init__(self, ids: list[int], items: list[list[bytes]], answers: list[list[bytes]]):
        self.starting: dict[bytes, list[tuple[int, list[bytes], list[bytes]]]] = {}
        for id_, item, answer in zip(ids, items, answers, strict=True):
            self.starting.setdefault(item[0], []).append((id_, item, answer))

    def search(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """Items whose words all follow each other in a document: id, covered share, first word."""
        words = words_of(text)
        done = set()
        for at, word in enumerate(words):
            for place, (id_, item, answer) in enumerate(self.starting.get(word, ())):
                if (word, place) in done or words[at : at + len(item)] != item:
                    continue
                around = words[max(0, at - WINDOW) : at + len(item) + WINDOW]
                if common_subsequence(answer, around) == len(answer):
                    done.add((word, place))
                    yield id_, 1.0, at


def _document_frequency(docs: DataFrame, text_col: str, terms: list[bytes]) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many each benchmark word occurs."""
    places = {w: i for i, w in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(len(places), np.int64)
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                seen[[places[w] for w in places.keys() & set(words_of(text.as_py()))]] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *held], pa.int64()), pa.array([total, *seen[held]], pa.int64())], names=["term", "docs"])

    found = dict(map(tuple, docs.select(text_col).mapInArrow(count, "term long, docs long").groupBy("term").sum("docs").collect()))
    return found.pop(-1, 0), np.array([found.get(i, 0) for i in range(len(terms))])


def latent_basis(items: DataFrame, terms: dict[bytes, float], rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, terms by rank.

    Randomised range finding: each partition multiplies its items with the
    current basis and sends back one sum; the rows never meet.
    """
    places = {w: i for i, w in enumerate(terms)}
    idf = np.array([*terms.values()])
    basis = np.random.default_rng(1).standard_normal((len(terms), rank))
    for _ in range(rounds):
        start = basis

        def multiply(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(start)
            for batch in batches:
                for text in batch.column(0):
                    at, times = np.unique([places[w] for w in words_of(text.as_py()) if w in places], return_counts=True)
                    if len(at):
                        row = times * idf[at.astype(int)]
                        row = row / np.linalg.norm(row)
                        out[at.astype(int)] += np.outer(row, row @ start[at.astype(int)])
            held = np.flatnonzero(np.abs(out).sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array([r.tobytes() for r in out[held]], pa.binary())], names=["term", "row"])

        product = np.zeros_like(basis)
        for r in items.mapInArrow(multiply, "term long, row binary").toLocalIterator():
            product[r["term"]] += np.frombuffer(r["row"])
        basis = np.linalg.qr(product)[0]
    return basis


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    near: float = 0.35,
    cover: float = 0.65,
    rank: int = 256,
    block: int = 2_000,
) -> DataFrame:
    """One row for each document and benchmark item found in it: id, ``item_id``,
    ``overlap`` (share of the item's words found in order) and ``first_word``.
    Items with fewer than eight words must be there word for word.

    Items are searched in blocks of at most ``block``, so what each task holds
    is bounded.  Null and empty texts have no leaks.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_text_col).alias("text"), F.col(item_col).cast("long").alias("id"), answer.alias("answer"))
    items = items.where(F.col("text").isNotNull() & F.col("id").isNotNull())
    blocks = max(1, -(-items.count() // block))
    out = None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number)
        rows = [(r["id"], words_of(r["text"]), words_of(r["answer"])) for r in part.collect()]
        searches = []
        if short := [r for r in rows if 0 < len(r[1]) < SHORT]:
            searches.append(PhraseIndex(*(list(c) for c in zip(*short, strict=True))).search)
        if rows := [r for r in rows if len(r[1]) >= SHORT]:
            terms = sorted({w for _, words, _ in rows for w in words})
            total, seen = _document_frequency(docs, text_col, terms)
            idf = dict(zip(terms, np.log((total + 1) / (seen + 1)) + 0.01, strict=True))
            basis = latent_basis(part, idf, min(rank, len(terms)))
            index = LatentIndex(*(list(c) for c in zip(*rows, strict=True)), idf, basis)
            searches.append(partial(index.search, near=near, cover=cover))
        if not searches:
            continue

        def search(batches: Iterator[pa.RecordBatch], searches: list[Callable] = searches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(i, *hit) for i, text in enumerate(batch.column(1)) for find in searches for hit in find(text.as_py())]
                rows, items, shares, firsts = zip(*hits, strict=True) if hits else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64()),
                     pa.array(firsts, pa.int64())],
                    names=[id_col, "item_id", "overlap", "first_word"],
                )

        found = docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(search, f"`{id_col}` {kind}, item_id long, overlap double, first_word long")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return docs.select(id_col, F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap"), F.lit(0).cast("long").alias("first_word")).limit(0)
    return out
