"""Judge document quality from overlapping heuristics, without hand labels.

Simple labellers each vote good, bad or nothing on a document.
Expectation-maximisation estimates how accurate each one is from how they
agree over the whole corpus, and gives every pattern of votes a posterior.
These posteriors train a hashed linear scorer on the shapes of words, which
also judges documents on which no labeller votes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, BAD, NONE = "1", "0", "-"
SIZE = 1 << 16
LONGEST = 40  # characters of a word that share one outline

_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_UPPER = bytes(range(65, 91))
_SPACE = b" \t\n\r\v\f"
_DIGITS = b"0123456789"
_RUN = re.compile(r"(.)\1{2,}")


def _vote(value: float, good: float, bad: float) -> str:
    """Good up to one limit, bad from another, nothing between them."""
    return GOOD if value <= good else BAD if value >= bad else NONE


def votes(text: str) -> str:
    """One character for each labeller; an empty text is bad to all that look at it."""
    raw = text.encode("utf-8", "replace")
    if not raw.strip():
        return BAD * 7
    size = len(raw)
    letters = size - len(raw.translate(None, _LETTERS))
    spaces = size - len(raw.translate(None, _SPACE))
    digits = size - len(raw.translate(None, _DIGITS))
    upper = size - len(raw.translate(None, _UPPER))
    marks = size - letters - spaces - digits
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    kept = len(words)
    again = sum(map(bytes.__eq__, words, words[1:]))
    return "".join(
        (
            _vote(marks / size, 0.05, 0.10),  # punctuation and symbols
            _vote(upper / max(1, letters), -1, 0.30),  # shouting
            _vote(digits / size, -1, 0.15),  # numbers instead of prose
            _vote(1 - len(set(lines)) / len(lines), -1, 0.20),  # repeated lines
            _vote(again / kept, -1, 0.05),  # a word said over and over
            _vote(abs(letters / kept - 5.5), -1, 4.5),  # odd word lengths
            _vote((raw.count(b"|") + raw.count(b"!!") + raw.count(b"...")) / kept, -1, 0.10),  # menus and litter
        )
    )


@dataclass
class LabelModel:
    """Share of good documents, and how often each labeller votes which way on either kind."""

    good: float
    rates: np.ndarray  # labeller, kind (bad, good), vote (bad, good, nothing)

    def posterior(self, pattern: str) -> float:
        odds = math.log(self.good / (1 - self.good))
        for rate, vote in zip(self.rates, pattern, strict=True):
            at = "01-".index(vote)
            odds += math.log(rate[1, at] / rate[0, at])
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def estimate(patterns: dict[str, int], rounds: int = 60) -> LabelModel:
    """Expectation-maximisation over the counts of vote patterns."""
    names, counts = list(patterns), np.array([*patterns.values()], float)
    seen = np.array([["01-".index(v) for v in p] for p in names])
    # Start from the majority of the votes, so that "good" keeps its meaning.
    good = np.array([(1 + p.count(GOOD)) / (2 + p.count(GOOD) + 3 * p.count(BAD)) for p in names])
    for _ in range(rounds):
        share = float(np.clip(good @ counts / counts.sum(), 0.01, 0.99))
        rates = np.empty((seen.shape[1], 2, 3))
        for kind, weight in enumerate(((1 - good) * counts, good * counts)):
            for vote in range(3):
                rates[:, kind, vote] = ((seen == vote) * weight[:, None]).sum(axis=0) + 0.5
            rates[:, kind] /= rates[:, kind].sum(axis=1, keepdims=True)
        model = LabelModel(share, rates)
        good = np.array([model.posterior(p) for p in names])
    return model


def pieces(text: str) -> list[str]:
    """The words of a text, long ones cut into parts, so that text without spaces is judged by all of it."""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        return [w[at : at + LONGEST] for w in words for at in range(0, len(w), LONGEST)]
    return words


def shape(word: str) -> int:
    """Hash of a word's outline: letter case, digits and other characters, runs shortened."""
    outline = "".join("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    return zlib.crc32(_RUN.sub(r"\1\1", outline).encode("utf-8", "replace")) % SIZE


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def score(self, text: str, remember: int = 500_000) -> float:
        words = pieces(text)
        known = self.known
        if len(known) > remember:
            known.clear()
        for w in set(words):
            if w not in known:
                known[w] = float(self.weights[shape(w)])
        total = sum([known[w] for w in words]) / max(1, len(words)) + self.bias
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def train(shapes: list[dict[int, int]], good: np.ndarray, rounds: int = 300, rate: float = 5.0) -> Scorer:
    """Logistic regression on word-shape shares with soft labels."""
    rows = np.repeat(np.arange(len(shapes)), [len(s) for s in shapes])
    cols = np.array([c for s in shapes for c in s], np.int64)
    values = np.array([v / sum(s.values()) for s in shapes for v in s.values()], float)
    weights, bias = np.zeros(SIZE), 0.0
    scale = np.sqrt(np.bincount(cols, values**2, SIZE) / max(1, len(shapes))) + 1e-3
    for _ in range(rounds):
        total = np.bincount(rows, values * weights[cols], len(shapes)) + bias
        miss = good - 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        weights += rate * (np.bincount(cols, values * miss[rows], SIZE) / len(shapes) / scale - 1e-5 * weights)
        bias += miss.mean()
    return Scorer(weights.astype(np.float32), float(bias))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000) -> DataFrame:
    """``votes``, ``posterior``, ``score`` and ``keep`` (1 from one half) of every document.

    Votes are counted over all documents; at most ``sample`` documents, chosen
    by hash, train the scorer.  Null and empty texts are bad.  An empty table
    gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t.as_py()) for t in batch.column(0)])], names=["votes"])

    # One row for each pattern of seven three-way votes: at most 2187.
    counts = docs.select(text).mapInArrow(vote, "votes string").groupBy("votes").count().collect()
    if not counts:
        return docs.select(id_col).selectExpr(f"`{id_col}`", "'' AS votes", "0D AS posterior", "0D AS score", "0 AS keep")
    labels = estimate({r["votes"]: r["count"] for r in counts})
    posterior = {r["votes"]: labels.posterior(r["votes"]) for r in counts}

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(posterior[votes(t)], Counter(map(shape, pieces(t)))) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.float64()), pa.array([list(s) for _, s in found], pa.list_(pa.int32())),
                 pa.array([list(s.values()) for _, s in found], pa.list_(pa.int32()))], names=["good", "shapes", "times"],
            )

    rows = docs.select(F.xxhash64(F.lit(4), id_col).alias("_hash"), F.col(id_col).alias("_id"))
    last = rows.orderBy("_hash").limit(sample).agg(F.max("_hash")).first()[0]
    some = docs.where(F.xxhash64(F.lit(4), id_col) <= last).select(text).mapInArrow(outline, "good double, shapes array<int>, times array<int>").limit(sample).collect()
    scorer = train([dict(zip(r["shapes"], r["times"], strict=True)) for r in some if r["shapes"]], np.array([r["good"] for r in some if r["shapes"]]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            seen = [votes(t) for t in texts]
            score = [scorer.score(t) if t.strip() else 0.0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(seen), pa.array([posterior[v] for v in seen]), pa.array(score),
                 pa.array([int(s >= 0.5) for s in score], pa.int32())],
                names=[id_col, "votes", "posterior", "score", "keep"],
            )

    return docs.select(id_col, text).mapInArrow(judge, f"`{id_col}` {kind}, votes string, posterior double, score double, keep int")
