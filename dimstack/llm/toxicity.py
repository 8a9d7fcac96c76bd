"""Score documents for insults with a string-kernel support vector machine.

Two words are similar when they share subsequences of three characters; gaps
are allowed and make a match count less, so an insult with characters
inserted or dropped stays close to the plain one.  The machine is trained on
words through a Nyström map onto landmark words.  Its decision is linear in
the subsequences, so after training it folds into one weight per character
triple, and a word costs one table look-up per subsequence, however many
landmarks there are.  A document scores as its worst word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY = 0.5  # what each character between the first and last of a match leaves of its weight
SPAN = 8  # furthest distance from the first to the last character of a match
LONGEST = 24  # longer words are scored in overlapping parts of this length
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def words_of(text: str) -> list[str]:
    """Lower-case words with everything but letters removed."""
    out = []
    for word in text.lower().split():
        out.append(word if word.isalpha() else _NOT_LETTERS.sub("", word))
    return out


@lru_cache(maxsize=64)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of all subsequences in a word, and their weights for unit length."""
    found = [
        (i, j, k) for i in range(length) for k in range(i + 2, min(length, i + SPAN + 1)) for j in range(i + 1, k)
    ]
    i, j, k = np.array(found, np.int64).reshape(-1, 3).T
    weight = DECAY ** (k - i).astype(np.float32)
    return i, j, k, weight / max(1e-9, math.sqrt(float((weight**2).sum())))


@dataclass
class Alphabet:
    """Codes of the usual characters; 0 is any other, 1 the start or end of a word."""

    chars: str

    def __post_init__(self):
        self.size = len(self.chars) + 2
        self.codes = {ord(c): i + 2 for i, c in enumerate(self.chars)}

    def subsequences(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For words of each length: their places, triple numbers and weights."""
        by_length: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            by_length.setdefault(len(word), []).append(at)
        get, size = self.codes.get, self.size
        for length, places in by_length.items():
            i, j, k, weight = _triples(length + 2)
            for a in range(0, len(places), 4096):
                some = places[a : a + 4096]
                coded = np.ones((len(some), length + 2), np.int64)
                for row, at in enumerate(some):
                    coded[row, 1:-1] = [get(ord(c), 0) for c in words[at]]
                yield np.array(some), (coded[:, i] * size + coded[:, j]) * size + coded[:, k], weight


@dataclass
class Model:
    """Weights by character triple, the bias, and how margins become scores."""

    alphabet: Alphabet
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), self.bias, np.float32)
        for places, triples, weight in self.alphabet.subsequences(words):
            out[places] = self.weights[triples] @ weight + self.bias
        return out

    def worst(self, texts: list[str], remember: int = 500_000) -> list[float]:
        """The highest margin of any word of each text; texts without words get the bias."""
        bags = [set(words_of(t)) for t in texts]
        if len(self.known) > remember:
            self.known.clear()
        known = self.known
        new = [w for w in set().union(*bags) if w not in known]
        short = [w for w in new if len(w) <= LONGEST]
        known.update(zip(short, self.margins(short).tolist(), strict=True))
        for word in new:
            if len(word) > LONGEST:
                parts = [word[a : a + LONGEST] for a in range(0, len(word), LONGEST // 2)]
                known[word] = float(self.margins(parts).max())
        return [max([known[w] for w in bag], default=self.bias) for bag in bags]

    def score(self, margin: float) -> float:
        return 1 / (1 + math.exp(min(60.0, max(-60.0, -self.slope * (margin - self.middle)))))


def train(words: list[str], toxic: np.ndarray, landmarks: int = 256, cost: float = 4.0) -> Model:
    """Fit the machine on words labelled toxic or not."""
    counts: dict[str, int] = {}
    for word in words:
        for c in word:
            counts[c] = counts.get(c, 0) + 1
    alphabet = Alphabet("".join(sorted(sorted(counts, key=lambda c: (-counts[c], c))[:46])))
    # Half of the landmarks come from each side.
    marks = [w for side in (True, False) for w in [w for w, t in zip(words, toxic, strict=True) if t == side][: landmarks // 2]]
    maps = np.zeros((len(marks), alphabet.size**3), np.float32)
    for places, triples, weight in alphabet.subsequences(marks):
        for at, row in zip(places, triples, strict=True):
            np.add.at(maps[at], row, weight)
    kernel = np.zeros((len(words), len(marks)))
    for places, triples, weight in alphabet.subsequences(words):
        for at, row in zip(places, triples, strict=True):
            kernel[at] = maps[:, row] @ weight
    parts = np.array_split(maps, 64, axis=1)  # sums are in double precision, a part at a time to save memory
    among = sum(p.astype(np.float64) @ p.T.astype(np.float64) for p in parts)
    values, vectors = np.linalg.eigh(among)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    x = np.hstack([kernel @ root, np.ones((len(words), 1))])
    y = np.where(toxic, 1.0, -1.0)
    each = cost * len(y) / 2 / np.where(toxic, max(1, toxic.sum()), max(1, (~toxic).sum()))
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(25):  # Newton steps on the squared hinge loss
        near = y * (x @ w) < 1
        a = x[near] * each[near, None]
        new = np.linalg.solve(ridge + a.T @ x[near], a.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    side = root @ w[:-1]
    return Model(alphabet, np.concatenate([side @ p for p in parts]).astype(np.float32), float(w[-1]))


def _word_evidence(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per word, before how many different words it stands in toxic and in clean documents.

    Copies of a document repeat its word pairs, so they don't add evidence.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                words = words_of(text.as_py() or "")
                found.update(zip(words, [*words[1:], ""], [toxic.as_py()] * len(words), strict=True))
            rows = [x for x in found if 2 < len(x[0]) <= LONGEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([hash_word(r[1]) for r in rows], pa.int32()),
                 pa.array([r[2] for r in rows], pa.int32())],
                names=["word", "next", "toxic"],
            )

    found = docs.select(F.col(text_col), F.col("_toxic")).mapInArrow(pairs, "word string, next int, toxic int")
    return found.distinct().groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def hash_word(word: str) -> int:
    import zlib

    return zlib.crc32(word.encode("utf-8", "replace")) >> 1


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 6_000,
    words: int = 4_000,
) -> Model | None:
    """Train on at most ``sample`` labelled documents of each kind.

    Three quarters of them give the labelled words, at most ``words`` toxic
    and twice as many clean ones; the others set the threshold.  Returns
    ``None`` if either kind is missing.
    """
    docs = docs.select(id_col, text_col)
    label = F.col(label_col).cast("int")
    picked = labels.where(F.col(id_col).isNotNull() & label.isin(0, 1)).select(
        F.col(id_col).alias("_id"), label.alias("_toxic"), F.xxhash64(F.lit(5), id_col).alias("_hash")
    )
    chosen = None
    for kind in (0, 1):
        some = picked.where(F.col("_toxic") == kind).orderBy("_hash", "_id").limit(sample)
        chosen = some if chosen is None else chosen.unionByName(some)
    chosen = docs.sparkSession.createDataFrame(chosen.collect(), chosen.schema)
    sampled = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).where(F.col(text_col).isNotNull())
    sampled = sampled.select(id_col, text_col, "_toxic", (F.pmod("_hash", F.lit(4)) == 0).alias("_apart"))
    evidence = _word_evidence(sampled.where("not _apart"), id_col, text_col).persist()
    total = evidence.agg(F.sum("toxic"), F.sum("clean"), F.count("word")).first()
    if not total[0] or not total[1]:
        evidence.unpersist()
        return None
    # How much better a word's own toxic share explains its places than the share of all words does;
    # the limit keeps chance findings out, however many words there are.
    base, both = total[0] / (total[0] + total[1]), F.col("toxic") + F.col("clean")
    share = F.col("toxic") / both
    clean_part = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    rows = evidence.withColumn("_share", share).withColumn("_gain", F.when(share > base, F.col("toxic") * F.log(share / base) + clean_part))
    strongest = rows.where("_share > 0.7").orderBy(F.desc("_gain"), "word").limit(words).collect()
    bad = [r for r in strongest if r["_gain"] > math.log(total[2]) + 2] or strongest[:10]
    clean = rows.where(F.col("clean") >= 1).where(F.col("_share") < (1 + base) / 2)
    often = clean.orderBy(F.desc("clean"), "word").limit(words).collect()
    rest = clean.orderBy(F.xxhash64("word"), "word").limit(words).collect()
    evidence.unpersist()
    good = sorted({r["word"] for r in rest} | {r["word"] for r in often}, key=lambda w: (hash_word(w), w))
    if not bad or not good:
        return None
    model = train([r["word"] for r in bad] + good, np.arange(len(bad) + len(good)) < len(bad))
    apart = margins(sampled.where("_apart"), model, id_col, text_col, "_toxic").select("_toxic", "margin").collect()
    return _calibrated(model, np.array([r["margin"] for r in apart]), np.array([r["_toxic"] for r in apart]) == 1)


def _calibrated(model: Model, margin: np.ndarray, toxic: np.ndarray) -> Model:
    """Put the score of one half where the fewest documents fall on the wrong side."""
    if toxic.any() and not toxic.all():
        order = np.argsort(-margin, kind="stable")
        hits = np.cumsum(toxic[order])
        false = np.cumsum(~toxic[order])
        # The sample holds the kinds in other proportions than the corpus, so count shares.
        gain = hits / toxic.sum() - 3 * false / (~toxic).sum()
        at = int(np.argmax(gain))
        below = margin[order[min(at + 1, len(order) - 1)]]
        model.middle = float((margin[order[at]] + below) / 2)
        model.slope = 4.0
    return model


def margins(docs: DataFrame, model: Model, id_col: str, text_col: str, *keep: str) -> DataFrame:
    """The columns ``id_col`` and ``keep``, with each document's worst margin."""
    names = [id_col, *keep]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names) + ", margin double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = []
            for a in range(0, batch.num_rows, 500):
                worst += model.worst([t.as_py() or "" for t in batch.column(0).slice(a, 500)])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(worst, pa.float64())], names=[*names, "margin"])

    return docs.select(F.col(text_col).cast("string").alias("_text"), *names).mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` (1 from one half) for every document.

    A null or empty text has no words and scores low.  Without a model, when
    there were no labels to learn from, every score is 0.
    """
    if model is None:
        return docs.select(id_col, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    score = 1 / (1 + F.exp(-F.lit(model.slope) * (F.col("margin") - model.middle)))
    return margins(docs, model, id_col, text_col).select(
        id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
