"""Log-probability of whole documents under a gated recurrent language model.

The model predicts symbols: the most frequent words one by one, and groups of
rarer words that share their last bytes.  A rare word's own share of its group
comes from its number in the training texts, so every word has a probability.
The output is factored into classes of equal size: first the class, then the
symbol in it.

Training passes once over all training texts.  In every round, each task
improves the same starting weights on its own documents by truncated
backpropagation, and the weights are averaged, weighed by tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.llm.blocks import encoded_blocks
from dimstack.llm.common import hashed_slice, staged

CHUNK = 1 << 14  # weights that travel in one row


@dataclass
class Model:
    """``classes`` squared symbols and a hidden state of ``size`` numbers."""

    classes: int
    size: int
    values: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, classes: int, size: int) -> Model:
        """Starts with each symbol's share of the training tokens, whatever came before."""
        model = cls(classes, size, np.zeros(0, np.float32))
        model.values = np.zeros(sum(int(np.prod(s)) for s in model.shapes().values()), np.float32)
        rng, parts = np.random.default_rng(1), model.parts()
        parts["inputs"][:] = rng.normal(0, 0.1, (classes**2 + 1, 3, size)).swapaxes(0, 1)
        parts["state"][:] = rng.normal(0, size**-0.5, (size, 3, size)).swapaxes(0, 1)
        parts["symbols"][:] = rng.normal(0, 0.02, parts["symbols"].shape)
        counts = counts.reshape(classes, classes) + 0.1
        parts["class_bias"][:] = np.log(counts.sum(1) / counts.sum())
        parts["symbol_bias"][:] = np.log(counts / counts.sum(1, keepdims=True))
        return model

    def shapes(self) -> dict[str, tuple[int, ...]]:
        n, h = self.classes, self.size
        return {
            "inputs": (3, n * n + 1, h),  # what each symbol adds to the gates; the last row starts a text
            "state": (3, h, h),
            "state_bias": (h,),
            "class": (h, n),
            "class_bias": (n,),
            "symbols": (n, h, n),
            "symbol_bias": (n, n),
        }

    def parts(self, values: np.ndarray | None = None) -> dict[str, np.ndarray]:
        values, out, at = self.values if values is None else values, {}, 0
        for name, shape in self.shapes().items():
            end = at + int(np.prod(shape))
            out[name] = values[at:end].reshape(shape)
            at = end
        return out


def lanes(texts: list[np.ndarray], first: list[int], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts one after another into at most ``width`` lanes of similar length.

    Returns, by step and lane: the symbol before (``first`` at the start of a
    text), the symbol to predict, and the number of its text, -1 where a lane has ended.
    """
    sizes = [len(t) for t in texts]
    width = max(1, min(width, sum(sizes) // max(sizes)))
    free = [(0, lane) for lane in range(width)]
    placed = []
    for i in sorted(range(len(texts)), key=lambda i: -sizes[i]):
        at, lane = heapq.heappop(free)
        placed.append((i, at, lane))
        heapq.heappush(free, (at + sizes[i], lane))
    steps = max(at for at, _ in free)
    before, target, owner = np.zeros((width, steps), np.int32), np.zeros((width, steps), np.int32), np.full((width, steps), -1, np.int32)
    for i, at, lane in placed:
        end = at + sizes[i]
        target[lane, at:end], owner[lane, at:end] = texts[i], i
        before[lane, at], before[lane, at + 1 : end] = first[i], texts[i][:-1]
    return before.T.copy(), target.T.copy(), owner.T.copy()


def _gates(w: dict, before: np.ndarray, starts: np.ndarray, h: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hidden states of a window, each with a one for the biases, and the state to carry on; ``keep`` collects what backpropagation needs."""
    inputs, states = w["inputs"].take(before, 1), np.ones((*before.shape, h.shape[1] + 1), w["state"].dtype)
    bias = np.tile(w["state_bias"], (len(h), 1))
    for t in range(len(before)):
        if len(new_text := np.flatnonzero(starts[t])):
            h = h.copy()
            h[new_text] = 0
        u = h @ w["state"]
        gate = u[:2]
        gate += inputs[:2, t]
        np.exp(np.negative(gate, out=gate), out=gate)
        gate += 1
        z, r = np.reciprocal(gate, out=gate)
        inner = u[2]
        inner += bias
        new = r * inner
        new += inputs[2, t]
        np.tanh(new, out=new)
        if keep is not None:
            for name, value in (("h", h), ("z", z), ("r", r), ("inner", inner), ("new", new)):
                keep.setdefault(name, []).append(value)
        h = h - new
        h *= z
        h += new
        states[t, :, :-1] = h
    return states, h


def _output(w: dict, states: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target, class first and then symbol; with ``grads``, also the gradient of the states."""
    size, classes = w["class"].shape
    order = np.argsort((target // classes).astype(np.int16), kind="stable")  # so that each class is one slice
    states, every = states.take(order, 0), np.arange(len(order))
    of_class, place = np.divmod(target.take(order), classes)
    place += classes
    ends = np.cumsum(np.bincount(of_class, minlength=classes)).tolist()
    slices = [(c, slice(start, end)) for c, (start, end) in enumerate(zip([0, *ends], ends, strict=False)) if start < end]
    both = np.empty((classes, size + 1, 2, classes), states.dtype)  # for each class, the weights of all classes and of its symbols
    both[:, :-1, 0], both[:, -1, 0], both[:, :-1, 1], both[:, -1, 1] = w["class"], w["class_bias"], w["symbols"], w["symbol_bias"]
    most = np.abs(both).sum(1).max()  # states lie between -1 and 1
    both = both.reshape(classes, size + 1, 2 * classes)
    p = np.empty((len(order), 2 * classes), states.dtype)
    for c, own in slices:
        np.matmul(states[own], both[c], out=p[own])
    if most > 80:
        np.clip(p, -80, 80, out=p)
    np.exp(p, out=p)
    shares = 1 / (p.reshape(-1, classes) @ np.ones(classes, p.dtype)).reshape(-1, 2)
    chance, back, logs = p[every, of_class] * shares[:, 0] * (p[every, place] * shares[:, 1]), None, np.empty(len(order), p.dtype)
    logs[order] = np.log(np.maximum(chance, 1e-30))
    if grads is not None:
        halves = p.reshape(-1, classes)
        halves *= shares.reshape(-1, 1)
        p[every, of_class] -= 1
        p[every, place] -= 1
        change, sorted_back, back = np.zeros_like(both), np.empty((len(order), size), p.dtype), np.empty((len(order), size), p.dtype)
        to_states = both[:, :-1].transpose(0, 2, 1).copy()
        for c, own in slices:
            np.matmul(states[own].T, p[own], out=change[c])
            np.matmul(p[own], to_states[c], out=sorted_back[own])
        back[order] = sorted_back
        change = change.reshape(classes, size + 1, 2, classes)
        of_classes = change[:, :, 0].sum(0)
        grads["class"] += of_classes[:-1]
        grads["class_bias"] += of_classes[-1]
        grads["symbols"] += change[:, :-1, 1]
        grads["symbol_bias"] += change[:, -1, 1]
    return logs, back


def log_probabilities(model: Model, texts: list[np.ndarray], width: int = 1024, window: int = 16) -> np.ndarray:
    """Natural log-probability of every text; the state runs through each from its start to its end."""
    out = np.zeros(len(texts))
    if not texts:
        return out
    w = model.parts()
    before, target, owner = lanes(texts, [model.classes**2] * len(texts), width)
    h = np.zeros((before.shape[1], model.size), np.float32)
    for t in range(0, len(before), window):
        span = slice(t, t + window)
        states, h = _gates(w, before[span], before[span] == model.classes**2, h)
        here = owner[span] >= 0
        logs, _ = _output(w, states[here], target[span][here])
        out += np.bincount(owner[span][here], logs.astype(np.float64), len(texts))
    return out


def gradient(model: Model, before: np.ndarray, starts: np.ndarray, target: np.ndarray, here: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient of a window's mean negative log-probability, the state to carry on, and that mean."""
    w, flat, kept = model.parts(), np.zeros_like(model.values), {}
    grads, size = model.parts(flat), model.size
    states, after = _gates(w, before, starts, h, kept)
    logs, out = _output(w, states[here], target[here], grads)
    back = np.zeros((*before.shape, size), states.dtype)
    back[here] = out
    changes = np.empty((4, *back.shape), states.dtype)  # of both gates, of the state's part in the new state, and of the symbol's
    later, state = np.zeros_like(back[0]), w["state"].transpose(0, 2, 1).copy()
    for t in reversed(range(len(before))):
        was, z, r, inner, new = (kept[name][t] for name in ("h", "z", "r", "inner", "new"))
        to_z, to_r, to_inner, to_new = changes[:, t]
        later += back[t]
        passed = later * z
        later -= passed
        np.subtract(was, new, out=to_z)
        to_z *= later
        to_z *= z
        np.multiply(new, new, out=to_new)
        np.subtract(1, to_new, out=to_new)
        to_new *= later
        np.multiply(to_new, r, out=to_inner)
        np.subtract(1, r, out=to_r)
        to_r *= inner
        to_r *= to_inner
        grads["state"] += was.T @ changes[:3, t]
        later = np.add.reduce(changes[:3, t] @ state, 0)
        later += passed
        later[starts[t]] = 0
    changes = changes.reshape(4, -1, size)
    grads["state_bias"] += np.ones(changes.shape[1], changes.dtype) @ changes[2]
    places = (before.reshape(-1, 1) * np.int64(size) + np.arange(size)).ravel()  # flat, as numpy adds those several times faster
    for into, change in zip(grads["inputs"], (changes[0], changes[1], changes[3]), strict=True):
        np.add.at(into.reshape(-1), places, change.reshape(-1))
    flat /= max(1, here.sum())
    return flat, after, -float(logs.mean()) if len(logs) else 0.0


class Trainer:
    """Improves its own copy of a model, window by window (Adam steps)."""

    def __init__(self, model: Model, rate: float, width: int = 512, window: int = 8, longest: int = 1024):
        self.model = Model(model.classes, model.size, model.values.copy())
        self.rate, self.width, self.window, self.longest = rate, width, window, longest
        self.mean, self.square, self.steps = np.zeros_like(model.values), np.zeros_like(model.values), 0

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass over the texts; in parts of ``longest`` symbols, so that one text cannot hold up the others."""
        parts, first = [], []
        for text in texts:
            for at in range(0, len(text), self.longest):
                parts.append(text[at : at + self.longest])
                first.append(int(text[at - 1]) if at else self.model.classes**2)
        if not parts:
            return
        before, target, owner = lanes(parts, first, self.width)
        starts, work = np.diff(owner, axis=0, prepend=-2) != 0, np.empty_like(self.mean)
        h = np.zeros((before.shape[1], self.model.size), np.float32)
        for t in range(0, len(before), self.window):
            span = slice(t, t + self.window)
            change, h, _ = gradient(self.model, before[span], starts[span], target[span], owner[span] >= 0, h)
            self.steps += 1
            rate = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
            np.multiply(change, change, out=work)  # all in place: new arrays take longer than the sums
            work *= 0.01
            self.square *= 0.99
            self.square += work
            change *= 0.1
            self.mean *= 0.9
            self.mean += change
            np.sqrt(self.square, out=work)
            work += 1e-6
            np.divide(self.mean, work, out=work)
            work *= rate
            self.model.values -= work


def train(texts: DataFrame, model: Model, tokens: int, rounds: int = 4, rate: float = 0.015, at_once: int = 1 << 20) -> Model:
    """Train on the ``symbols`` (binary, two bytes each) of all rows, each in one round.

    Every task gets about ``at_once`` of the ``tokens`` or more, so that
    weights are few beside texts.  Only their averages reach the driver,
    whatever the number of tasks.
    """
    tasks = max(1, tokens // rounds // at_once)
    for step in range(rounds):
        start = Trainer(model, rate * (1 - step / rounds))

        def improve(batches: Iterator[pa.RecordBatch], trainer: Trainer = start) -> Iterator[pa.RecordBatch]:
            held, size, seen = [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(np.frombuffer(text.as_py(), np.uint16))
                    size += len(held[-1])
                    if size >= at_once:
                        trainer.learn(held)
                        held, size, seen = [], 0, seen + size
            trainer.learn(held)
            seen += size
            if seen:
                parts = [trainer.model.values[at : at + CHUNK] for at in range(0, len(model.values), CHUNK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts])],
                    names=["chunk", "tokens", "weights"],
                )

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, tokens = {}, {}
            for batch in batches:
                for chunk, seen, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    sums[chunk] = sums.get(chunk, 0) + np.frombuffer(weights, np.float32) * np.float64(seen)
                    tokens[chunk] = tokens.get(chunk, 0) + seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array(list(tokens.values()), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                names=["chunk", "tokens", "weights"],
            )

        schema = "chunk int, tokens long, weights binary"
        some = texts.where(F.col("_round") % rounds == step).select("symbols").coalesce(tasks)
        sums = some.mapInArrow(improve, schema).repartition(8, "chunk").mapInArrow(add, schema).collect()
        if sums:
            chunks = [np.frombuffer(r["weights"], np.float64) / r["tokens"] for r in sorted(sums, key=lambda r: r["chunk"])]
            model = Model(model.classes, model.size, np.concatenate(chunks).astype(np.float32))
    return model


END = ""  # counted once after every text; no word is empty


def _encode(batch: pa.RecordBatch) -> tuple[list[pa.Array], pa.Array, pa.Array]:
    """Texts as places in the list of the batch's words, and the number of each word in training texts."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(batch.column(1).fill_null("")))  # only A-Z and ASCII white space count
    found = pa.concat_arrays([pa.array([END], split.type.value_type), split.flatten()]).dictionary_encode()
    own = np.split(found.indices.to_numpy()[1:], split.offsets.to_numpy()[1:-1])
    texts = [np.append(t[t > 0], np.int32(0)) for t in own]  # white space at either end leaves an empty word
    words = found.dictionary.cast(pa.binary())
    del split, found, own
    pa.default_memory_pool().release_unused()  # several times the texts, which idle workers would keep
    learnt = [t for t, learn in zip(texts, batch.column(2).to_pylist(), strict=True) if learn]
    numbers = np.bincount(np.concatenate([*learnt, np.zeros(0, np.int32)]), minlength=len(words))
    return [batch.column(0), batch.column(2), pa.array([t.tobytes() for t in texts], pa.binary())], words, pa.array(numbers)


def score_texts(
    docs: DataFrame,
    learn: Column,
    classes: int = 40,
    groups: int = 600,
    size: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10-probability of every whole text, by a model trained on the rows where ``learn`` holds.

    Words are separated by ASCII white space, with A-Z in lower case, and a
    text ends with one more token; a null text is empty.  Returns ``learnt``,
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens`` (of the corpus), ``base_score`` (each word by its number
    in the training texts plus one) and ``score`` (the model's).

    The model has ``classes`` squared symbols, ``groups`` of them for rare
    words.  Word numbers cover all training texts, and all of these train it.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows, items = encoded_blocks(
        docs.select(id_col, F.col(text_col).cast("string"), F.coalesce(learn, F.lit(False)).alias("learnt")),
        _encode, f"`{id_col}` {kind}, learnt boolean, words binary", "binary", "language-model",
    )
    group = F.pmod(F.xxhash64(F.substring("word", -3, 3)), F.lit(groups)).cast("int")
    words = staged(items.groupBy(F.col("item").alias("word")).agg(F.sum("number").alias("count")).withColumn("group", group), "words", "zstd")
    single = classes * classes - groups
    common = words.where("count > 0").orderBy(F.desc("count"), "word").limit(single).select("word").collect()
    common = docs.sparkSession.createDataFrame([(r["word"], i) for i, r in enumerate(common)], "_word binary, place int")
    words = words.join(F.broadcast(common), F.col("word") == F.col("_word"), "left")
    counts = np.zeros(classes * classes)
    known = F.count_if(F.col("count") > 0)
    rare = words.where("place is null").groupBy("group").agg(F.sum("count").alias("tokens"), known.alias("words")).collect()
    mass = np.ones(classes * classes)  # of all words of a group, with one more for those that training texts lack
    for r in rare:
        counts[single + r["group"]] = r["tokens"]
        mass[single + r["group"]] += r["tokens"] + r["words"]
    for r in words.where("place is not null").select("place", "count").collect():
        counts[r["place"]] = r["count"]
    total, distinct = int(counts.sum()), common.count() + sum(r["words"] for r in rare)
    words = words.select("word", "count", F.coalesce("place", single + F.col("group")).alias("symbol"))
    answers = items.select(F.col("block").alias("_block"), F.col("place").alias("at"), F.col("item").alias("word"))
    answers = answers.join(words, "word").select("_block", "at", "count", "symbol")

    def look_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["at"].to_numpy())
        count, symbol = (answers[c].to_numpy()[order] for c in ("count", "symbol"))
        base = np.log10((count + 1) / (total + distinct + 1))
        share = np.where(symbol < single, 0.0, np.log10((count + 1) / mass[symbol]))
        symbol = symbol.astype(np.uint16)
        texts = [np.frombuffer(w.as_py(), np.int32) for w in rows["words"]]
        new = {
            "n_tokens": pa.array([len(t) for t in texts], pa.int64()),
            "n_known": pa.array([int((count[t] > 0).sum()) for t in texts], pa.int64()),
            "base_score": pa.array([float(base[t].sum()) for t in texts], pa.float64()),
            "share": pa.array([float(share[t].sum()) for t in texts], pa.float64()),
            "symbols": pa.array([symbol[t].tobytes() for t in texts], pa.binary()),
        }
        return pa.table({id_col: rows[id_col], "learnt": rows["learnt"], **new})

    counted = f"`{id_col}` {kind}, learnt boolean, n_tokens long, n_known long, base_score double, "
    found = rows.groupBy("block").cogroup(answers.groupBy("_block")).applyInArrow(look_up, counted + "share double, symbols binary")
    found = staged(found.withColumn("_round", hashed_slice([id_col])), "language-model-texts", "zstd")
    model = train(found.where("learnt"), Model.fresh(counts, classes, size), total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(t.as_py(), np.uint16) for t in batch["symbols"]]
            scores = log_probabilities(model, texts) / np.log(10) + batch["share"].to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(scores)], names=[*batch.schema.names[:5], "score"])

    scored = found.drop("_round").mapInArrow(score, counted + "score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
