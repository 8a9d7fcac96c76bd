"""Token alignment, infilling and document likelihoods against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimstack.llm import alignment, infilling, packing, recurrent
from test_operators import frame, words

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    odd = [None, "", " ", "  two  spaces ", "▁ mark", "x <|endoftext|> <s>", "日本 語 ﷽", "a" * 3000, "<P>x", "one", "one", "\x00\n\t", "İ É"]
    return [*odd, *(words(rng, rng.randint(1, 60)) for _ in range(25)), words(rng, 3000)]


def test_shared_token_ends_cut_groups(spark, texts):
    from tokenizers import Tokenizer

    side_a, both = Tokenizer.from_file(PATHS[0]), alignment.tokenizers(*PATHS)
    side_a.encode_special_tokens = True
    found, numbers = [], Counter()
    for text in texts:
        raw = b" " + (text or "").encode()
        ids = [side_a.encode(" " + (text or ""), add_special_tokens=False).ids, both.encode_b.encode(text or "")]
        tokens = [[side.tokens[i] for i in own] for side, own in zip((both.a, both.b), ids, strict=True)]
        if not text or any(b"".join(t) != raw for t in tokens):
            found.append(None)
            continue
        ends = [np.cumsum([len(t) for t in own]).tolist() for own in tokens]
        spans = [list(zip([0, *e], e, own, strict=False)) for e, own in zip(ends, ids, strict=True)]
        links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
        shared = [0, *sorted(set(ends[0]) & set(ends[1]))]
        part = lambda own, s, e: ",".join(str(i) for a, b, i in own if s <= a and b <= e)
        groups = [f"{part(spans[0], s, e)}|{part(spans[1], s, e)}" for s, e in zip(shared, shared[1:], strict=False)]
        found.append((*map(len, ids), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        numbers.update(links)
    most = Counter()
    for (_, b), n in numbers.items():
        most[b] = max(most[b], n)
    want = [
        (i, 0, 0, 0, 0, 0, 0, "") if x is None
        else (i, *x[:3], len(x[3]), sum(numbers[p] == most[p[1]] for p in x[3]), sum(numbers[p] for p in x[3]), x[4])
        for i, x in enumerate(found)
    ]
    assert sorted(map(tuple, alignment.align_tokens(frame(spark, texts), *PATHS).collect())) == want
    assert want[4][1] == 0  # its mark would come back as a space
    assert alignment.align_tokens(frame(spark, texts).limit(0), *PATHS).count() == 0


def test_groups_are_written_in_parts():
    rng = np.random.default_rng(3)
    both = alignment.tokenizers(*PATHS)
    ids = [rng.integers(1000, 30000, 500).astype(np.uint32) for _ in range(2)]
    ends = [np.cumsum(side.lengths[own]) for side, own in zip((both.a, both.b), ids, strict=True)]
    stop = min(e[-1] for e in ends)
    ends = [np.append(e[e < stop], stop) for e in ends]
    ids = [own[: len(e)] for own, e in zip(ids, ends, strict=True)]
    *_, last_a, last_b = alignment.align(*ends)
    written = lambda n: list(alignment._written(both.a, both.b, *ids, last_a, last_b, n))
    whole, parts = written(1 << 20), written(7)
    assert len(parts) > 3 and b"".join(p.tobytes() for p in parts) == whole[0].tobytes()
    groups = [2, int(last_a.sum()) - 2]
    assert alignment.group_hashes(iter(parts), groups) == alignment.group_hashes(iter(whole), groups)


def test_a_million_spaces_are_encoded():
    bpe = packing.byte_bpe(PATHS[0])
    ids = bpe.ids(" " * 1_000_000 + "a")
    assert bpe.encoding.decode(ids.tolist()) == " " * 1_000_000 + "a"
    assert bpe.encode("<|endoftext|>") == np.array([50256], "<u4").tobytes()
    assert len(bpe.ids("<|endoftext|>", special=False)) > 1


def test_infilled_texts_come_back(spark, texts):
    rows = infilling.fill_in_middle(frame(spark, texts * 8)).withColumn("back", infilling.restored(F.col("output"), F.col("form")))
    forms = Counter()
    for r in rows.collect():
        text = (texts * 8)[r.doc_id] or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if plain else (len(p), len(m))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(tokens), form, *sizes, output, text)
        forms[form] += 1
    assert len(forms) == 3
    assert infilling.fill_in_middle(frame(spark, texts).limit(0)).count() == 0


def test_the_gradient_is_that_of_the_likelihood():
    rng = np.random.default_rng(0)
    model = recurrent.Model.fresh(rng.integers(1, 50, 16).astype(float), 4, 5)
    model.values = model.values.astype(np.float64) + rng.normal(0, 0.3, len(model.values))
    texts = [rng.integers(0, 16, n) for n in (7, 3, 5, 1, 9)]
    before, target, owner = recurrent.lanes(texts, [16] * 5, 3)
    starts, h = np.diff(owner, axis=0, prepend=-2) != 0, rng.normal(size=(before.shape[1], 5))
    run = lambda: recurrent.gradient(model, before, starts, target, owner >= 0, h)
    change = run()[0]
    for i in rng.choice(len(model.values), 40, False):
        value, costs = model.values[i], []
        for step in (1e-4, -1e-4):
            model.values[i] = value + step
            costs.append(run()[2])
        model.values[i] = value
        assert (costs[0] - costs[1]) / 2e-4 == pytest.approx(change[i], abs=1e-4)


def test_a_text_scores_the_same_alone_and_among_others():
    rng = np.random.default_rng(1)
    model = recurrent.Model.fresh(np.ones(16), 4, 6)
    model.values += rng.normal(0, 0.5, len(model.values)).astype(np.float32)
    texts = [rng.integers(0, 16, n) for n in (40, 3, 25, 1)]
    together = recurrent.log_probabilities(model, texts, width=3, window=4)
    assert together == pytest.approx([recurrent.log_probabilities(model, [t])[0] for t in texts], abs=1e-4)
    every = [np.array([a, b]) for a in range(16) for b in range(16)]
    assert np.exp(recurrent.log_probabilities(model, every)).sum() == pytest.approx(1, abs=1e-4)


def test_large_weights_give_finite_scores():
    model = recurrent.Model.fresh(np.ones(16), 4, 6)
    model.values[:] = np.random.default_rng(1).normal(0, 500, len(model.values))
    before, target = np.arange(12).reshape(3, 4), np.arange(12).reshape(3, 4) + 2
    with np.errstate(over="ignore"):
        assert np.isfinite(recurrent.log_probabilities(model, [np.arange(16)])).all()
        change, _, cost = recurrent.gradient(model, before, before < 4, target, before >= 0, np.zeros((4, 6), np.float32))
    assert np.isfinite(change).all() and np.isfinite(cost)


def test_words_are_numbered_without_an_object_each():
    """Made-up texts: odd white space, then one of many different words."""
    texts = [None, "", " \t", "\x1c\x85 É\u3000é\vA  a\r\n", " ".join(f"Word{i}" for i in range(200_000))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts), pa.array([True, True, False, True, True])], names=["id", "text", "learnt"])
    tracemalloc.start()
    (_, _, places), items, numbers = recurrent._encode(batch)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * 200_000  # bytes
    items = [w.decode() for w in items.to_pylist()]
    found = [[items[i] for i in np.frombuffer(p, np.int32)] for p in places.to_pylist()]
    assert found == [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    assert dict(zip(items, numbers.to_pylist(), strict=True)) == Counter(w for i, own in enumerate(found) if i != 2 for w in own)


def test_likelihoods(spark):
    """Made-up texts whose words follow an order, which word counts alone don't see."""
    rng = random.Random(2)
    order = [f"w{i}" for i in range(12)]
    texts = [None, "", "  É é A a", *(" ".join(order[(k + i) % 12] for i in range(rng.randint(5, 90))) for k in range(700))]
    learnt = lambda i: i % 5 > 0
    rows = recurrent.score_texts(frame(spark, texts), F.col("doc_id") % 5 > 0, classes=8, groups=16).collect()
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    counts = Counter(w for i, own in enumerate(split) if learnt(i) for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = split[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (learnt(r.doc_id), len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if not r.learnt and r.n_tokens > 5]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert recurrent.score_texts(frame(spark, texts).limit(0), F.lit(True)).count() == 0
    assert recurrent.score_texts(frame(spark, texts[:4]), F.lit(False)).where("n_known = 0 and train_tokens = 0").count() == 4
