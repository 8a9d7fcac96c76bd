"""Corpus operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimstack.llm import decontaminate, jaccard, licenses, packing, quality, sharding, suffixes, tokencount, topk, toxicity
from dimstack.llm.components import connected

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, id long, n int, value string, root long, bucket int, raw string, _id long"


def frame(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "a"), 1, 2, "v", 3, 4, "r", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(4)]
    near = [b.replace(b.split()[30], "changed") for b in base]
    odd = [None, "", " \n", "one", "one", "One two three", "ab" * 400, base[0][:150] + base[1][-150:], words(rng, 4000)]
    return [*base, *near, base[0], *odd, *(words(rng, rng.randint(1, 80)) for _ in range(20))]


def test_removed_repeats(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            gone[at : at + 100] |= raw[at : at + 100] in seen
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        want[i] = (len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in suffixes.remove_repeats(frame(spark, texts)).collect()} == want
    assert suffixes.remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_long_texts_are_handled_in_parts(monkeypatch, spark, texts):
    import pyarrow as pa

    monkeypatch.setattr(suffixes, "PIECE", 500)
    raw = [(t or "").encode() for t in texts]
    found = []
    for text, rows, offsets, places in suffixes._pieces(pa.array(raw), 100):
        for row, offset, a, b in zip(rows, offsets, places, places[1:], strict=False):
            assert raw[row][offset : offset + b - a] == text[a:b].tobytes()
            found += [(row, offset + i) for i in range(b - a - 99)]
    assert sorted(found) == [(r, i) for r, t in enumerate(raw) for i in range(len(t) - 99)]


def test_similar_groups(spark, texts):
    def grams(text):
        w = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [grams(t) for t in texts]
    root = list(range(len(sets)))
    for _ in root:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_groups(frame(spark, texts).limit(0)).count() == 0


def test_every_link_is_counted(spark):
    """Also between documents already known to be in one group, and across the blocks of a large one."""
    rng = random.Random(5)
    base = words(rng, 300).split()
    family = [" ".join([*base[:at], "changed", *base[at + 1 :]]) for at in rng.sample(range(300), 290)]
    far = [" ".join([*base[:at], *words(rng, 30).split(), *base[at + 30 :]]) for at in range(0, 250, 50)]
    texts = [*family, *far, *family[:3], family[0], "alone", None, "", words(rng, 50)]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in ((t or "").split() for t in texts)]
    want = [sum(i != j and 100 * len(x & y) >= 85 * len(x | y) for j, y in enumerate(sets) if x and y) for i, x in enumerate(sets)]
    got = jaccard.similar_groups(frame(spark, texts), count_links=True).collect()
    assert [r.n_links for r in sorted(got, key=lambda r: r.doc_id)] == want
    assert max(want) > 256
    assert jaccard.similar_groups(frame(spark, texts).limit(0), count_links=True).count() == 0


def test_sampled_texts_are_not_gathered(monkeypatch, spark):
    df = frame(spark, ["one two three four five"] * 40)
    plans, run = [], type(df).mapInArrow

    def noted(self, *args, **kwargs):
        plans.append((self.count(), self._jdf.queryExecution().executedPlan().toString()))
        return run(self, *args, **kwargs)

    monkeypatch.setattr(type(df), "mapInArrow", noted)
    jaccard.similar_groups(df, sample=10)
    rows, plan = plans[0]
    assert rows == 10
    assert "TakeOrdered" not in plan and "SinglePartition" not in plan


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(120, 6)).round(1)]
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [1.0, None], [float("nan")] * 6, vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(3)
    usable = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    want = []
    for q in (0, 50, 100):
        ranked = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    got = topk.exact_top_k(df, F.col("vec_id") % 50 == 0, block_rows=40, pivots=8)
    assert sorted(map(tuple, got.collect())) == want
    assert topk.exact_top_k(df.limit(0), F.lit(True)).count() == 0


def test_shards_keep_the_mixture(spark):
    sources = {i: "big" if i % 3 else f"s{i % 6}" for i in range(600)} | {5: None}
    rows = sharding.interleaved_shards(frame(spark, ["same"] * 599 + [None], sources), 6).collect()
    for shard in range(6):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(100))
        assert abs(Counter(r.source for r in own)["big"] - 400 / 6) <= 4
    assert {(r.size, r.text_crc32) for r in rows} == {(12, zlib.crc32(b"same")), (8, 0)}


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*texts, "a  b \n c ", "x <|endoftext|> y", "日本 語"]
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_sequences(packing.token_pieces(frame(spark, texts), path)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) == -(-sum(ends.values()) // 1024)
    assert packing.pack_sequences(packing.token_pieces(frame(spark, texts).limit(0), path)).count() == 0


def test_token_counts(texts):
    import sentencepiece
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    same = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))], 0, True))
    for text in [*texts, "  two  spaces ", "﷽ x﷽﷽", "tab\tand ▁ mark"]:
        want = len(same.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert tokencount.unigram_counter(path).count(text or "") == want


def test_licenses(spark):
    texts = [None, "", "Released under the MIT\n License. The mit license!", "GNU Affero General Public License",
             "SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Apache-2.0)", "summit license", "MIT"]
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert rows[0] == rows[1] == (0, 0, None, None, "", "", 0.0)
    assert rows[2] == (8, 2, 3, 6, "mit", "mit", 0.1)
    assert rows[3][1:6] == (1, 2, 2, "gpl", "agpl,gpl")
    assert rows[4][4:] == ("", "apache,gpl,mit", 0.1)
    assert rows[5][1] == rows[6][1] == 0
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT") == ({"gpl", "mit"}, 0.35)
    assert licenses.evaluate(") OR") == (set(), 0.0)


def test_many_tags_are_searched_for_once(monkeypatch):
    class Counting:
        searches = 0

        def findall(self, text, tags=licenses._TAGGED):
            self.searches += 1
            return tags.findall(text)

    monkeypatch.setattr(licenses, "_TAGGED", counting := Counting())
    assert licenses.scan("SPDX-License-Identifier: MIT\n" * 5000)[5:] == ("mit", 0.1)
    assert counting.searches == 1


def test_leaks(spark):
    rng = random.Random(5)
    items = [words(rng, 40), words(rng, 30), None, "too short"]
    reworded = items[0].split()
    reworded[5:7], reworded[20] = ["quite", "other", "words"], "new"
    texts = [f"{words(rng, 300)} {items[1]}. {words(rng, 50)}", " ".join(reworded).upper().replace("É", "é"), words(rng, 500), None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 0), (5, 3)}
    assert decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    # Made-up questions and answers.
    items = [(0, "Who painted the blue barn?", "Orla Venn"), (1, "!?", None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    texts = ["So: who painted  the blue barn? It was Orla Venn.", "who painted the blue barn", "who painted the old blue barn? Orla Venn", None]
    found = lambda **more: {(r.doc_id, r.item_id, r.overlap, r.first_word) for r in decontaminate.find_leaks(frame(spark, texts), benchmark, **more).collect()}
    assert found() == {(0, 0, 1.0, 1), (1, 0, 1.0, 0)}
    assert found(answer_col="answer") == {(0, 0, 1.0, 1)}


def test_toxic_words_are_learnt_and_found_when_altered(spark):
    # An invented insult, so that the labels decide what is toxic.
    rng = random.Random(7)
    texts = [words(rng, 40) + (f" zorgblat {words(rng, 5)}" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    more = ["you zorgxblat", "you z.o.r.g.b.l.a.t!", words(rng, 30), None, ""]
    docs = frame(spark, [*texts, *more])
    rows = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert sum(rows[i] == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert [rows[400 + i] for i in range(5)] == [1, 1, 0, 0, 0]
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_quality_without_labels(spark):
    rng = random.Random(9)
    bad = {i for i in range(300) if i % 5 == 0}
    litter = lambda: " ".join(f"{w}%%%|" for w in words(rng, 40).upper().split())
    texts = [litter() if i in bad else words(rng, 60).capitalize() + "." for i in range(300)]
    rows = {r.doc_id: r.keep for r in quality.judge_quality(frame(spark, [*texts, None, ""])).collect()}
    assert sum(rows[i] == (i not in bad) for i in range(300)) >= 295
    assert rows[300] == rows[301] == 0
    assert quality.judge_quality(frame(spark, texts).limit(0)).count() == 0


def test_long_words_are_judged_to_their_end():
    scorer = quality.Scorer(np.zeros(quality.SIZE), 0.0)
    scorer.weights[quality.shape("%9" * 20)] = -5
    assert scorer.score("a" * 40) == 0.5
    assert scorer.score("a" * 40 + "%9" * 20) < 0.1


def test_components_are_the_smallest_reachable_ids(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(1000, 1030)] + [(i, 3000) for i in range(2000, 2040)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(5000, 5000)]
    root = {x: x for edge in edges for x in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, r) for x, r in root.items() if x != r)


def test_links_that_lead_to_roots_are_not_joined_again(spark):
    edges = spark.createDataFrame([(i, 0) for i in range(1, 50)], "a long, b long")
    spark.sparkContext.setJobGroup("star", "star")
    try:
        assert connected(edges).where("root = 0").count() == 49
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("star") for s in tracker.getJobInfo(job).stageIds}
    assert len(stages) < 12
