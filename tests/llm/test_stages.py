"""Every stage of the corpus pipeline on small made-up documents, and odd tables for single operators."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from dimstack.llm import sharding, tokencount, topk, toxicity
from test_operators import frame, words
from test_tokens_and_likelihoods import PATHS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def rng():
    return random.Random(12)


def test_toxic_documents_go(spark, scratch, rng):
    # An invented insult, so that the labels decide what is toxic.
    texts = [words(rng, 40) + (f" zorgblat {words(rng, 5)}" if i % 4 == 0 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(250)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    left = kept(pipeline.drop_toxic(spark, documents(spark, [*texts, None, ""]), scratch))
    assert {300, 301} <= left.keys()
    assert sum((i in left) == (i % 4 > 0) for i in range(300)) >= 295


def test_one_document_of_each_group_stays(spark, scratch, rng):
    base = words(rng, 120)
    near = " ".join("changed" if i == 60 else word for i, word in enumerate(base.split()))
    texts = [words(rng, 120), base, base, near, words(rng, 120), None, ""]
    assert kept(pipeline.one_of_each_group(spark, documents(spark, texts), scratch)).keys() == {0, 1, 4, 5, 6}


def test_repeated_text_is_cut(spark, scratch, rng):
    shared = "".join(rng.choices("abcdefgh", k=150))
    texts = [f"first {shared} one", f"second {shared} two", shared, None, words(rng, 30)]
    left = kept(pipeline.cut_repeats(spark, documents(spark, texts), scratch))
    assert left.keys() == {0, 1, 3, 4}  # nothing was left of the third
    assert (left[1].text, left[1].n_chars) == ("secondtwo", 9)
    assert all(left[i].text == texts[i] for i in (0, 3, 4))


def test_documents_with_benchmark_passages_go(spark, scratch, rng):
    item = words(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [words(rng, 200), f"{words(rng, 90)} {item} {words(rng, 90)}", None]
    assert kept(pipeline.drop_benchmark_leaks(spark, documents(spark, texts), scratch)).keys() == {0, 2}


def test_every_document_is_packed(spark, scratch, rng):
    texts = [words(rng, n) for n in (5, 900, 40)] + [None]
    rows = pipeline.pack(spark, documents(spark, texts), scratch).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert all(r.doc_tokens == sum(x.length for x in rows if x.doc_id == r.doc_id) for r in rows)


def test_odd_tables(spark):
    """Null texts, no rows at all, and extra columns whose names the operators use themselves."""
    some = frame(spark, [None, "", "one two"])
    counted = {r.doc_id: r.n_tokens for r in tokencount.count_tokens(some, PATHS[1]).collect()}
    assert counted[0] == counted[1] == 0 < counted[2]
    none = some.limit(0)
    assert tokencount.count_tokens(none, PATHS[1]).count() == 0
    assert sharding.interleaved_shards(none, 6).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.fit(none, labels)).count() == 0
    vectors = spark.createDataFrame([(i, [float(i), 1.0], 0, 0, 0) for i in range(9)], "vec_id long, embedding array<double>, rank int, score long, block int")
    assert topk.exact_top_k(vectors, F.col("vec_id") == 0, k=3).count() == 3
