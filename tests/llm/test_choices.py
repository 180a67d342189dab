"""Mixing, vector search and both classifiers on small tables made up for the tests."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetmetrics.llm import metric_search, mixing, quality, toxicity
from tests.llm.documents import odd_documents


def _water_fill(sizes, weights, total, epochs):
    """Targets by resharing the excess until no source is above its cap."""
    wanted, target, open_ = min(total, epochs) * sum(sizes), dict.fromkeys(range(len(sizes)), 0.0), set(range(len(sizes)))
    while open_:
        share = {k: wanted * weights[k % len(weights)] / sum(weights[j % len(weights)] for j in open_) for k in open_}
        full = {k for k in open_ if share[k] >= epochs * sizes[k]}
        target |= share if not full else {k: epochs * sizes[k] for k in full}
        wanted -= sum(epochs * sizes[k] for k in full)
        open_ = open_ - full if full else set()
    return [target[k] for k in range(len(sizes))]


def test_mix_meets_water_filled_targets(spark):
    random.seed(2)
    counts = {"a": 40, "B": 3000, "c": 20, "d": 900, "é": 300, None: 500}
    rows = [(s, " ".join(["w"] * random.randint(0, 30))) for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(k, t, s, "x") for k, (s, t) in enumerate(rows)], "doc_id long, text string, source string, target string")
    got = {r.doc_id: r for r in mixing.mix_sizes(docs).collect()}
    assert len(got) == len(rows) and got == {r.doc_id: r for r in mixing.mix_sizes(docs.repartition(7)).collect()}
    order = sorted(counts, key=lambda s: (s is None, s or ""))
    ids = {s: [k for k, (x, _) in enumerate(rows) if x == s] for s in order}
    sizes = [sum(len(rows[k][1].split()) for k in ids[s]) for s in order]
    for source, size, target in zip(order, sizes, _water_fill(sizes, mixing.WEIGHTS, 1.5, 2.0), strict=True):
        mine = [got[k] for k in ids[source]]
        assert mine[0].source_size == size and mine[0].target == pytest.approx(target)
        assert sum(r.taken for r in mine) == pytest.approx(target, rel=0.02)
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(r.taken for r in got.values())


@pytest.mark.parametrize("slice_docs", [mixing.SLICE_DOCS, 100])
def test_mix_fills_what_a_very_long_document_leaves_open(spark, monkeypatch, slice_docs):
    monkeypatch.setattr(mixing, "SLICE_DOCS", slice_docs)
    texts = [" ".join(["w"] * 100)] * 2000 + [" ".join(["w"] * 100_000)]
    docs = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    for seed in range(4):  # the long document stands elsewhere in each order
        rows = mixing.mix_sizes(docs, seed=seed, total=0.45).collect()
        assert len(rows) == len(texts)
        assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, rel=0.002)


def test_mix_of_odd_documents(spark):
    docs = odd_documents(spark)
    sizes = {(r.doc_id, r.size) for r in mixing.mix_sizes(docs).collect()}
    assert sizes == {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_sizes(docs.limit(0)).count() == 0


def test_search_finds_the_largest_products(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(0, 1, (6, 8))
    vectors = [(int(k), [float(x) for x in centres[k % 6] + random_.normal(0, 0.2, 8)]) for k in range(6000)]
    vectors += [(k, vectors[7][1]) for k in range(6000, 6400)]  # ties
    odd = [(7000, None), (7100, [1.0, None] * 4), (7200, [float("nan")] * 8), (7300, [float("inf")] * 8), (None, [1.0] * 8), (7400, [2.0] * 3), (7500, []), (7600, [])]
    rows = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<float>, size string")
    whole = metric_search.whole_vectors(rows)
    got = {tuple(r) for r in metric_search.largest_products(whole, whole.filter("vec_id % 100 = 0")).collect()}
    ids = np.array([k for k, _ in vectors])
    table = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 1024).astype(np.int64)
    want = set()
    for k in range(0, 6400, 100):
        scores = table @ table[k]
        scores[k] = -(1 << 60)
        best = np.lexsort((ids, -scores))[:10]
        want |= {(k, n, int(ids[b]), int(scores[b])) for n, b in enumerate(best, 1)}
    assert got == want | {(7500, 1, 7600, 0), (7600, 1, 7500, 0)}
    assert metric_search.largest_products(whole.limit(0), whole.limit(0)).count() == 0


def test_queries_skip_regions_out_of_reach(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 100)
    monkeypatch.setattr(metric_search, "REGION_ROWS", 100)
    random_ = np.random.default_rng(2)
    centres = 10 * np.eye(20)
    table = np.floor(centres[np.arange(4000) % 20] + random_.normal(0, 0.1, (4000, 20)) * 1024 / 100).astype(np.int64) * 100
    table[1::3] = table[1]  # a third of the vectors are equal
    rows = spark.createDataFrame([(k, v.astype(float).tolist(), 20) for k, v in enumerate(table)], "vec_id long, vector array<double>, size int")
    got = {tuple(r) for r in metric_search.largest_products(rows, rows.filter("vec_id % 100 = 0")).collect()}
    want = set()
    for k in range(0, 4000, 100):
        scores = table @ table[k]
        scores[k] = -(1 << 60)
        want |= {(k, n, int(b), int(scores[b])) for n, b in enumerate(np.lexsort((np.arange(4000), -scores))[:10], 1)}
    assert got == want


def test_reachable_regions_are_those_of_near_clusters():
    random_ = np.random.default_rng(3)
    centres = 1000 * np.eye(20)
    vectors = pd.Series(list(np.repeat(centres, 50, axis=0) + random_.normal(0, 10, (1000, 20))))
    regions = metric_search.Regions(metric_search.far_apart(vectors, 20))
    near = regions.nearest(vectors)
    own = near["region"].tolist()
    assert own == np.repeat(own[::50], 50).tolist() and len(set(own)) == 20
    regions.radii[:] = near.groupby("region")["away"].max()
    found = regions.reachable(vectors, pd.Series([np.sort(np.stack(vectors) @ v)[-10] for v in vectors]))
    assert found.tolist() == [[region] for region in own]
    assert regions.reachable(pd.Series([[1.0, 2.0]]), pd.Series([0.0])).tolist() == [[metric_search.Regions.OTHERS]]


def _labelled(spark, label, change):
    """Texts of two kinds; ``change`` turns a plain word list into one that deserves the label."""
    random.seed(6)
    known = [f"{a}{b}{c}" for a in ("ba", "ko", "mi", "tu") for b in ("la", "re", "no") for c in ("n", "s", "", "ta")]
    rows = []
    for k in range(800):
        tokens, one = random.choices(known, k=random.randint(20, 80)), k % 4 == 0
        rows.append((k, " ".join(change(tokens) if one else tokens), "xx" if k % 3 else None, int(one)))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {label} int")
    odd = [(900, None, None), (800, None, 1), (None, 1, 1)]
    labels = docs.select("doc_id", label).unionByName(spark.createDataFrame([(i, x) for i, x, _ in odd], f"doc_id long, {label} int"))
    return docs, labels


def _accuracy(scores, docs, label, cut, folds, fold):
    judged = scores.select("doc_id", "score").join(docs.select("doc_id", label), "doc_id").filter(F.crc32(F.col("doc_id").cast("string")) % folds == fold)
    return judged.agg(F.avg(((F.col("score") >= cut).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_toxicity_of_held_out_documents(spark):
    def insult(tokens):  # a made-up insult with changing endings
        tokens[random.randrange(len(tokens))] = "grumbel" + random.choice(["", "t", "ed", "ing"])
        return tokens

    docs, labels = _labelled(spark, "toxic", insult)
    model = toxicity.fit_toxicity(docs, labels)
    assert set(model.thresholds) == {"", "xx"}  # the first has about 50 toxic documents
    assert _accuracy(toxicity.score_toxicity(docs, model), docs, "toxic", 0.3, 4, 2) > 0.95
    kept = toxicity.drop_toxic_documents(docs, model)
    assert kept.columns == docs.columns
    assert kept.filter("toxic = 0").count() > 590 and kept.filter("toxic = 1").count() < 10
    odd = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(docs, nothing).collect())


def test_toxicity_is_learnt_from_every_labelled_document(spark, monkeypatch):
    """Of many toxic documents the last by hash have an insult of their own; both insults are made up."""
    monkeypatch.setattr(toxicity, "SHARD", 2000)  # several tasks learn
    plain = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "se", "lo") for b in ("la", "re", "no", "din")]
    ids = spark.range(8000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    random.seed(4)
    rows = []
    for place, k in enumerate(ids):
        insult = "grumbel" if place < 6000 else "zwickfix"
        rows.append((k, " ".join([*random.choices(plain, k=8), *[insult] * (k % 2)]), "xx", k % 2, place >= 6000))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, late boolean")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    for late in (False, True):
        some = docs.filter(F.col("late") == late)
        assert _accuracy(toxicity.score_toxicity(some, model), some, "toxic", 0.3, 4, 2) > 0.95


def test_languages_with_few_examples_keep_near_the_shared_threshold():
    def cut(count):  # scores of a language that is best cut at 0.2, where the shared cut is 0.6
        scores, labels = np.repeat([0.1, 0.3], count), np.repeat([False, True], count)
        return toxicity._language_cuts(scores, labels, np.repeat("xx", 2 * count), 0.6)["xx"]

    assert 0.6 > cut(1) > cut(20) > cut(2000)
    assert cut(1) == pytest.approx(0.6, abs=0.05) and cut(2000) < 0.3


def test_quality_of_held_out_documents(spark):
    docs, labels = _labelled(spark, "quality", lambda tokens: [*(f"{t}." if k % 6 == 0 else t for k, t in enumerate(tokens))])
    model = quality.fit_quality(docs, labels)
    assert 0 < len(model.rules) < 60
    assert _accuracy(quality.score_quality(docs, model), docs, "quality", 0.3, 5, 0) > 0.95
    odd = quality.score_quality(odd_documents(spark), model).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == 800
