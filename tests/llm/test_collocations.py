"""Phrases against a plain count of all of them."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetmetrics.llm import collocations
from fleetmetrics.llm.collocations import find_collocations


def plain_collocations(docs, least, most):
    """``docs`` are pairs of language and text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {
            p[i : i + size]
            for p, longer in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * longer >= 80 * f[p[i : i + size]]
        }
        rows = []
        for p, a in phrases.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in gone:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(random, documents):
    """Invented words of very different frequency, with a line and a pair in every text."""
    vocabulary = [f"{a}{b}" for a in "AbcéÜ" for b in ("la", "To", "n'", "x y", "字")]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    out = []
    for k in range(documents):
        chosen = random.choice(vocabulary, 60, p=weights / weights.sum())
        marks = random.choice([" ", "  ", "\t", ". ", ",", "\n", " ? "], 60, p=[0.7, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03])
        text = "".join(w + m for w, m in zip(chosen, marks)) + " all rights reserved here\n very hot " + chosen[0]
        out.append((["en", "de", None, "und"][k % 4], text))
    return out


@pytest.mark.parametrize("task_rows", [1 << 20, 40])
def test_phrases_of_made_up_texts(spark, monkeypatch, task_rows):
    # With few rows to a task, leading words are common and their suffixes dealt out further.
    monkeypatch.setattr(collocations, "TASK_ROWS", task_rows)
    docs = [*made_up(np.random.default_rng(6), 90), ("en", None), ("en", ""), (None, "  "), ("xx", "once only")]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(5)
    for least, most in ((4, 10**6), (12, 7)):
        got = sorted(tuple(r) for r in find_collocations(table, least, most).collect())
        assert got == plain_collocations(docs, least, most)
        assert got


def test_stored_documents(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()]
        got = collocations.document_collocations(spark, f"{data_dir}/{folder}")
        assert sorted(tuple(r) for r in got.collect()) == plain_collocations(docs, 30, 2000)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
