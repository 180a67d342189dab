"""Conversation repair against every possible sequence of edits. All chat turns are made up."""

import hashlib
import re

import numpy as np
import pytest

from fleetmetrics.llm import conversations
from fleetmetrics.llm.conversations import compress, repair_conversations

BEGUN = re.compile(r"s?(ua)*u?")
WHOLE = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """Faults and cheapest repair of ``(role, text)`` rows by trying all edits."""
    seen, faults = set(), []
    for role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = [(10**9, "", ())]

    def extend(at, cost, audit, made):
        roles = "".join(r[:1] or "-" for r, _ in made)
        if cost > best[0][0] or not BEGUN.fullmatch(roles):
            return
        if at == len(rows) and WHOLE.fullmatch(roles):
            best[0] = min(best[0], (cost, audit, made))
        if not audit.endswith("III"):
            for role in ("user", "assistant"):
                extend(at, cost + 2, audit + "I", (*made, (role, "")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            extend(at + 1, cost + 3, audit + "D", made)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                extend(at + 1, cost + extra, audit + "K", (*made, (role, text)))
                for other in ("user", "assistant"):
                    extend(at + 1, cost + extra + 2, audit + "R", (*made, (other, text)))

    extend(0, 0, "", ())
    cost, audit, made = best[0]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


def random_rows(random, count):
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "and then", " ", "", "Why?\t"]
    return [(str(random.choice(roles, p=[0.1, 0.4, 0.4, 0.05, 0.05])), str(random.choice(texts))) for _ in range(count)]


def test_cheapest_edits(spark):
    random = np.random.default_rng(3)
    chats = {k: random_rows(random, k % 6 + 1) for k in range(240)}
    rows = [(k, turn, role, text) for k, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    docs = spark.createDataFrame([rows[i] for i in random.permutation(len(rows))], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(docs).collect()}
    assert got == {k: (0, *plain_repair(chat)) for k, chat in chats.items()}


@pytest.mark.parametrize("segment", [1, 3])
def test_long_conversations_go_on_from_state_to_state(spark, monkeypatch, segment):
    random = np.random.default_rng(4)
    chats = [random_rows(random, 300) for _ in range(3)]
    rows = [(k, turn, f"{role}", f"{turn} {text}") for k, chat in enumerate(chats) for turn, (role, text) in enumerate(chat)]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(repair_conversations(docs).collect())
    import pyarrow as pa

    monkeypatch.setattr(conversations, "SEGMENT_ROWS", segment)
    batch = pa.RecordBatch.from_pylist([dict(zip(("conv_id", "turn", "role", "text"), r)) for r in rows])
    parts = [tuple(r.values()) for b in conversations._repair(iter([batch])) for r in b.to_pylist()]
    assert sorted(parts) == [tuple(r) for r in whole]


def test_nulls_repeats_gaps_and_clashing_columns(spark):
    rows = [
        (1, None, "user", "Hi.", 1), (1, 2, "assistant", "Hello.", 1), (1, 5, "assistant", "Hello.", 1), (1, 5, "assistant", "Hello.", 1),
        (2, None, None, None, 1), (None, 0, "user", "Anyone?", 1),
    ]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    got = {r.conv_id: r for r in repair_conversations(docs).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].cost, got[1].audit) == (2, 2, 6, "KKDD")
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert got[None].audit == "KI"
    assert repair_conversations(docs.limit(0)).count() == 0


def test_grammar_gives_the_sequences_back():
    random = np.random.default_rng(5)
    sequences = [random.integers(0, 3, random.integers(0, 40)).tolist() for _ in range(50)] + [[1] * 9, [], [2]]
    compressed, rules = compress(sequences, 3)

    def spelled(symbol):
        return [symbol] if symbol < 3 else [x for part in rules[symbol - 3] for x in spelled(part)]

    assert [[x for s in c.tolist() for x in spelled(s)] for c in compressed] == sequences
    assert sum(map(len, compressed)) < sum(map(len, sequences)) / 3
