"""SimHash groups against a comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from fleetmetrics.llm import simhash
from fleetmetrics.operators.graph import connected_components


def _groups_of_all_pairs(prints, radius):
    values = np.unique(np.array(prints, np.uint64))
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= radius]:
            a, b = find(int(v)), find(int(w))
            root[max(a, b)] = min(a, b)
    groups = {}
    for v in root:
        groups.setdefault(find(v), set()).add(v)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def _near_values(seed, count):
    """Random values, chains of small changes and one dense cluster."""
    random = np.random.default_rng(seed)
    out = [int(v) for v in random.integers(0, 1 << 64, count, np.uint64)]
    for start in out[: count // 4]:
        value = start
        for _ in range(4):
            for bit in random.choice(64, int(random.integers(1, 4)), replace=False):
                value ^= 1 << int(bit)
            out.append(value)
    return out + [out[0] ^ (1 << a) ^ (1 << b) for a in range(0, 20) for b in range(a)]


@pytest.mark.parametrize("radius", [1, 2])
@pytest.mark.parametrize("bucket_limit", [1 << 14, 20, 1])
def test_links_join_exactly_what_all_pairs_join(spark, radius, bucket_limit):
    prints = _near_values(radius, 120)
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    found = {}
    for node, root in connected_components(simhash.links(rows, radius, bucket_limit)).collect():
        found.setdefault(root, set()).add(int(np.int64(node).view(np.uint64)))
    assert {frozenset(g) for g in found.values()} == _groups_of_all_pairs(prints, radius)


def test_close_pairs_count_distances_for_every_radius():
    prints = np.array(_near_values(5, 40), np.uint64)
    planes = simhash._planes(prints, 4)
    for radius in range(1, 8):
        for ahead in (1, 2, 63, 64, 65):
            excluded = np.arange(-(-len(prints) // 64) * 64) >= len(prints) - ahead
            got = simhash.close_pairs(planes, ahead, simhash._packed(excluded), radius)
            distances = np.bitwise_count(prints[:-ahead] ^ prints[ahead:])
            assert sorted(got) == list(np.flatnonzero(distances <= radius))


def _fingerprint(text):
    data = (text or "").encode().lower().split()
    shingles = [b" ".join(data[i : i + 3]) for i in range(len(data) - 2)] or ([b" ".join(data)] if data else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_odd_documents(spark):
    long = " ".join(f"word{i % 700}" for i in range(3000))
    rows = [
        (4, "One two three four", 1), (2, "one TWO three\tfour", 2), (9, None, 3), (7, "", 4), (8, " \n", 5),
        (5, "É é", 6), (6, "é é", 7), (1, long, 8), (3, long + " x", 9), (3, long + " x", 9), (None, "alone here", 10),
        (None, "one two three four", 11),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    group = {4: 2, 2: 2, 9: 7, 7: 7, 8: 7, 5: 5, 6: 6, 1: 1, 3: 1}
    close = (_fingerprint(long) ^ _fingerprint(long + " x")).bit_count() <= 2
    group[3] = 1 if close else 3
    want = {(i, _fingerprint(t), group[i] if i else 2 if "two" in t else None) for i, t, _ in rows}
    assert got == want

    kept = simhash.keep_first_documents(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(group.values())) and ids.count(None) == 1
    assert simhash.keep_first_documents(docs.limit(0)).count() == 0
