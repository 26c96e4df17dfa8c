"""The set-similarity join against all pairs of small made-up documents."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rivulet.llm import setjoin

SCHEMA = "doc_id bigint, text string, component_id string, n int"


def plain_set(text, words=4):
    tokens = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    width = min(words, len(tokens))
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)} if tokens else set()


def plain_components(texts, percent=85):
    sets = {k: plain_set(t) for k, t in texts.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in keys}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of edits, shared passages, sizes at the limit, copies and empty ones."""
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(3000)]
    found = []
    passage = list(rng.choice(words, 60))
    for size in (3, 4, 5, 9, 20, 23, 24, 60, 70, 150, 400):
        for _ in range(3):
            text = list(rng.choice(words, size))
            found.append(text)
            for _ in range(9):  # each differs a little more from the first
                text = list(text)
                text[rng.integers(len(text))] = str(rng.choice(words))
                found.append(text)
            found.append(text + list(rng.choice(words, max(1, size // 7))))
    found += [passage + list(rng.choice(words, int(n))) for n in rng.integers(5, 60, 60)]
    base = list(rng.choice(words, 103))  # 100 shingles, of which 85 or 84 stay
    found += [base, base[:88], base[:87]]
    joined = [" ".join(t) for t in found] + [None, "", " \t", "Ä b C d", "ä b c d", "ONE", "one", " ".join(words * 12)]
    joined += joined[:5]
    return {i * 2 + 1: t for i, t in enumerate(joined)}


def test_components_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in setjoin.similar_documents(docs.repartition(5)).collect()}
    assert got == plain_components(texts)


def test_groups_split_into_blocks_lose_no_pair(spark):
    """A chain that the first set's answers do not cover, cut into blocks of two."""
    rows = [(7, 0, i, 10, 0, [0] * 16, 13, None, i) for i in range(7)]
    schema = "token bigint, step bigint, id bigint, n bigint, at int, parity array<bigint>, size_step bigint, common bigint, component bigint"
    members = spark.createDataFrame([(t, 13, *r) for t, _, *r in rows], schema)
    pairs = {(r["a"], r["b"]) for r in setjoin.open_pairs(members, 85, block=2).collect()}
    assert pairs == {(a, b) for a in range(7) for b in range(a + 1, 7)}
    tree = setjoin.open_pairs(members, 85, spanning=True, block=9).collect()
    assert len(tree) == 6 and {x for r in tree for x in r} == set(range(7))


def test_odd_rows(spark, texts):
    """Repeated rows stay, a row without a key has no component, and an empty table gives no rows."""
    some = [(1, texts[201], "x", 1), (1, texts[201], "x", 1), (None, texts[201], "x", 1), (5, texts[201], "x", 1), (6, None, None, None)]
    got = setjoin.similar_documents(spark.createDataFrame(some, SCHEMA)).collect()
    size = len(plain_set(texts[201]))
    assert sorted(map(tuple, got), key=str) == [(1, size, 1), (1, size, 1), (5, size, 1), (6, 0, 6), (None, size, None)]
    assert setjoin.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parity_never_differs_more_than_the_sets():
    rng = np.random.default_rng(2)
    for size in (1, 50, 5000):
        a, b = (np.unique(rng.integers(0, size * 2, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(2))
        apart = np.bitwise_count(setjoin.parity(a) ^ setjoin.parity(b)).sum()
        assert apart <= len(np.setxor1d(a, b))
