import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import shingle_join


@pytest.mark.parametrize("enough, block", [(0, 2048), (1000, 5)])
def test_groups_equal_brute_force(spark, monkeypatch, enough, block):
    monkeypatch.setattr(shingle_join, "PAIRS_PER_NODE", enough)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=rng.randint(30, 90)) for _ in range(12)]
    texts = [b for b in base]
    for k in range(60):
        copy = list(base[k % 4])
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy)
    texts += [["one"], ["ONE"], []]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(len(texts), None)]
    sets = [{tuple(w.lower() for w in t[k: k + 5]) for k in range(max(1, len(t) - 4))} if t else set() for t in [*texts, []]]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = shingle_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_tile(percent):
    pick = np.random.default_rng(1)
    for size in [*range(2, 60), 100, 400, 3000]:
        for _ in range(40):
            one = pick.integers(0, 1 << 64, size, np.uint64)
            cut = int(pick.integers(0, size // 3 + 1))
            two = np.append(one[cut:], pick.integers(0, 1 << 64, int(pick.integers(0, size // 4 + 1)), np.uint64))
            both = len(np.intersect1d(one, two))
            if both < size and 100 * both >= percent * (len(one) + len(two) - both):
                assert len(np.intersect1d(*(shingle_join.tile_keys(np.sort(x), percent) for x in (one, two))))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Rows made up for the test: repeated ids, repeated rows, missing ids and texts.
    a, b = " ".join(f"a{k}" for k in range(80)), " ".join(f"b{k}" for k in range(80))
    rows = [(1, a, 0), (1, a, 1), (3, a + " more", 2), (3, b, 3), (None, b, 4), (None, "alone", 5), (None, "alone", 6), (7, None, 7),
            (7, None, 8), (8, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy long")
    kept = sorted(r["copy"] for r in shingle_join.keep_one_of_each(docs).collect())
    assert [k for k in kept if k > 1 and k not in (5, 6)] == [3, 7, 8, 9] and len(kept) == 6
    assert shingle_join.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 50])
def test_shared_tiles_are_found_across_batches(rows):
    pick = random.Random(rows)
    entries = sorted((pick.randint(0, 20), pick.randint(0, 3)) for _ in range(45))
    table = pa.table({"key": [k for k, _ in entries], "node": [n for _, n in entries]})
    found = [(r["key"], r["node"]) for b in shingle_join._shared(iter(table.to_batches(max_chunksize=rows))) for r in b.to_pylist()]
    assert found == sorted({(k, n) for k, n in entries if any(k == other and n != node for other, node in entries)})
