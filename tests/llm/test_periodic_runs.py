import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, min_words=12):
    """All runs by comparing every word at every lag."""
    least = {}
    for q in range(len(words) // 2, 0, -1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(min_words, 2 * q):
                least[at, end + q - at] = q
            at = end + 1
    return sorted((start, length, q) for (start, length), q in least.items())


def plain_collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=90), min_size=1, max_size=4), st.integers(1, 6))
def test_runs_over_few_words_equal_a_plain_search(texts, repeats):
    texts = [t * repeats for t in texts]
    words = np.array([w for t in texts for w in t], np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found, first = find_runs(words, text), 0
    expected = []
    for t in texts:
        expected += [(start + first, length, q) for start, length, q in plain_runs(t)]
        first += len(t)
    assert [tuple(r) for r in found.tolist()] == expected


def test_nested_and_long_periods_equal_a_plain_search():
    pick = random.Random(5)
    for size in (30, 100, 333):
        part = [pick.randrange(50) for _ in range(size)] + [7] * 13
        words = [1, 2, 3] + part * 3 + part[: size // 2] + [pick.randrange(9) for _ in range(100)] + [4, 5] * 20
        found = find_runs(np.array(words, np.uint64), np.zeros(len(words), np.int64))
        assert [tuple(r) for r in found.tolist()] == plain_runs(words)


def test_documents_with_odd_rows(spark):
    pick = random.Random(3)
    texts = ["a b " * 10, "a b " * 10, None, "", " \t\n", "x " * 11, "x " * 12, "Ab ab " * 6 + "ab Ab", "one two three",
             " ".join(pick.choice("abc") for _ in range(3000)), "  é\x1c é " * 9]
    rows = [(k if k != 1 else 0, t, "x", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row long")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "row", "n_words", "runs", "collapsed"}
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.row] or "")
        runs = plain_runs(words)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == plain_collapse(words, runs)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_very_long_texts_take_few_steps():
    same, text = np.zeros(300_000, np.uint64), np.zeros(300_000, np.int64)
    assert find_runs(same, text).tolist() == [[0, 300_000, 1]]
    words = np.tile(np.arange(100_000, dtype=np.uint64), 3)
    assert find_runs(words, text).tolist() == [[0, 300_000, 100_000]]
