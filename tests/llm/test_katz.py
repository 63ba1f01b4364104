from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from salesmart.llm import katz, word_arrays


def spaced_words(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


class PlainModel:
    """Katz backoff by plain loops over words."""

    def __init__(self, texts: list[list], order: int):
        self.counts = [Counter() for _ in range(order + 1)]
        for words in texts:
            for n in range(1, order + 1):
                self.counts[n].update(grams(words, n))
        self.total, self.distinct = sum(self.counts[1].values()), len(self.counts[1])
        self.factors = [katz.good_turing(Counter(c.values())) for c in self.counts]
        self.next = defaultdict(list)
        for n in range(2, order + 1):
            for g in self.counts[n]:
                self.next[g[:-1]].append(g[-1])

    def kept(self, g: tuple) -> float:
        count = self.counts[len(g)][g]
        return count * self.factors[len(g)].get(count, 1)

    def probability(self, g: tuple) -> float:
        if len(g) == 1:
            return (self.counts[1][g] + 0.1) / (self.total + 0.1 * (self.distinct + 1))
        history = g[:-1]
        if history not in self.next:
            return self.probability(g[1:])
        seen = [(*history, w) for w in self.next[history]]
        total, kept = sum(self.counts[len(g)][s] for s in seen), sum(map(self.kept, seen))
        share = min(kept, total - 0.5) / total
        if g in self.counts[len(g)]:
            return self.kept(g) * share / kept
        return (1 - share) / (1 - sum(self.probability(s[1:]) for s in seen)) * self.probability(g[1:])


def grams(words: list, n: int) -> list[tuple]:
    padded = [None] * (n - 1) + words
    return [tuple(padded[k: k + n]) for k in range(len(words))]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_loops(spark, odd_texts, order):
    more = spark.createDataFrame([(20, "the quick dog runs over the lazy fox. the quick brown dog", "x"), (21, "unheard of", "x"),
                                  (22, "and runs far away and runs far from here", "x")], odd_texts.schema)
    docs, held_out = odd_texts.unionByName(more), (7, 20, 21)
    found = katz.score_texts(docs, F.coalesce(~F.col("doc_id").isin(*held_out), F.lit(True)), order).collect()
    texts = [(r.doc_id, [*spaced_words(r.text), None]) for r in docs.collect()]
    model = PlainModel([words for doc_id, words in texts if doc_id not in held_out], order)
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(texts) == len(by_id)
    for doc_id, words in texts:
        row = by_id[doc_id]
        known = sum((w,) in model.counts[1] for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), known, model.total)
        assert isclose(row.base_score, sum(log10(model.probability((w,))) for w in words), rel_tol=1e-9)
        assert isclose(row.score, sum(log10(model.probability(g)) for g in grams(words, order)), rel_tol=1e-9)


def test_every_history_sums_to_one():
    texts = ["a b a c", "a b b", "c a b a b", "b", "a b a b a b a b a b a b d"]
    model = PlainModel([[*spaced_words(t), None] for t in texts], 3)
    words = [*(w for w, in model.counts[1]), "unknown"]
    for history in model.next:
        assert isclose(sum(model.probability((*history, w)) for w in words), 1, rel_tol=1e-9)


def test_an_empty_table_gives_no_rows(odd_texts):
    assert not katz.score_texts(odd_texts.limit(0), F.lit(True)).collect()


def test_texts_are_stored_and_moved_in_few_bytes_a_word():
    pick = np.random.default_rng(2)
    words = np.minimum(pick.zipf(1.2, (3, 50_000)), 400_000)
    places = np.concatenate([np.repeat(np.arange(100), 500)[None], np.zeros((1, 50_000), np.int64), words])
    packed = word_arrays.pack(places)
    assert len(packed) < 8 * 50_000
    assert (word_arrays.unpack(packed, 5, 50_000) == places).all()


@pytest.mark.parametrize("order", [2, 3])
def test_scores_do_not_depend_on_how_places_are_dealt(spark, odd_texts, monkeypatch, order):
    """Few words with numbers and small buckets, so that places learn counts later and frequent words' places are split."""
    train = F.coalesce(F.col("doc_id") != 7, F.lit(True))
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    whole = sorted(katz.score_texts(odd_texts, train, order).select(columns).collect(), key=str)
    monkeypatch.setattr(katz, "NUMBERED", 4)
    monkeypatch.setattr(katz, "BUCKET", 100)
    dealt = sorted(katz.score_texts(odd_texts, train, order).select(columns).collect(), key=str)
    assert [r[:3] for r in whole] == [r[:3] for r in dealt]
    assert all(isclose(x, y, rel_tol=1e-9) for a, b in zip(whole, dealt) for x, y in zip(a[3:], b[3:]))


def test_keys_that_begin_alike_are_sorted():
    keys = np.array([5, 3, 5, 4, 3, 1 << 40, 4], np.uint64)
    assert (word_arrays.sorted_order(keys) == np.argsort(keys, kind="stable")).all()
