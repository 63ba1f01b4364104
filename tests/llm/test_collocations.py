import random
import re
from collections import Counter

import pytest

from salesmart.llm import collocations


def plain_collocations(rows, top, least, max_words=5):
    """The same list by counting every phrase."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] == a}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -score)
                  for k, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


def made_up_rows(seed):
    """Random word sequences, made up for the test, with odd rows, fixed phrases and repeated texts."""
    pick = random.Random(seed)
    words = [f"w{k}" for k in range(40)] + ["É", "the", "The", "of", "longer-than-eight-bytes"]
    fixed = ["one two three four five six", "alpha  beta\tgamma", "the of", "rare Phrase here"]
    rows = []
    for _ in range(400):
        parts = [pick.choice(fixed) if pick.random() < 0.15 else words[int(pick.paretovariate(0.7)) % len(words)] for _ in range(30)]
        rows.append((pick.choice(["en", "en", "de", None]), "".join(p + pick.choice([" ", " ", " ", "  ", ", ", "\n"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("xx", "too few"), (None, " .,! "), *rows[:30], ("", "no name")]


@pytest.mark.parametrize("seed, top, first, held", [(1, 10, 2, 1 << 21), (2, 2000, 32, 500), (3, 3, 1, 1 << 21)])
def test_lists_equal_a_plain_count(spark, monkeypatch, seed, top, first, held):
    monkeypatch.setattr(collocations, "FIRST_LIMIT", first)
    monkeypatch.setattr(collocations, "HELD", held)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase long").repartition(3)
    found = collocations.find_collocations(docs, top=top, least=10)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, top, 10)


def test_empty_tables_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
