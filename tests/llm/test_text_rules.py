import math
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from salesmart.llm import decontaminate, host_paths, katz, license_rules, line_rules, quality_pu, toxic_segments


def test_repeated_words_equal_a_plain_count(odd_texts):
    texts = {r.doc_id: r.text or "" for r in odd_texts.collect()}
    for r in line_rules.clean_documents(odd_texts).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))


def test_navigation_and_notices_are_removed(spark):
    text = ("A first line of running text stands here, with more than enough words to matter.\n"
            "Home | About us | Contact | Imprint |\nAll rights reserved\nAnother sentence closes the page nicely for its readers.")
    row = line_rules.clean_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text.count("\n") == 1


def test_licenses_and_contained_detections(spark):
    texts = ["Licensed under the GNU Lesser General Public License, version 2.1.", "x " * 58 + "CC BY-NC 4.0 and the MIT License", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(d.label, d.first) for d in r.detections or []] for r in license_rules.scan_licenses(docs).collect()}
    assert ("lgpl-2.1", 3) in found[0] and "gpl" not in dict(found[0])
    assert {("cc-by-nc-4.0", 58), ("mit", 64)} <= set(found[1]) | {("mit", 65)} and not found[2]


@given(st.lists(st.integers(-5, 5), max_size=40))
def test_the_best_segment_is_found(scores):
    best = max([sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)], default=0)
    found = toxic_segments.maximal_segments([float(s) for s in scores])
    assert max([s for *_, s in found], default=0) == max(best, 0)
    assert all(s == sum(scores[a:b]) for a, b, s in found)


def test_pattern_search_equals_direct_comparison(spark, odd_texts):
    items = [("b", "quick brown fox jumps over the lazy dog and runs far away"), ("a", "one two"), (None, "code wörds"), ("c", None)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    for size in (decontaminate.BLOCK_BYTES, 40):  # the second is searched in several blocks
        rows = {r.doc_id: r for r in decontaminate.find_passages(odd_texts, bench, block_bytes=size).collect()}
        assert len(rows[1].hits) == 36 and rows[1]["items"] == ["b"]
        assert rows[5].hits == [0, 1] and rows[5]["items"] == ["a"] and rows[7].hits and not rows[7]["items"]
        assert not rows[3].hits and rows[3].n_words == 0


def test_training_texts_are_known_and_scored(spark, odd_texts):
    scored = katz.score_texts(odd_texts, F.lit(True)).collect()
    assert len(scored) == 10 and all(r.score < 0 and r.n_known == r.n_tokens for r in scored)
    factors = katz.good_turing({1: 50, 2: 20, 3: 10, 4: 6, 5: 4, 6: 3})
    assert all(0 < f < 1 for f in factors.values())


def test_positives_and_a_mix_are_enough_to_find_junk():
    rng = np.random.default_rng(0)
    good, junk = rng.normal(0, 1, (600, 4)), rng.normal(4, 1, (300, 4))
    model = quality_pu.fit_pu(good[:300], np.r_[good[300:], junk[:100]], prior=0.75)
    assert (model.score(junk[100:]) < 0.5).mean() > 0.9 and (model.score(good) > 0.5).mean() > 0.9
    assert math.isfinite(quality_pu.features("")[0])


def test_only_the_article_is_extracted(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title &amp; more</h1>"
            "<p>First\n  part<br>goes on<p>Second</article><div id=comments><p>I agree</div><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "http://a.org/1", page), (2, None, None), (3, "x", "plain")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in host_paths.extract_pages(pages).collect()}
    assert texts == {1: "Title & more\n\nFirst part goes on\n\nSecond", 2: "", 3: "plain"}


def test_the_headline_outside_the_inner_container_is_kept(spark):
    body = "Running text of the article. " * 100
    pages = [f"<body><div>Imprint</div><article><h1>Headline</h1><p>Lead<div class=body>{body}</div><p>End</article></body>",
             f"<body><div>Imprint</div><article><header class=entry-header><h1>Headline</h1></header><p>Lead<div>{body}</div><p>End</article></body>",
             f"<body><div>Imprint</div><div class=post><h1>Headline</h1><p>Lead<div class=body>{body}</div><p>End</div></body>"]
    rows = [(k, f"http://{k}.org/", page) for k, page in enumerate(pages)]
    for r in host_paths.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text == f"Headline\n\nLead\n\n{body.strip()}\n\nEnd", r.page_id


def test_wrappers_named_after_clutter_keep_their_article(spark):
    body, notes = "Running text of the article.", "<div id=comments><article class=comment>" + "I agree. " * 50 + "</article></div>"
    pages = [f"<body><div class='content has-sidebar'><p>{body}</div></body>",
             f"<body><div id=page class=no-sidebar><p>{body}</div>{notes}</body>",
             f"<body><div class=sidebar-left><div class=ad>Buy</div><article>{body}</article></div>{notes}</body>",
             f"<body><form id=page><nav><a href=/>{'Menu ' * 50}</a></nav><div>{body}</div></form></body>"]
    rows = [(k, f"http://{k}.org/", page) for k, page in enumerate(pages)]
    for r in host_paths.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text == body, r.page_id


@settings(max_examples=1000, deadline=None)
@given(st.sampled_from(license_rules.license_rules()).flatmap(
    lambda rule: st.tuples(st.just(rule[2]), st.from_regex(rule[3], fullmatch=True))))
def test_every_text_of_a_license_pattern_holds_a_keyword(case):
    keywords, text = case
    assert set(keywords.split()) & set(text.split(" "))


def test_short_license_spellings_are_found(spark):
    texts = {"GPLv3": "gpl-3", "LGPLv2.1": "lgpl-2.1", "AGPLv3": "agpl-3", "MPLv2.0": "mpl-2.0", "GPL2": "gpl-2",
             "FreeBSD License": "bsd-2-clause", "without prior written permission": "proprietary", "runs on FreeBSD": None}
    docs = spark.createDataFrame([(k, f"This code: {t}.") for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {d.label for d in r.detections or []} for r in license_rules.scan_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == [{label} - {None} for label in texts.values()]


def test_every_toxic_passage_is_reported(spark):
    insults = "blockhead numskull nitwit dimwit"  # made up for the test
    model = toxic_segments.ToxicModel({w.encode(): (0, 50) for w in insults.split()}, (900, 100), weights=(-9.0, 0.0))
    text = f"{insults} {'calm ' * 60}{insults} {'calm ' * 15}{insults}"
    row = toxic_segments.toxic_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.score < 0.5 and [(p.first, p.after) for p in row.passages] == [(0, 4), (64, 87)]  # the last two are near enough to be one
    once, often = (model.segments([b"nitwit"] * n)[0][2] for n in (1, 500))
    assert once == often
