"""Text operators against plain loops, on long inputs and on empty tables."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from salesmart.llm import (
    decontaminate, host_paths, license_rules, line_rules, packing, quality_pu, shingle_join, token_file, toxic_segments,
)
from salesmart.llm.bpe import tokenizer_file


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def texts_to_rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_measures_of_lines_and_words(spark, odd_texts):
    more = texts_to_rows(spark, ["a # b\n\n a # b\na # b\n<<x>> 5 %\n \na # b ", "é" * 9 + " | wide\r\nwide\r\nwide", "#$%\n#$%"])
    docs = odd_texts.select("doc_id", "text").unionByName(more.withColumn("doc_id", F.col("doc_id") + 100))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = line_rules.clean_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_headings_stay_and_long_runs_of_marks_are_quick(spark):
    sentence = "This line of running text has more than enough words to count as one."
    headings = f"Introduction\n{sentence}\nChapter 3\n{sentence}"
    docs = texts_to_rows(spark, [headings, "#" * 1_000_000, "word " * 200_000, "one two three four five six seven eight"])
    started = time.monotonic()
    rows = {r.doc_id: r for r in line_rules.clean_documents(docs).collect()}
    assert time.monotonic() - started < 60
    assert rows[0].clean_text == headings and rows[1].n_symbols == 1_000_000 and rows[3].clean_text == ""


def test_places_of_license_phrases(spark, odd_texts):
    texts = ["CC-BY cc by, cc: by. All rights\nreserved; all rights all rights reserved", "GNU General Public License general public licenses",
             "İcc by", None, "", "acc by cc bye", "cc cc by"]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for r in license_rules.scan_licenses(texts_to_rows(spark, texts)).collect():
        words = plain_words(texts[r.doc_id])
        assert r.n_words == len(words)
        for label, phrase in phrases.items():
            assert r.places[label] == [k for k in range(len(words)) if words[k: k + len(phrase)] == phrase]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=8), max_size=5), st.lists(st.sampled_from("abcd"), max_size=30))
def test_every_pattern_is_found(items, words):
    texts = [(str(k), " ".join(item)) for k, item in enumerate(items)]
    found = {(start, s.length, owner) for s in decontaminate.pattern_sets(texts, window=3)
             for start, owners in s.search([w.encode() for w in words]) for owner in owners}
    expected = set()
    for k, item in enumerate(items):
        size = min(len(item), 3)
        windows = {tuple(item[a: a + size]) for a in range(len(item) - size + 1)} if item else set()
        expected |= {(a, size, str(k)) for a in range(len(words) - size + 1) if tuple(words[a: a + size]) in windows}
    assert found == expected


def test_pages_of_a_host_vote_together(spark):
    """One page has more text in a box than in its article; the other pages of its host tell which is which."""
    article, box = "Running text of the article. " * 20, "Text of a box that all pages have. "
    pages = [(k, "http://a.org/x", f"<body><div class=box1>{box * (200 if k == 0 else 1)}</div><div class=post{k}>{article}</div></body>")
             for k in range(30)]
    pages.append((99, "http://b.org/x", f"<body><div class=box1>{box * 200}</div><div class=post>{article}</div></body>"))
    found = {r.page_id: r.text for r in host_paths.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{k: article.strip() for k in range(30)}, 99: (box * 200).strip()}


def test_white_space_of_any_kind_is_joined():
    assert host_paths.article_text("<p>&emsp;a&nbsp;　 b&emsp;&ensp;c d </p>", None) == "a b c d"


@pytest.mark.parametrize("page, text", [
    ("<a " * 100_000, ""), ("<div>" * 100_000 + "x", "x"), ("".join(f"<div class={'ab'[k % 2]}>" for k in range(100_000)) + "x", "x"),
    ("<nav>" * 100_000 + "x" + "</p>" * 100_000, "x"), ('<a "' * 100_000, ""), ("<!" * 100_000, ""), ("<script " * 100_000, ""),
    ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A")])
def test_broken_pages_take_linear_time(page, text):
    started = time.monotonic()
    assert host_paths.article_text(page, None) == text
    assert time.monotonic() - started < 20


def test_empty_tables_give_no_rows(spark, scratch):
    docs = texts_to_rows(spark, [""]).limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    token_file.write_token_files(docs, scratch + "/none", tokenizer_file("word_bpe_49k.json"))
    results = [
        token_file.read_token_files(spark, scratch + "/none"), line_rules.clean_documents(docs), license_rules.scan_licenses(docs),
        toxic_segments.drop_toxic(docs, toxic_segments.fit_toxic(docs, marks)), shingle_join.near_copies(docs),
        shingle_join.keep_one_of_each(docs), quality_pu.keep_quality(docs, quality_pu.fit_quality(docs, marks)),
        packing.pack(docs, tokenizer_file("byte_bpe_50k.json")), decontaminate.find_passages(docs, bench),
        host_paths.extract_pages(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
