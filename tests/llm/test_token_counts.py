import os
import random

import pytest

from data_folders import data_dir
from salesmart.llm import token_counts
from salesmart.llm.bpe import tokenizer_file

FILE = "word_bpe_49k.json"


def whole_text_tokens(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def odd_texts():
    pick = random.Random(1)
    marks = [" ", "  ", "\n", "\t", "'s", "'LL", "é", "é", "İ", "Σ", " ", "\x1c", "\x85", " ", "123", "...", "<|endoftext|>",
             "<|startoftext|>", "word", "Übergröße", "漢字", "😀", "́", "\0"]
    mixed = ["".join(pick.choices(marks, k=pick.randrange(60))) for _ in range(300)]
    return [None, "", " \n", "same text", "same text", "x" * 5000 + " " + "y z " * 4000, *mixed]


@pytest.mark.parametrize("frequent", [0, 5, 200_000])
def test_counts_equal_those_of_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT_WORDS", frequent)
    texts = odd_texts()
    docs = spark.createDataFrame([(k if k != 4 else None, t, k) for k, t in enumerate(texts)], "number long, text string, rest long")
    found = sorted(token_counts.count_tokens(docs, tokenizer_file(FILE)).collect(), key=lambda r: r.rest)
    assert [r.n_tokens for r in found] == whole_text_tokens(texts)
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]
    assert found[4].number is None and found[3].number == 3


def test_documents_and_empty_tables(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    found = token_counts.document_tokens(spark, folder).collect()
    assert [r.n_tokens for r in found] == whole_text_tokens([texts[r.doc_id] for r in found]) and len(found) == len(texts)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, tokenizer_file(FILE)).count() == 0


def test_a_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"))
