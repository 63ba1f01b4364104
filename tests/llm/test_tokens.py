import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from salesmart.llm import packing, token_file
from salesmart.llm.bpe import WordTokenizer, tokenizer_file
from tokenizers import Tokenizer

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=300), st.integers(0, 300))
def test_ids_survive_coding(values, cut):
    cut = min(cut, len(values))
    ids, sizes = np.array(values, np.uint32), [x for x in (cut, len(values) - cut) if x]
    words, _, _ = token_file.encode_ids(ids, sizes)
    assert (token_file.decode_ids(words) == ids).all()


@pytest.mark.parametrize("name", NAMES)
def test_word_tokenizer_equals_the_whole_text_tokenizer(name):
    texts = ["", "  a  b", "\n\nx \n y", "it's 's 'S don't. 're", " lead", "trail ", "x'. 's' a's.", "<|endoftext|> x", "a<|endoftext|>b c <|endoftext|>",
             "1,234.5 (x) \"y\".", "ΣΑΣ ΣΑΣ.", "a b  c", "é ́x", "... a. . b,,c",
             "one.\nTwo\n's three\r\nfour\n\nfive x\n\u0301y\n1", "x one.\nTwo.\n...\n'll a\n\tb c\n(d) e,\n\nf"]
    plain = Tokenizer.from_file(tokenizer_file(name))
    for special_as_text in (False, True):
        coder = WordTokenizer(tokenizer_file(name), limit=5, special_as_text=special_as_text)
        plain.encode_special_tokens = special_as_text
        whole = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
        for _ in range(3):
            assert coder.encode_batch(texts) == whole


@pytest.mark.parametrize("name", NAMES)
def test_words_of_letters_skip_the_steps_that_split_texts(name):
    text = "Naïve ÉTÉ straße and ÿ don t camelCase Words again, ÀÖØöøÿ"
    whole = Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids
    coder = WordTokenizer(tokenizer_file(name))
    assert np.frombuffer(coder.encode_batch([text])[0], "<u4").tolist() == whole
    coder = WordTokenizer(tokenizer_file(name))
    coder.encode_batch(["x ,"])
    coder.encode_batch([", x"])
    for part in (coder, coder.first, coder.later):
        part.tokenizer = None
    assert np.frombuffer(coder.encode_batch([text])[0], "<u4").tolist() == whole


def test_token_files_give_back_every_document(spark, odd_texts, scratch):
    path, file = scratch + "/tokens", tokenizer_file(NAMES[0])
    token_file.write_token_files(odd_texts, path, file)
    rows = sorted(token_file.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 9, 10]
    coder, texts = WordTokenizer(file), {r.doc_id: r.text for r in odd_texts.collect()}
    start = 0
    for r in rows:
        assert r.start == start and bytes(r.ids)[:-4] == coder.encode_batch([texts[r.doc_id]])[0]
        start += r.n_tokens


def test_packing_places_each_id_once_without_gaps(odd_texts):
    rows = packing.pack(odd_texts, tokenizer_file(NAMES[1]), size=64, windows=3).collect()
    tokenizer, texts = Tokenizer.from_file(tokenizer_file(NAMES[1])), {r.doc_id: r.text for r in odd_texts.collect()}
    for doc_id, text in texts.items():
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    for pieces in sequences.values():
        total = sum(n for _, n in pieces)
        assert total & (total - 1) == 0 and total <= 64
    # Documents of equal id and length would mix here; the made-up ones have none.
    for (_, tokens), pieces in documents.items():
        assert sum(n for _, n in pieces) == tokens
    for pieces in [*sequences.values(), *documents.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
    assert len(documents) == 10


def test_few_held_words_pack_the_same_ids(odd_texts):
    few, many = (packing.pack(odd_texts, tokenizer_file(NAMES[1]), 64, **held).drop("sequence_id", "offset") for held in ({"held_words": 2}, {}))
    assert sorted(map(tuple, few.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
