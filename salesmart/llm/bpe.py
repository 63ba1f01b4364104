"""Fast exact tokenization inside Spark tasks.

Byte-pair encoding never merges across a word boundary, and running text repeats its
words. So each distinct word is encoded once per worker, and a document is the
concatenation of its words' ids. The result is what the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

_MARKS = ".,;:!?*#$%&|()\"'"
_LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_only_letters = re.compile(f"[{_LETTERS}]+").fullmatch


def _letter_forms(tokenizer, start: str) -> tuple[str, dict[int, str]] | None:
    """How the tokenizer's model sees a word of letters after ``start``: what comes first, and each letter's form.

    None if such a word isn't always one piece, made letter by letter.
    """
    normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def pieces(word: str) -> list[str]:
        text = normalizer.normalize_str(start + word) if normalizer else start + word
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    head = "".join(pieces("a")).removesuffix("a")
    forms = {ord(c): "".join(pieces(c)).removeprefix(head) for c in _LETTERS}
    probes = [_LETTERS, _LETTERS[::-1], *[x + c + x for c in _LETTERS for x in "aA"]]
    return (head, forms) if all(pieces(p) == [head + p.translate(forms)] for p in probes) else None


class _WordIds(dict):
    """Words after ``start`` with their little-endian 32-bit ids, which are found when a word is first asked for.

    Marks at a word's end and what follows a line feed are looked up in ``ends``, the table of texts' first words. When ``limit`` words are held, they become the older half, from
    which words in use return.
    """

    def __init__(self, tokenizer, start: str, limit: int, ends: _WordIds | None = None):
        self.tokenizer, self.start, self.limit, self.older = tokenizer, start, limit, {}
        self.ends = self if ends is None else ends
        self.model, self.forms = tokenizer.model, _letter_forms(tokenizer, start)
        self.feed = _encode(tokenizer, "\n")
        self.feeds_part = _encode(tokenizer, "a.\nb\n'c") == self.feed.join(_encode(tokenizer, x) for x in ("a.", "b", "'c"))

    def make_room(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self.older.get(word) or self._find(word)
        return ids

    def _find(self, word: str) -> bytes | None:
        if self.forms and _only_letters(word):  # straight from the model, which sees the word whole
            head, forms = self.forms
            return _as_bytes([token.id for token in self.model.tokenize(head + word.translate(forms))])
        # A space beside other white space belongs to a longer run, which only the whole text shows.
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        line, feed, others = word.partition("\n")
        if feed and self.feeds_part and not line[-1].isspace() and not others[0].isspace():
            return self[line] + self.feed + self.ends[others]
        # Marks after a letter are always separate tokens, so the word is encoded without them.
        bare = word.rstrip(_MARKS)
        if bare != word and bare[-1:].isalpha():
            return self[bare] + self.ends[word[len(bare):]]
        return _encode(self.tokenizer, self.start + word)


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if _NATIVE else np.array(ids, "<u4").tobytes()


_NATIVE = array("I", [1]).tobytes() == b"\1\0\0\0"


def _encode(tokenizer, text: str) -> bytes:
    return _as_bytes(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


class WordTokenizer:
    """A ``tokenizers`` file applied without adding special tokens, with word-level reuse.

    Texts whose words can't be told apart safely (runs of white space, word starts that
    join a preceding mark, strings of added tokens) are encoded as a whole, so ids always equal those of the
    tokenizer. As there, the string of a special token inside a text becomes that token; with ``special_as_text`` it
    is ordinary text.
    """

    def __init__(self, path: str, limit: int = 600_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (special_as_text and t.special)]
        self.first = _WordIds(self.tokenizer, "", limit // 4)
        self.later = _WordIds(self.tokenizer, " ", limit, self.first)

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null gives none."""
        self.first.make_room()
        self.later.make_room()
        return [self._encode_text(text) if text else b"" for text in texts]

    def _encode_text(self, text: str) -> bytes:
        if not any(a in text for a in self.added):
            first, *later = text.split(" ")
            try:
                return b"".join([self.first[first], *map(self.later.__getitem__, later)])
            except TypeError:  # a word without ids of its own
                pass
        return _encode(self.tokenizer, text)


@lru_cache(maxsize=2)
def word_tokenizer(path: str, limit: int = 600_000) -> WordTokenizer:
    """One tokenizer per file, limit of held words and Python worker, kept between tasks."""
    return WordTokenizer(path, limit)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
