"""Fast encoding of many texts with a byte-level ``tokenizers`` vocabulary that
drops white space and encodes words on their own."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

#: Words, and stems of words, whose ids a Python worker remembers: some 100 MB.
REMEMBERED = 300_000
#: Marks that no rule joins to the letters before them.
_MARKS = ".,;:!?*#$%&)"


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it
    is visible in Latin-1, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


_LETTERS = dict(enumerate(_byte_letters()))


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes word by word and remembers the ids of words seen before.

    Most new words differ from known ones in capitals or in marks at their end,
    which are tokens of their own, so stems are remembered too.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        self._words: dict[str, bytes] = {}
        self._stems: dict[str, bytes] = {"": b""}

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _stem(self, stem: str) -> bytes:
        found = self._stems.get(stem)
        if found is None:
            if stem.isalpha():  # one word for the model, so nothing needs to be split
                written = stem if stem.isascii() else stem.encode().decode("latin-1").translate(_LETTERS)
                found = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(written)])
            else:
                found = self._plain(stem)
            if len(self._stems) < REMEMBERED:
                self._stems[stem] = found
        return found

    def _new(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem.isascii() and stem.isalpha():
            found = self._stem(stem.lower()) + self._stem(word[len(stem) :])
        elif stem.isalpha() and unicodedata.is_normalized("NFC", stem):
            found = self._stem("".join([c.lower() for c in stem])) + self._stem(word[len(stem) :])
        else:
            found = self._plain(word)
        if len(self._words) < REMEMBERED:
            self._words[word] = found
        return found

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null is empty."""
        known, new, out = self._words.get, self._new, []
        for text in texts:
            words = text.replace("\n", " ").split(" ") if text else []
            ids = list(map(known, words))
            if None in ids:
                ids = [new(w) if i is None else i for w, i in zip(words, ids)]
            out.append(b"".join(ids))
        return out


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)
