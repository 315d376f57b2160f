"""Token ids of whole texts by a public tokenizer file, several times faster than text by text.

The tokenizer used here drops white space and never joins characters across it, so a text's ids
are its words' ids in order. Words repeat, so each task process keeps the ids of those it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

#: Words kept by a task process, and the text bytes it looks up at a time. Both only bound memory.
CACHED_WORDS = 800_000
CHUNK_BYTES = 2_000_000
CACHED_MARKS = 10_000
#: Marks that the tokenizer splits from the letters before them.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


def word_tokenizer_path() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(path: str) -> str:
    """A tokenizer file's contents, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordIds:
    """Looks up the ids of texts word by word; ids are little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._encode, self._encode_fast = tokenizer.encode, tokenizer.encode_batch_fast
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[at for token, at in vocabulary.items() if token.endswith("</w>")]] = True
        self._words: dict[bytes, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self, cores: list[str]) -> None:
        """Keep the ids of words made of letters only, each one piece to the tokenizer."""
        if not cores:
            return
        # The fast way leaves out which word a token belongs to, but tokens that end a word are marked as such.
        found = np.array(self._encode_fast([" ".join(cores)], add_special_tokens=False)[0].ids, "<u4")
        ends, ids = (np.flatnonzero(self._ends_word[found]) + 1) * 4, found.tobytes()
        if len(ends) != len(cores):
            # A letter that the tokenizer drops or takes for a mark: word by word is always right.
            self._words.update((core.encode(), self._ids(core)) for core in cores)
            return
        start = 0
        for core, end in zip(cores, ends.tolist(), strict=True):
            self._words[core.encode()] = ids[start:end]
            start = end

    def _learn(self, words: set[bytes]) -> None:
        """Keep the ids of new words; letters and the marks after them are looked up apart."""
        known, letters, tailed = self._words, set(), []
        for word in words:
            if word.isalpha():
                # Letters from A to Z only, the most common case.
                key = word.lower()
                if key not in known:
                    letters.add(key.decode())
                if key != word:
                    tailed.append((word, key, ""))
                continue
            text = word.decode()
            core = text.rstrip(MARKS)
            if core.isalpha() and core.lower().isalpha():
                if core.isascii():
                    core = core.lower()
                key = core.encode()
                if key not in known:
                    letters.add(core)
                if key != word:
                    tailed.append((word, key, text[len(core) :]))
            else:
                known[word] = self._ids(text)
        self._learn_letters(list(letters))
        for word, key, mark in tailed:
            if mark not in self._marks:
                if len(self._marks) >= CACHED_MARKS:
                    self._marks = {"": b""}
                self._marks[mark] = self._ids(mark)
            known[word] = known[key] + self._marks[mark]

    def texts_ids(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Each text's ids, in order."""
        chunk: list[list[bytes]] = []
        size = 0
        for text in texts:
            chunk.append(text.split())
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from self._chunk_ids(chunk)
                chunk, size = [], 0
        yield from self._chunk_ids(chunk)

    def _chunk_ids(self, chunk: list[list[bytes]]) -> Iterator[bytes]:
        if len(self._words) >= CACHED_WORDS:
            self._words.clear()
        self._learn(set(chain.from_iterable(chunk)).difference(self._words))
        for words in chunk:
            yield b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The task process's word table for a tokenizer, kept from one task to the next."""
    return WordIds(tokenizer_json)
