"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from staylens.llm import spellings


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(longer[:at] + longer[at + 1 :] == shorter for at in range(len(longer)))


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcé"), 6 + at % 2)) for at in range(60)]
    words += ["Tellers", "tellers", "teller", "seller", "sellers", "ÉCLAIRS", "éclairs", "x" * 6000, "x" * 6001]
    texts = [" ".join(random.choice(words, 80, p=np.arange(1, 70) ** 3 / (np.arange(1, 70) ** 3).sum())) for _ in range(30)]
    return [*texts, texts[0], "", None, "日本 1teller2seller3 \x00tellers\U0001f600tellers", "teller " * 500, "chainaa " * 3 + "chainab " * 8 + "chainbb " * 40]


@pytest.mark.parametrize("blocks", [spellings.FILTER_BLOCKS, 5])
def test_variants_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spellings, "FILTER_BLOCKS", blocks)
    texts = made_up_texts()
    lower = {ord(letter): letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 3}
    near = {word: sorted((other for other in counts if one_edit_apart(word, other)), key=lambda other: (-counts[other], other)) for word in counts}
    form = {word: others[0] for word, others in near.items() if others and counts[others[0]] >= 2 * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spellings.group_spellings(spark.createDataFrame([(text, "clash") for text in texts], "text string, word string"), 6, 3, 2)
    expected = {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}
    assert {tuple(row) for row in found.collect()} == expected
    assert any(root(word) != form[word] for word in form)


def test_no_texts(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "text string")).count() == 0
