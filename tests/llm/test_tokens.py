"""Token ids looked up word by word equal those of the tokenizer itself."""

from __future__ import annotations

from tokenizers import Tokenizer

from staylens.llm.tokens import WordIds, read_tokenizer, word_tokenizer_path


def test_words_of_letters_are_looked_up_without_their_places():
    tokenizer_json = read_tokenizer(word_tokenizer_path())
    own = Tokenizer.from_str(tokenizer_json)
    # Made-up words: different cases, letters outside ASCII, and marks after them.
    texts = ["Lodging LODGING xqzvw lodging", "été İstanbul ßx 日本 é", "rooms, rooms... (273) don't a,b ,"]
    words, slow = WordIds(tokenizer_json), []
    encode = words._encode
    words._encode = lambda text, **options: slow.append(text) or encode(text, **options)
    found = list(words.texts_ids(text.encode() for text in texts[:1]))
    assert not slow
    found += words.texts_ids(text.encode() for text in texts[1:])
    for text, ids in zip(texts, found, strict=True):
        assert ids == b"".join(at.to_bytes(4, "little") for at in own.encode(text, add_special_tokens=False).ids)
