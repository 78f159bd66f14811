"""Address parts of any length, and vocabularies that keep letter case."""

from __future__ import annotations

import os

from plaudit.llm import packing, personal_data


def test_an_address_part_may_have_any_number_of_zeros():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3.256 and 0.0.0.000"
    assert [(a, b) for kind, a, b in personal_data.clear_spans(text) if kind == 1] == [(0, 5007), (len(text) - 9, len(text))]


def test_both_kinds_of_vocabulary_give_the_ids_of_direct_encoding():
    from tokenizers import Tokenizer

    texts = ["", "One TWO  two.", " \x01 x\x01y", "Éclair éclair, don't 12a!", "a b\tc\n"]
    for name, by_words in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder, direct = packing.WordEncoder(path), Tokenizer.from_file(path)
        assert encoder.by_words == by_words
        assert [x.tolist() for x in encoder.encode(texts)] == [direct.encode(t, add_special_tokens=False).ids for t in texts]
