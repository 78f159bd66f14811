"""Passwords, tokens and keys in texts.  All of them are made up for the test."""

from __future__ import annotations

import random

from plaudit.llm import personal_data

STATEMENTS = ['auth_token = "{}"', "export SERVICE_KEY={} && run", "my password: {}, do not tell", "client_secret='{}';"]
HARMLESS = ["commit {} fixed it", "The file {} is large.", "width=100 height=20 depth=3000", "on 1999-12-31 at 10:30 in room B12, version 1.2.3"]


def _found(texts):
    return [[(personal_data.KINDS[k], t[a:b]) for k, a, b in spans]
            for t, spans in zip(texts, personal_data.find_in(texts, personal_data.trained_tagger()))]


def test_most_secrets_are_found_whole_and_other_codes_left_alone():
    rng = random.Random(5)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n)) + "a1"
    secrets = [code(rng.choice([22, 30, 38, 62])) for _ in range(200)]
    texts = ["It was late when they wrote " + STATEMENTS[k % 4].format(s) for k, s in enumerate(secrets)]
    whole = sum(found == [("secret", s)] for found, s in zip(_found(texts), secrets))
    assert whole >= 180
    others = ["It was late when they wrote " + HARMLESS[k % 4].format(code(38)) for k in range(200)]
    assert sum(map(bool, _found(others))) <= 10


def test_a_very_long_code_is_one_span_at_most():
    text = 'key = "' + "a1b2" * 50_000 + '"'
    assert len(_found([text])[0]) <= 1
