"""Fixtures for the corpus tests: a reference tokenizer and edge-case texts."""

import random

import pytest
from tokenizers import Tokenizer

from loadcast.llm.tokenizer_files import read_tokenizer

# Synthetic fragments that exercise edge cases in the pre-tokenization regex.
TEXT_FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd ' 'r 'l 'S a e l the A é ſ 中文 😀 12 ٣ ² ! -- <| <|endoftext|>".split(),
    *[" ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x85", "\x1c", "\x00", "́"],
]


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tricky_texts() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)
    ]
    long_pretokens = [
        "a" * 5001,
        "ab" * 999,
        "=" * 700,
        " " * 900,
        "".join(rng.choices("acgt", k=9000)),
    ]
    return random_texts + long_pretokens
