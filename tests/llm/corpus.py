"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from loadcast.storage.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vä".split()


def table(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    return create_small_dataframe(spark, rows, schema).repartition(num_partitions)


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, converting arrays to tuples."""
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def is_similar(left: set, right: set, threshold_pct: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
