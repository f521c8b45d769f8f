"""Token counts from the transducers exactly match the reference tokenizer."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import transducers
from loadcast.llm.token_counts import TokenCounter, parse_merge_rules, with_token_counts
from loadcast.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import to_multiset, generate_text, table


@pytest.fixture(scope="module")
def rules():
    return parse_merge_rules(read_tokenizer())


@pytest.fixture(scope="module")
def counter(rules):
    return TokenCounter(**rules)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=4, max_size=4), min_size=1, max_size=40
    )
)
def test_scan_matches_sequential_execution(transitions):
    expected = [0]
    for transition in transitions[:-1]:
        expected.append(transition[expected[-1]])
    assert transducers.compute_entry_states(np.array(transitions)).tolist() == expected


def test_counts_match_tokenizer_on_edge_case_texts(counter, tricky_texts, library_ids):
    expected = [len(library_ids(text)) for text in tricky_texts]
    assert counter.count(pa.array(tricky_texts)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text(max_size=300), max_size=4))
def test_counts_match_tokenizer_on_arbitrary_unicode(counter, library_ids, texts):
    expected = [len(library_ids(text)) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_counts_are_correct_when_state_table_is_full(rules, library_ids):
    merger = transducers.BpeMerger(rules["ranks"], rules["prefixes"], max_states=10)
    for seed in range(3):
        text = generate_text(random.Random(seed), 300)
        data = np.frombuffer(text.encode(), np.uint8)
        starts = transducers.PreTokenizer().piece_starts(data)
        assert merger.count(data, starts, np.array([0, len(data)])) == [
            len(library_ids(text))
        ]


def test_edge_case_rows(spark, library_ids):
    rows = [(1, None), (2, ""), (None, "née <|endoftext|>"), (3, "twice"), (3, "twice")]
    rows.append((4, generate_text(random.Random(7), 450_000)))
    counts_df = with_token_counts(table(spark, rows).selectExpr("*", "'x' AS n_bytes"))
    expected = [
        (n, len((text or "").encode()), len(library_ids(text))) for n, text in rows
    ]
    assert to_multiset(counts_df.drop("text").collect()) == to_multiset(expected)
    assert with_token_counts(table(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer():
    lowercase_config = json.loads(read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level BPE"):
        parse_merge_rules(json.dumps(lowercase_config))
