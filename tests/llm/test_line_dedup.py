"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from loadcast.llm import jobs
from loadcast.llm.line_dedup import remove_similar_lines
from loadcast.llm.support import tables
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    is_similar,
    generate_text,
    table,
    words,
)


def brute_force_dedup(rows, threshold_pct=80):
    seen_token_sets, results = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for i, line in enumerate(lines):
            tokens = set(words(line))
            if any(
                is_similar(tokens, other, threshold_pct) for other in seen_token_sets
            ):
                removed.append(i)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, deduped_text, len(lines), removed))
    return results


@pytest.mark.parametrize(("percent", "block_lines"), [(80, 2048), (80, 5), (50, 20)])
def test_removes_near_duplicates_and_keeps_first_occurrence(
    spark, percent, block_lines
):
    rng = random.Random(percent + block_lines)
    lines = [
        " ".join(rng.choices("abcdefghij", k=rng.randrange(12))) for _ in range(300)
    ]
    for num_words in (10, 30, 95, 190, 420):
        base_text = generate_text(rng, num_words)
        variants = (
            replace_random_words(rng, base_text, rng.randint(0, num_words // 6)).split()
            for _ in range(40)
        )
        lines += [
            " ".join(variant[rng.randint(0, num_words // 8) :]) for variant in variants
        ]
    rng.shuffle(lines)
    rows = [(n - 20, "\n".join(lines[n::50])) for n in range(50)]
    result_df = remove_similar_lines(table(spark, rows), percent / 100, block_lines)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_dedup(rows, percent)
    )


def test_edge_cases_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    numbers = [str(number) for number in range(30_000)]
    long_line = " ".join(numbers)
    many_lines = "\n".join(numbers)
    cases = [
        (1, None, None, 0, []),
        (2, "", "", 1, []),
        (3, "a b c d\n\n \r\nD c b A\r\n", "a b c d\n\n \r\n", 5, [3]),
        (4, "a b c d e\na b c", "a b c", 2, [0]),
        (5, "a b c d e f", "", 1, [0]),
        *[(6, "twice\na b c", "twice", 2, [1])] * 2,
        (6, "other text", "other text", 1, []),
        (None, "a b c\na b c", "a b c\na b c", 2, []),
        (7, f"{long_line}\n{long_line} more", long_line, 2, [1]),
        (8, f"{many_lines}\n17", many_lines, 30_001, [30_000]),
    ]
    docs_df = table(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'x' AS n_lines", "1 AS numbers"
    )
    result_df = remove_similar_lines(docs_df).drop("numbers")
    assert to_multiset(result_df.collect()) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_table(spark):
    result_df = remove_similar_lines(table(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "n_lines", "removed_lines"]
        and result_df.isEmpty()
    )


def test_job_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*result, len(removed)) for *result, removed in brute_force_dedup(rows)]
    assert sorted(jobs.deduplicate_lines(spark, small_dir).collect()) == expected
