"""Test contamination detection against a brute-force n-gram search."""

import random

import duckdb
import pytest

from loadcast.llm import decontamination, jobs
from loadcast.llm.support import tables
from tests.llm.corpus import to_multiset, generate_text, table, words

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def search(text, items):
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    tokens = words(text, WORD_PATTERN)
    positions = set()
    item_ids = set()
    for item_id, item in items:
        item = words(item, WORD_PATTERN)
        n = min(len(item), 10)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        for i in range(len(tokens)):
            if tuple(tokens[i : i + n]) in ngrams:
                positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(tokens), sorted(positions), sorted(item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_edge_cases_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(11)
    # The benchmark items are synthetic.
    leaked_text = generate_text(rng, 25)
    null_id_text = generate_text(rng, 10)
    items = [
        (9, leaked_text),
        (10, leaked_text),
        (10, leaked_text),
        (2, "Short Été"),
        (3, "x1"),
        (4, None),
    ]
    items += [(5, "?!"), (None, null_id_text), (6, "la " * 12)]
    texts = [
        None,
        "",
        "...",
        leaked_text.replace(" ", ",\n").replace("a", "A"),
        "SHORT_Été short été",
    ]
    texts += [
        " ".join(leaked_text.split()[:9]),
        f"x1 {null_id_text} q x1",
        "la " * 400,
        "x12",
    ]
    texts += [
        f"{generate_text(rng, n)} {leaked_text} {generate_text(rng, 3)}"
        for n in (103, 118, 127, 128, 30_000)
    ]
    rows = [
        *enumerate(texts),
        (None, leaked_text),
        (None, "clean"),
        (3, "x1"),
        (3, "x1"),
    ]
    docs_df = table(spark, rows).selectExpr(
        "*", "1 AS spans", "2 AS words", "3 AS text_key"
    )

    results = decontamination.find_contamination(
        docs_df, table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert all(
        a.stop < b.start for row in results for a, b in zip(row.spans, row.spans[1:])
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.spans for i in range(*span)],
            row.item_ids,
        )
        for row in results
    ]
    expected = [(doc_id, *search(text, items)) for doc_id, text in rows]
    assert to_multiset(actual) == to_multiset(expected)

    clean_rows = decontamination.drop_contaminated(
        docs_df, table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert to_multiset(clean_rows) == to_multiset(
        (*row, 1, 2, 3)
        for row, (*_, positions, _) in zip(rows, expected)
        if not positions
    )


def test_hash_set_false_positives_are_not_reported(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "likely_matches", lambda ngrams, *_: ngrams)
    docs_df = table(spark, [(1, "a red fox runs"), (2, "a fox red hen")])
    result_df = decontamination.find_contamination(
        docs_df, table(spark, [(7, "red fox")], ITEM_SCHEMA)
    )
    assert sorted(result_df.drop("text").collect()) == [
        (1, 4, [(1, 3)], [7]),
        (2, 4, [], []),
    ]


def test_removes_contaminated_spans_or_documents(spark):
    items_df = table(spark, [(1, "red fox runs")], ITEM_SCHEMA)
    expected_by_text = {
        "(A Red fox; runs!) Then red fox.": "(A Then ",
        "red fox, b\nc": "b\nc",
        " fox runs": " ",
        "a red hen": "a red hen",
        None: None,
    }
    docs_df = table(spark, enumerate(expected_by_text)).selectExpr(
        "*", "text AS `was.text`"
    )
    spans_removed_df = decontamination.remove_contaminated_spans(
        docs_df, items_df, window_words=2
    )
    assert {row[2]: row.text for row in spans_removed_df.collect()} == expected_by_text
    clean_df = decontamination.drop_contaminated(docs_df, items_df, window_words=2)
    assert sorted(clean_df.collect()) == [
        (3, "a red hen", "a red hen"),
        (4, None, None),
    ]


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "a b")])
    items_df = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert (
        decontamination.find_contamination(docs_df.limit(0), items_df).collect() == []
    )
    result_df = decontamination.find_contamination(docs_df, items_df.limit(0))
    assert result_df.collect() == [(1, "a b", 2, [], [])]


def test_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
        )
    expected = connection.sql(jobs.expected_sql("report_contamination")).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(
        jobs.report_contamination(spark, medium_dir).collect()
    ) == to_multiset(expected)
