"""Each pipeline stage removes the rows it targets and preserves all others."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from loadcast.storage.workspace import get_shared_dir
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    generate_text,
    table,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Extra input columns whose names collide with the stages' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "strength",
    "score",
    "predicted",
    "document",
    "component_id",
    "spans",
    "size",
    "copies",
]


def write_inputs(spark, data_dir, docs, labels, benchmark_items):
    documents_df = table(spark, docs, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return documents_df.columns


def test_each_stage_removes_only_targeted_rows(spark, folder):
    rng = random.Random(13)
    clean_docs = [
        (n, generate_text(rng, rng.randint(100, 300)), ["a", "b", None][n % 3])
        for n in range(90)
    ]
    # Synthetic test data: deliberately corrupted texts and a benchmark item.
    corrupted_docs = [
        (n, generate_text(rng, 200).replace(" ", "$$$ "), "a") for n in range(100, 130)
    ]
    benchmark_text = generate_text(rng, 30)
    duplicates = [
        (200, clean_docs[0][1], "b"),
        (201, replace_random_words(rng, clean_docs[1][1], 1), "a"),
        clean_docs[2],
    ]
    edge_cases = [
        (300, f"{generate_text(rng, 150)} {benchmark_text}", "a"),
        (None, generate_text(rng, 200), "b"),
        (301, None, "a"),
    ]
    labels = [(n, int(n < 100)) for n, _, _ in clean_docs + corrupted_docs]
    columns = write_inputs(
        spark,
        folder,
        clean_docs + corrupted_docs + duplicates + edge_cases,
        labels,
        [(1, benchmark_text)],
    )

    shared_dir = Path(str(get_shared_dir(spark)))
    scratch_before = set(shared_dir.glob("*/*"))
    result_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    assert set(shared_dir.glob("*/*")) == scratch_before
    stage_dfs = [
        spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_dfs] == [columns] * 4 + [[*columns, "shard"]]
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, _ = (
        Counter(row.doc_id for row in df.filter("text IS NOT NULL").collect())
        for df in stage_dfs
    )
    assert decontaminated_ids == Counter([*range(90), None])
    assert deduplicated_ids == decontaminated_ids + Counter([300])
    assert filtered_ids == deduplicated_ids + Counter([200, 201, 2])
    assert (
        mixed_ids.keys() <= decontaminated_ids.keys() and max(mixed_ids.values()) == 2
    )

    rows = result_df.collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(stage_dfs[3].collect())
    assert {row[3:-1] for row in rows} == {("x",) * len(CONFLICTING_COLUMNS)}
    corpus_word_count = sum(
        len(words(text)) for _, text, _ in [*clean_docs, edge_cases[1]]
    )
    assert (
        abs(sum(len(words(row.text)) for row in rows) - 1.5 * corpus_word_count) < 300
    )


def test_empty_tables(spark, folder):
    columns = write_inputs(spark, folder, [], [], [])
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.columns == [*columns, "shard"] and result_df.isEmpty()
