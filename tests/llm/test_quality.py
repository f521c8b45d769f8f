"""Tests for the quality classifier: held-out accuracy, quantiles and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import jobs, quality
from loadcast.llm.quality_features import FEATURES, extract_text_features
from tests.llm.corpus import generate_words, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic text that is deliberately corrupted."""
    tokens = generate_words(rng, rng.randint(30, 200))
    return rng.choice(
        ["### ".join(tokens), " ".join(tokens).upper(), f"{tokens[0]} " * len(tokens)]
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    return [
        (
            n,
            (
                generate_text(rng, rng.randint(5, 300))
                if n % 4
                else generate_corrupted_text(rng)
            ),
        )
        for n in range(240)
    ]


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels_df = jobs.read_table(spark, medium_dir, "labels")
    rows = (
        jobs.score_quality(spark, medium_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == 1000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in eval_rows]) > 0.97


def test_scores_edge_cases_and_ignores_held_out_labels(spark, corpus):
    long_text = generate_text(random.Random(4), 200_000)
    edge_cases = [
        (300, None),
        (301, ""),
        (None, corpus[1][1]),
        corpus[0],
        (302, long_text),
    ]
    docs_df = table(
        spark,
        [(*row, "x") for row in corpus + edge_cases],
        "doc_id long, text string, score string",
    )
    # Invert the held-out labels so that leaking them into training would corrupt the predictions.
    labels = [
        (n, int((n % 4 > 0) != (zlib.crc32(b"%d" % n) % 3 == 1))) for n in range(240)
    ]
    labels += [(None, 1), (300, None), (999, 0), labels[0]]
    rows = jobs.classify_quality(
        docs_df, table(spark, labels, LABEL_SCHEMA), "*"
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpus + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.5 for n in range(240)] == [n % 4 > 0 for n in range(240)]
    assert scores[300] == scores[301] and scores[None] == scores[1]


def test_pairwise_ranker_rejects_documents_below_quantile(spark, corpus):
    docs_df = table(spark, corpus)
    pairs = [(n + 1, n) for n in range(0, 120, 4)] + [(None, 0), (1, 999)]
    ranker = quality.fit_to_preferences(
        docs_df, table(spark, pairs, "winner_id long, loser_id long")
    )
    ranked = quality.rank_corpus(
        docs_df.withColumn("strength", quality.strength(ranker))
    )
    rejected_df = ranked.classify(reject_share=0.25).filter("predicted = 0")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(0, 240, 4))


@pytest.mark.parametrize(
    ("share", "n_below"), [(0, 0), (0.1, 1), (0.5, 1), (0.8, 8), (1, 10)]
)
def test_ties_at_the_quantile_are_kept(share, n_below):
    ranked = quality.RankedCorpus(None, np.array([-256, 0, 1]), np.array([1, 7, 2]))
    assert (
        sum(np.repeat(ranked.bins / 256, ranked.counts) < ranked.quantile(share))
        == n_below
    )


@pytest.mark.parametrize(("n_docs", "labels"), [(0, []), (5, [(2, 1), (3, 1)])])
def test_accepts_all_documents_without_training_pairs(spark, corpus, n_docs, labels):
    docs_df = table(spark, corpus[:n_docs])
    rows = jobs.classify_quality(
        docs_df, table(spark, labels, LABEL_SCHEMA), "doc_id"
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 1)] * n_docs


def test_feature_extraction_includes_end_of_long_text():
    long_text = generate_text(random.Random(5), 200_000)
    clean, corrupted = extract_text_features(
        pa.array([long_text, long_text + "#" * 1000])
    )
    assert (
        corrupted[FEATURES.index("symbol_share")]
        > clean[FEATURES.index("symbol_share")]
        == 0
    )
