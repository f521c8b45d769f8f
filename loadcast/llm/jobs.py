"""Corpus jobs. Each applies one operator to a full table with production settings.

`data_dir` contains one `<table>.parquet` per input:

    documents   doc_id, text, source, ...     labels      doc_id, quality
    embeddings  vec_id, embedding, label      benchmark   item_id, text
    pages       page_id, url, html
"""

from __future__ import annotations

from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from loadcast.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    minhash,
    mixing,
    quality,
    range_join,
    sharding,
    token_counts,
    token_store,
)
from loadcast.sources.exports import repartition_for_parsing
from loadcast.storage.workspace import resolve_output_dir

END_ID = 0
CONTEXT_TOKENS = 1024
# Weights are assigned round-robin to sources sorted by name. The total word budget is MIX_EPOCHS
# times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 1.5

_TEXTS_PER_TASK = 250


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def expected_sql(job: str) -> str:
    """Load the DuckDB query that defines a job's expected result."""
    return Path(__file__).with_name(f"{job}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def classify_quality(
    docs: DataFrame, labels: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the given columns of `docs` plus `strength`, `score` and `predicted`.

    Both the ranker and the rejection quantile are fitted without the held-out labels.
    """
    examples = quality.sample_labelled_examples(docs, labels.filter(~is_held_out()))
    ranker = quality.fit_to_examples(examples)
    corpus = quality.rank_corpus(
        docs.select(*columns, quality.strength(ranker).alias("strength"))
    )
    return corpus.classify(quality.find_reject_quantile(corpus, ranker, examples))


def compute_source_targets(stats: mixing.CorpusStats) -> dict[mixing.Source, float]:
    """Compute the target word count per source, assigning weights in name order with nulls last."""
    sizes = stats.source_sizes
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, cycle(SOURCE_WEIGHTS)))
    return mixing.allocate_by_weight(sizes, weights, MIX_EPOCHS * sum(sizes.values()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from 0 (low quality) to 1 (high quality) using only its text."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = classify_quality(docs, labels, "doc_id")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return range_join.cluster_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), ["label"]
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids to `output_dir`/tokens and summarize each stored document."""
    store_dir = str(resolve_output_dir(spark, output_dir) / "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(docs, store_dir, END_ID, tokenizer_path)
    stored_docs = token_store.read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.cluster_near_duplicates(docs, minhash.MinHashConfig(shingle_words=2))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    stats = mixing.compute_corpus_stats(read_table(spark, data_dir, "documents"))
    return mixing.plan_mix(stats, compute_source_targets(stats)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to `output_dir`/shards and return them with their `shard`."""
    sharded_docs = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    return sharding.write_shards(
        sharded_docs, str(resolve_output_dir(spark, output_dir) / "shards")
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item ids."""
    docs = _read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated = line_dedup.remove_similar_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed_lines)) AS n_removed"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, dropping boilerplate such as menus, ads and comments."""
    labeller = html_extraction.train_labeller(read_table(spark, data_dir, "pages"))
    pages = _read_repartitioned(spark, data_dir, "pages", "page_id", "url", "html")
    articles = html_extraction.extract_main_text(pages, labeller)
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    source_df = read_table(spark, data_dir, name)
    return repartition_for_parsing(
        source_df.select(*columns), source_df, _TEXTS_PER_TASK
    )
