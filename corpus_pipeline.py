"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage reads the full output of the previous stage and is written to Parquet before the next
starts. Losing an executor therefore recomputes at most part of one stage, and every intermediate
corpus can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from loadcast.llm import decontamination, minhash, mixing, sharding
from loadcast.llm.jobs import classify_quality, read_table, compute_source_targets
from loadcast.storage.workspace import (
    resolve_output_dir,
    temporary_scratch,
    write_table,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keeps all unless both label classes occur."""
    labels = read_table(spark, sf_dir, "labels")
    classified_df = classify_quality(docs, labels, struct("*").alias("document"))
    return classified_df.filter("predicted = 1").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Texts with no words and rows with a null id are not clustered.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    corpus_stats = mixing.compute_corpus_stats(docs)
    return mixing.resample_corpus(corpus_stats, compute_source_targets(corpus_stats))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` column. Duplicates are assigned to the same shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `sf_dir`/documents.parquet, and return the last one's rows.

    Each stage is written to `output_dir`/<its name>, the last with one subfolder per shard. The
    tables that a stage makes along the way, such as a scored copy of the corpus, go when it ends.
    """
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    for name, stage in intermediate_stages:
        with temporary_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path / name)
    return sharding.write_shards(
        last_stage(spark, docs, sf_dir), str(output_path / last_name)
    )
