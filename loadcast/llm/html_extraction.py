"""Extract the main text of web pages by classifying their blocks with a recurrent network.

    labeller = train_labeller(pages)
    articles = extract_main_text(pages, labeller)

The network is trained on a bounded sample of pages, as described in `page_features`. Inference then
runs on every block of every page within the scan tasks, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    xxhash64,
)

from loadcast.llm import page_features
from loadcast.llm.block_labeller import BlockLabeller
from loadcast.llm.page_blocks import parse_leaf_blocks
from loadcast.llm.page_features import (
    vectorize_blocks,
    extract_page_features,
    strip_markup_hints,
)
from loadcast.llm.support import arrays
from loadcast.llm.support.words import text_batch_slices


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training with Adam.

    At most `max_pages` distinct pages are sampled. Pages longer than `max_blocks` are truncated to
    their first and last blocks, where the boilerplate is. Neither limit applies to extraction.
    """

    max_pages: int = 1000
    max_blocks: int = 96
    units: int = 16
    steps: int = 250
    pages_per_step: int = 24
    learning_rate: float = 0.02
    seed: int = 0


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Train a labeller on the `html` column. The result depends only on the set of distinct pages.

    If the sample has no visible text, the labeller rejects every block.
    """
    keyed_pages = pages.select(xxhash64("html").alias("key"), "html").filter(
        "html != ''"
    )
    sample_keys = (
        keyed_pages.select("key").distinct().orderBy("key").limit(config.max_pages)
    )
    sample = keyed_pages.join(broadcast(sample_keys), "key", "semi").dropDuplicates(
        ["key"]
    )
    sample = sample.withColumn("html", make_valid_utf8("html"))
    sequences = sample.mapInArrow(
        partial(_build_training_sequences, config.max_blocks),
        "key long, vectors binary, labels binary",
    )
    table = sequences.toArrow().sort_by(
        [("key", "ascending"), ("vectors", "ascending")]
    )
    labels, offsets = arrays.from_binary(table["labels"].combine_chunks())
    vectors, _ = arrays.from_binary(table["vectors"].combine_chunks(), np.float16)
    return _fit(
        vectors.reshape(-1, page_features.FEATURE_WIDTH), offsets, labels, config
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a `text` column with the `html` blocks that the labeller classifies as main content.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Scripts, styles, comments and hidden elements are ignored. The text
    is empty, never null, if the page is null, empty or has no article. Each row is processed
    independently, so duplicate pages produce the same text.
    """

    @arrow_udf("string")
    def main_text(html_docs: pa.Array) -> pa.Array:
        text_batches = (
            _extract_main_texts(html_docs[chunk].to_pylist(), labeller)
            for chunk in text_batch_slices(html_docs)
        )
        return pa.array([text for texts in text_batches for text in texts], pa.string())

    return pages.withColumn(
        "text", main_text(make_valid_utf8(coalesce("html", lit(""))))
    )


def _extract_main_texts(html_docs: list[str], labeller: BlockLabeller) -> list[str]:
    pages = [extract_page_features(*parse_leaf_blocks(html)) for html in html_docs]
    vectors, offsets = vectorize_blocks(pages)
    content_masks = np.split(labeller.logits(vectors, offsets) > 0, offsets[1:-1])
    return [
        "\n".join(compress(page.texts, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _build_training_sequences(
    max_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two labelled sequences per page: one with markup hints and one without."""
    for batch in batches:
        for key, html in zip(batch["key"].to_pylist(), batch["html"]):
            blocks, elements = parse_leaf_blocks(html.as_py())
            if not blocks:
                continue
            hinted_features = extract_page_features(blocks, elements)
            strip_markup_hints(elements)
            vectors, _ = vectorize_blocks(
                [hinted_features, extract_page_features(blocks, elements)]
            )
            labels = np.array([layout.is_content for layout in hinted_features.layouts])
            position = np.arange(len(blocks))
            train_mask = 2 * np.minimum(position, position[::-1]) < max_blocks
            sequences = [
                seq[train_mask].astype(np.float16).tobytes()
                for seq in np.split(vectors, 2)
            ]
            yield pa.record_batch(
                {
                    "key": [key] * 2,
                    "vectors": sequences,
                    "labels": [labels[train_mask].tobytes()] * 2,
                }
            )


def _fit(
    vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> BlockLabeller:
    """Train with Adam, sampling pages by their latest loss so that rare layouts are learned too."""
    rng = np.random.default_rng(config.seed)
    labeller = BlockLabeller.untrained(page_features.FEATURE_WIDTH, config.units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in labeller] for _ in range(2)
    )
    max_page_loss = np.ones(len(offsets) - 1)
    for step in range(1, config.steps + 1 if len(labels) else 0):
        priorities = max_page_loss + max_page_loss.mean() + 1e-6
        page_idx = rng.choice(
            len(priorities), config.pages_per_step, p=priorities / priorities.sum()
        )
        lengths = np.diff(offsets)[page_idx]
        rows = arrays.concat_ranges(offsets[page_idx], lengths)
        batch_offsets = arrays.lengths_to_offsets(lengths)
        inputs = _add_path_noise(vectors[rows].astype(np.float32), rng)
        losses, gradients = labeller.losses_and_gradient(
            inputs, batch_offsets, labels[rows]
        )
        max_page_loss[page_idx] = np.minimum(
            np.maximum.reduceat(losses, batch_offsets[:-1]), 1
        )

        lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for weights, grad, m, v in zip(
            labeller, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return labeller


def _add_path_noise(inputs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Permute the tag path features of random blocks in place to simulate unseen site markup."""
    paths = inputs[:, : page_features.PATH_WIDTH]
    noise_mask = rng.random(len(inputs)) < 0.3
    paths[noise_mask] = rng.permuted(paths[noise_mask], axis=1)
    return inputs
