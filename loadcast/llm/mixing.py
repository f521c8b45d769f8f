"""Resample sources to target token counts using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's token target, entropy balancing picks those with
the lowest relative entropy to sampling every document once. With a cap on repeats, the rates are

    rate = min(max_copies, exp(tilt[source] * size))

where the tilts minimise a convex dual, solved with Newton's method. In each iteration Spark
aggregates the gradient and the Hessian, which is diagonal because each document has one source.
Documents with the same source and size form a class and share a rate, so the iterations scan a
histogram of classes instead of the corpus.

The exponent scales with size, so long documents absorb most of the adjustment and most short ones
are unaffected. Rates are then rounded to integer copy counts. Texts are read twice, and shuffled
only if they are part of the result and the histogram is too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadcast.llm.support.tables import fits_broadcast, lookup_join, unique_column_name
from loadcast.llm.support.words import word_count
from loadcast.storage.workspace import materialize, create_small_dataframe

Source = str | None

MAX_COPIES = 2
# Limit the number of sources because the per-source targets and tilts are broadcast.
MAX_SOURCES = 200_000

_CLASS_KEY = ["source", "size"]
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Each class is ranked in 2 ** _BUCKET_BITS hash buckets so that no task sorts a whole class.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class CorpusStats:
    """A corpus and the aggregates needed to resample it.

    `tickets` holds row counts by `source`, `size` and `ticket`, a sampling hash that orders
    documents pseudorandomly. `classes` holds row counts by `source` and `size`.
    """

    docs: DataFrame
    size: Column
    tickets: DataFrame
    classes: DataFrame
    source_sizes: dict[Source, int]


def compute_corpus_stats(docs: DataFrame, size: Column | None = None) -> CorpusStats:
    """Compute row and token counts for a corpus with a `source` column.

    `size` is a document's token count and defaults to the word count of `text`. A null source is
    treated as its own source, and a null or negative size as 0.
    """
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    hashed_docs = docs.select(
        _source_column().alias("source"),
        size.alias("size"),
        _sampling_hash().alias("ticket"),
    )
    hash_counts = materialize(
        hashed_docs.groupBy(*_CLASS_KEY, "ticket").agg(count("*").alias("n_rows"))
    )
    classes = materialize(
        hash_counts.groupBy(*_CLASS_KEY).agg(F.sum("n_rows").alias("n_rows"))
    )
    totals = classes.groupBy("source").agg(F.sum(col("size") * col("n_rows")))
    source_sizes = dict(totals.orderBy("source").take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return CorpusStats(docs, size, hash_counts, classes, source_sizes)


def allocate_by_weight(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int = MAX_COPIES,
) -> dict[Source, float]:
    """Allocate `total` tokens across sources by weight, redistributing any shortfall by weight.

    Each source is capped at `max_copies` times its size. A source without a weight gets 0.
    """
    if total < 0 or min(weights.values(), default=0) < 0:
        raise ValueError("the total and the weights cannot be negative")
    weighted = [source for source in source_sizes if weights.get(source, 0) > 0]
    weighted.sort(key=lambda source: source_sizes[source] / weights[source])
    targets = dict.fromkeys(source_sizes, 0.0)
    remaining_weight = math.fsum(map(weights.get, weighted))
    for source in weighted:
        share = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_copies * source_sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_tilts(
    stats: CorpusStats, targets: Mapping[Source, float], max_copies: int = MAX_COPIES
) -> dict[Source, float]:
    """Solve for the tilt at which each source's expected token count equals its target.

    The tilt is -inf for a source without a target, and +inf if the target needs its full capacity.
    """
    if max_copies < 1:
        raise ValueError("max_copies is at least 1")
    sources = list(stats.source_sizes)
    capacity = max_copies * np.array(
        [stats.source_sizes[source] for source in sources], float
    )
    target = np.array([targets.get(source, 0.0) for source in sources], float)
    tilt = np.select(
        [capacity == 0, target <= 0, target >= capacity], [0.0, -np.inf, np.inf], 0.0
    )
    unsolved = np.flatnonzero((target > 0) & (target < capacity))
    # Nonzero sizes are at least 1, so these bounds bracket the root.
    low = np.zeros(len(sources))
    high = np.full(len(sources), math.log(max_copies))
    low[unsolved] = np.minimum(
        np.log(target[unsolved] * max_copies / capacity[unsolved]), 0
    )

    for _ in range(_MAX_ITERATIONS):
        if not unsolved.size:
            return dict(zip(sources, tilt.tolist()))
        trial_tilts = {sources[i]: float(tilt[i]) for i in unsolved}
        expected, hessian = _dual_sums(stats.classes, trial_tilts, max_copies)
        gradient = expected - target[unsolved]
        unconverged = np.abs(gradient) > np.maximum(_TOLERANCE * target[unsolved], 0.25)
        unsolved, gradient, hessian = (
            unsolved[unconverged],
            gradient[unconverged],
            hessian[unconverged],
        )
        for bound, should_update in ((low, gradient < 0), (high, gradient > 0)):
            bound[unsolved[should_update]] = tilt[unsolved[should_update]]
        newton_tilt = tilt[unsolved] - gradient / np.maximum(hessian, 1e-100)
        in_bracket = (low[unsolved] < newton_tilt) & (newton_tilt < high[unsolved])
        tilt[unsolved] = np.where(in_bracket, newton_tilt, (low + high)[unsolved] / 2)
    raise ArithmeticError(f"no tilt found for {[sources[i] for i in unsolved[:5]]}")


def plan_mix(
    stats: CorpusStats, targets: Mapping[Source, float], max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and `copies` to every row of the corpus.

    `copies` is the rate rounded down or up, so that a source misses a feasible target by at most
    half of its longest document, and usually by a few tokens. Rounding depends only on ids and
    texts, so it is deterministic. Extra copies are spread across rows with the same id and text,
    whose total may be off by a few copies. A document of size 0 is kept once if its source has a
    positive target or no tokens at all.
    """
    spark = stats.docs.sparkSession
    tilts = solve_tilts(stats, targets, max_copies)
    class_rates = _with_rates(stats.classes, tilts, max_copies)
    quotas = class_rates.groupBy("source").applyInArrow(
        _compute_class_quotas, "source string, size long, rate double, quota long"
    )
    cutoffs = materialize(_compute_sampling_cutoffs(stats.tickets, materialize(quotas)))
    source_targets = create_small_dataframe(
        spark,
        [
            (name, size, float(targets.get(name, 0)))
            for name, size in stats.source_sizes.items()
        ],
        "source string, source_size long, target double",
    )
    sized_docs = lookup_join(
        stats.docs.withColumn("size", stats.size),
        broadcast(source_targets),
        {"source": _source_column()},
        lambda matched: {"source_size": matched.source_size, "target": matched.target},
    )
    return _with_copies(sized_docs, cutoffs, stats.tickets)


def resample_corpus(
    stats: CorpusStats, targets: Mapping[Source, float], max_copies: int = MAX_COPIES
) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, keeping only the original columns."""
    row_col = unique_column_name(stats.docs, "row")
    packed_docs = stats.docs.withColumn(row_col, struct("*"))
    plan = plan_mix(replace(stats, docs=packed_docs), targets, max_copies)
    return plan.select(inline(array_repeat(row_col, col("copies"))))


def _source_column() -> Column:
    return col("source").cast("string")


def _sampling_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), "text")


def _tiebreak_fraction() -> Column:
    """Return a value in [0, 1), spread evenly both within and across partitions."""
    row_index = monotonically_increasing_id() % 2**31
    return (
        row_index * ((math.sqrt(5) - 1) / 2) + spark_partition_id() * math.sqrt(2)
    ) % 1


def _hash_bucket(hash_col: str) -> Column:
    return shiftright(hash_col, 64 - _BUCKET_BITS)


def _with_copies(
    sized_docs: DataFrame, cutoffs: DataFrame, hash_counts: DataFrame
) -> DataFrame:
    """Add `rate` and `copies` to documents with a `size`; see `_compute_sampling_cutoffs`."""
    hash_col = unique_column_name(sized_docs, "ticket")
    tiebreak_col = unique_column_name(sized_docs, "turn")
    # Assign tiebreakers before the join, because row order after a shuffle is nondeterministic.
    hashed_docs = sized_docs.withColumns(
        {hash_col: _sampling_hash(), tiebreak_col: _tiebreak_fraction()}
    )

    def compute_copies(cutoff: Column) -> dict[str, Column]:
        passes_tiebreak = (col(hash_col) == cutoff.ticket) & (
            col(tiebreak_col) < cutoff.share
        )
        rounds_up = (col(hash_col) < cutoff.ticket) | passes_tiebreak
        extra_copy = coalesce(rounds_up, lit(False)).cast("int")
        return {
            "rate": cutoff.rate,
            "copies": floor(cutoff.rate).cast("int") + extra_copy,
        }

    join_keys = {"source": _source_column(), "size": col("size")}
    if fits_broadcast(cutoffs, coalesce(octet_length("source"), lit(0))):
        cutoffs = broadcast(cutoffs)
    else:
        # Duplicates of a text share a class, so add the hash bucket to the join key to reduce skew.
        buckets = hash_counts.select(
            *_CLASS_KEY, _hash_bucket("ticket").alias("slice")
        ).distinct()
        cutoff_cols = ("rate", "ticket", "share")
        cutoffs = lookup_join(
            buckets,
            cutoffs,
            join_keys,
            lambda cutoff: {name: cutoff[name] for name in cutoff_cols},
        )
        join_keys["slice"] = _hash_bucket(hash_col)
    return lookup_join(hashed_docs, cutoffs, join_keys, compute_copies).drop(
        hash_col, tiebreak_col
    )


def _with_rates(
    classes: DataFrame, tilts: Mapping[Source, float], max_copies: int
) -> DataFrame:
    """Add the sampling `rate` to each class, dropping sources that have no tilt."""
    tilts_df = create_small_dataframe(
        classes.sparkSession, tilts.items(), "source string, tilt double"
    )

    def compute_rate(tilt: Column) -> Column:
        capped_rate = least(exp(tilt * col("size")), lit(float(max_copies)))
        return (
            when(tilt == -math.inf, 0.0)
            .when(col("size") == 0, 1.0)
            .otherwise(capped_rate)
        )

    joined = classes.join(
        broadcast(tilts_df), classes.source.eqNullSafe(tilts_df.source)
    )
    return joined.select(classes["*"], compute_rate(tilts_df.tilt).alias("rate"))


def _dual_sums(
    classes: DataFrame, tilts: Mapping[Source, float], max_copies: int
) -> np.ndarray:
    """Return each source's expected token count and its derivative with respect to the tilt."""
    tokens = col("n_rows") * col("size") * col("rate")
    derivative = when(col("rate") < max_copies, tokens * col("size")).otherwise(0.0)
    sums = (
        _with_rates(classes, tilts, max_copies)
        .groupBy("source")
        .agg(F.sum(tokens), F.sum(derivative))
    )
    by_source = {source: values for source, *values in sums.collect()}
    return np.array([by_source[source] for source in tilts]).T


def _compute_class_quotas(classes: pa.Table) -> pa.Table:
    """Compute `quota`, the number of rows to round up, for each class of one source.

    The rounding error in tokens is carried forward in descending size order, so shorter documents
    correct it in progressively finer steps. A source with n tokens has at most sqrt(2n) classes.
    """
    classes = classes.sort_by([("size", "descending")])
    quotas, residual = [], 0.0
    for size, n_rows, rate in zip(
        *classes.select(["size", "n_rows", "rate"]).to_pydict().values()
    ):
        residual += n_rows * size * (rate % 1)
        quotas.append(min(max(round(residual / size), 0), n_rows) if rate % 1 else 0)
        residual -= quotas[-1] * size
    return classes.select([*_CLASS_KEY, "rate"]).append_column(
        "quota", pa.array(quotas, pa.int64())
    )


def _compute_sampling_cutoffs(hash_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each class's `rate` and cutoff `ticket`, the highest sampling hash within its quota.

    `share` is the fraction of rows tied at the cutoff that still fit within the quota.
    """

    def count_preceding_rows(*partition_cols: str, order: str) -> Column:
        return F.sum("n_rows").over(
            Window.partitionBy(*partition_cols).orderBy(order)
        ) - col("n_rows")

    # Wrap the join key in a struct so that classes with a null source still match.
    join_key = struct(*_CLASS_KEY).alias("class")
    contains_cutoff = "before < quota AND quota <= before + n_rows"
    quotas = quotas.select(join_key, "rate", "quota")
    bucketed = hash_counts.select(
        join_key, "ticket", "n_rows", _hash_bucket("ticket").alias("slice")
    )
    cutoff_buckets = (
        bucketed.groupBy("class", "slice")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("before", count_preceding_rows("class", order="slice"))
        .join(quotas, "class")
        .filter(contains_cutoff)
        .selectExpr("class", "slice", "quota - before AS quota")
    )
    cutoff_hashes = (
        bucketed.join(cutoff_buckets, ["class", "slice"])
        .withColumn("before", count_preceding_rows("class", "slice", order="ticket"))
        .filter(contains_cutoff)
        .selectExpr("class", "ticket", "(quota - before) / n_rows AS share")
    )
    return quotas.join(cutoff_hashes, "class", "left").select(
        "class.*", "rate", "ticket", "share"
    )
