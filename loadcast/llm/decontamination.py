"""Detect and remove benchmark contamination in a training corpus using only DataFrame operations.

Benchmark n-grams are hashed to 64 bits and broadcast, either as an exact set if it is small enough
or as a Bloom filter. Every document n-gram is hashed and probed against it. Only candidate matches
are expanded into words for exact verification, so the remaining n-grams are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
is insensitive to ASCII case, whitespace and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadcast.llm.support.sparse_joins import likely_matches, anti_join
from loadcast.llm.support.tables import (
    broadcast_if_small,
    document_key,
    fits_broadcast,
    let,
    lookup_join,
    alias_columns,
)
from loadcast.llm.support.words import word_count, extract_words
from loadcast.operators.skew import NO_HOT_KEYS, skew_safe_join
from loadcast.storage.workspace import materialize

WINDOW_WORDS = 10

# Java regex checks enumerated characters against one bit set, several times faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Scan texts in overlapping segments so the cost per n-gram does not grow with document length.
_SEGMENT_WORDS = 128


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Match `docs` against `benchmark` (`item_id`, `text`) and add `n_words`, `spans`, `item_ids`.

    An n-gram is `window_words` consecutive words of a benchmark item. A shorter item yields one
    n-gram, and an item with no words yields none. `spans` holds the merged word ranges covered by
    matching n-grams, as zero-based, half-open (`start`, `stop`) intervals. `item_ids` holds the
    distinct ids of the matched items in ascending order; items with a null id contribute spans but
    are not listed. Both arrays are empty for uncontaminated, empty or null text. Each row is
    evaluated independently, regardless of its id.
    """
    return lookup_join(
        docs.withColumn("n_words", word_count(col("text"), WORD_PATTERN)),
        _find_contaminated_docs(docs, benchmark, window_words),
        document_key(),
        lambda match: {
            name: coalesce(match[name], array()) for name in ("spans", "item_ids")
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the columns unchanged."""
    contaminated_keys = (
        _find_ngram_matches(docs, benchmark, window_words)
        .select(*document_key())
        .distinct()
    )
    return anti_join(docs, materialize(contaminated_keys), document_key())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each row's `text`.

    Each word is removed with its trailing separators. Everything else, including null text, is
    preserved.
    """

    def clean_text(match: Column) -> dict[str, Column]:
        # Part 0 precedes the first word; part k + 1 is word k with its trailing separators.
        parts = split(
            concat(lit(" "), "text"), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
        )
        starts = concat(array(lit(-1)), match.spans["stop"])

        def concat_gaps(parts: Column) -> Column:
            stops = concat(match.spans["start"], array(size(parts)))
            gaps = zip_with(
                starts, stops, lambda pos, stop: F.slice(parts, pos + 2, stop - pos)
            )
            return substr(array_join(flatten(gaps), ""), lit(2))

        return {
            "text": when(match.isNull(), col("text")).otherwise(let(parts, concat_gaps))
        }

    return lookup_join(
        docs,
        _find_contaminated_docs(docs, benchmark, window_words),
        document_key(),
        clean_text,
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark n-gram (`words`) with the `item_ids` that contain it."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = _with_words(benchmark.select("item_id", "text")).filter("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.select("item_id", explode(ngrams).alias("words"))
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace `text` with `words`. The explode stops Spark from re-tokenizing on each reference."""
    return texts.withColumn(
        "words", explode(array(extract_words(col("text"), WORD_PATTERN)))
    ).drop("text")


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the document key, `start`, `words` and `item_ids` of each verified n-gram match."""
    ngrams = materialize(build_benchmark_ngrams(benchmark, window_words))
    lengths = ngrams.agg(collect_set(size("words"))).first()[0] or [window_words]
    hashes = ngrams.select(xxhash64(_word_hashes()).alias("hash"))

    candidates = likely_matches(
        _hash_document_ngrams(docs, sorted(lengths)), hashes, ["hash"]
    ).select(
        *document_key(),
        (col("segment") * _SEGMENT_WORDS + col("at")).alias("start"),
        F.slice("words", col("at") + 1, "length").alias("words"),
    )
    return _verify_matches(candidates, ngrams)


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the key, `spans` and `item_ids` of each document with at least one match."""
    matches = _find_ngram_matches(docs, benchmark, window_words)
    occurrence = struct("start", (col("start") + size("words")).alias("stop"))
    doc_matches = matches.groupBy(*document_key()).agg(
        collect_set(occurrence).alias("occurrences"),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    doc_spans = materialize(
        doc_matches.withColumn("spans", _merged(col("occurrences"))).drop("occurrences")
    )
    return broadcast_if_small(doc_spans, 32 * size("spans") + 16 * size("item_ids"))


def _verify_matches(candidates: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Join candidates to benchmark n-grams on `words` to drop false positives and add `item_ids`."""
    ngram_bytes = octet_length(array_join("words", "")) + 16 * size("words")
    if fits_broadcast(ngrams, ngram_bytes + 16 * size("item_ids")):
        return candidates.join(broadcast(ngrams), "words")
    # An n-gram that occurs in a large share of the corpus is a hot key and skews the join.
    return skew_safe_join(
        materialize(candidates), ngrams, ["words"], hot_right=NO_HOT_KEYS
    )


def _hash_document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute the n-gram `hash` for each `length` and each offset `at` within a `segment`."""
    tokenized = _with_words(docs.select(*alias_columns(document_key()), "text"))
    starts = sequence(lit(0), size("words"), lit(_SEGMENT_WORDS))
    segment_length = _SEGMENT_WORDS + max(lengths) - 1
    segments = transform(
        starts, lambda start: F.slice("words", start + 1, segment_length)
    )
    df = tokenized.select(
        *document_key(), posexplode(segments).alias("segment", "words")
    )
    df = df.withColumn("codes", _word_hashes())

    df = df.withColumn("length", explode(lit(lengths))).filter("size(words) >= length")
    last_start = least(size("words") - col("length"), lit(_SEGMENT_WORDS - 1))
    df = df.withColumn("at", explode(sequence(lit(0), last_start)))
    # Passing the word hashes as separate arguments gives the same hash without building an array.
    hashes = [get("codes", col("at") + offset) for offset in range(max(lengths))]
    hash_cases = (when(col("length") == n, xxhash64(*hashes[:n])) for n in lengths[:-1])
    return df.withColumn("hash", coalesce(*hash_cases, xxhash64(*hashes)))


def _word_hashes() -> Column:
    """Hash each element of `words`, so its bytes are read once rather than once per n-gram."""
    return transform("words", lambda word: xxhash64(word))


def _merged(occurrences: Column) -> Column:
    """Merge overlapping and adjacent (`start`, `stop`) intervals, in ascending order."""
    span_positions = transform(
        occurrences, lambda span: sequence(span.start, span.stop - 1)
    )

    def to_spans(positions: Column) -> Column:
        shifted = transform(positions, lambda pos: pos + 1)
        starts = array_except(positions, shifted)
        stops = array_except(shifted, positions)
        return zip_with(
            starts, stops, lambda a, b: struct(a.alias("start"), b.alias("stop"))
        )

    return let(sort_array(array_distinct(flatten(span_positions))), to_spans)
