"""Storage for a corpus as one stream of token ids in independently readable, compressed chunks.

    <store_path>/chunks   one row per block of token ids: its `planes` and the documents it holds
    <store_path>/index    one row per chunk: its stream position, file name and id range

Documents are sorted into partitions. One task encodes each partition and splits it into fixed-size
chunks; only the last chunk of a partition may be shorter. The planes are stored in Parquet files,
with Parquet compression disabled, so that any file system is supported and task retries leave no
partial output. The index is written last, so a store without one is incomplete.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadcast.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_planes,
    decompress_planes,
)
from loadcast.llm.support import arrays
from loadcast.llm.support.words import split_text_batches
from loadcast.llm.support.workers import cache_per_worker
from loadcast.llm.token_ids import TextEncoder
from loadcast.llm.tokenizer_files import read_tokenizer
from loadcast.operators.ordering import sort_rows
from loadcast.operators.skew import SALT_SEED_COLUMN, estimate_hot_keys, with_salt_seed
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import write_table

# Each `offset` is measured in tokens from the start of the partition.
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "n_bytes": pa.int64(),
        "planes": pa.list_(pa.binary()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_FRAGMENTS_SCHEMA = (
    "doc_id long, start long, n_tokens long, chunk_offset long, ids binary"
)

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ChunkFormat:
    """Chunk settings: token ids per chunk, plane width (bit or byte) and Zstandard level."""

    ids_per_chunk: int = 2**17
    plane_bits: int = BYTE_PLANES
    level: int = 1

    def __post_init__(self) -> None:
        if self.ids_per_chunk < 1 or self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("a chunk holds at least one id, in planes of 1 or 8 bits")


def write_token_store(
    docs_df: DataFrame,
    store_path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    chunk_format: ChunkFormat = ChunkFormat(),
) -> DataFrame:
    """Encode each text, append `end_id`, write the ids in `doc_id` order and return the index.

    All rows are stored, including duplicates. Null or empty text is stored as just `end_id`. Ties
    on `doc_id` are broken by a hash of the text, and null ids sort last. `store_path` must not
    already contain a store.
    """
    spark = docs_df.sparkSession
    target = SharedPath(docs_df.sparkSession, store_path)
    get_encoder = cache_per_worker(
        spark, TextEncoder, definition=read_tokenizer(tokenizer_path)
    )
    sorted_df = _sort_documents(docs_df.select(col("doc_id").cast("long"), "text"))
    chunks_df = sorted_df.select(
        "doc_id", make_valid_utf8("text").alias("text")
    ).mapInArrow(
        partial(_encode_partition, get_encoder, end_id, chunk_format),
        from_arrow_schema(_CHUNKS_SCHEMA),
    )
    writer = chunks_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(str(target / "chunks"), compression="none")
    return write_table(_build_index(_read_chunks(spark, store_path)), target / "index")


def read_token_store(
    spark: SparkSession, store_path: str, span: range | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (stream position), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the end id. If a `span` of stream
    positions is given, documents that start within it are returned in full, and only their chunks
    are decompressed.
    """
    index_df = spark.read.parquet(str(SharedPath(spark, store_path) / "index"))
    if span is not None:
        index_df = index_df.where(
            f"last_doc_start >= {span.start} AND first_doc_start < {span.stop}"
        )
    # Small enough to broadcast: one row per writer task, regardless of the number of chunks.
    partitions_df = index_df.groupBy("part").agg(
        F.min(col("start") - col("offset")).alias("part_start"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )
    chunks_df = _read_chunks(spark, store_path)
    if span is not None:
        chunks_df = chunks_df.where(
            col("part").between(
                *partitions_df.agg(F.min("part"), F.max("part")).first()
            )
        )
    chunks_df = chunks_df.join(broadcast(partitions_df), "part").where(
        "offset BETWEEN first AND last"
    )

    # Only the few documents that cross a chunk boundary are shuffled.
    complete_df = chunks_df.mapInArrow(
        partial(_decode_chunks, True), _FRAGMENTS_SCHEMA
    ).drop("chunk_offset")
    fragments_df = chunks_df.mapInArrow(
        partial(_decode_chunks, False), _FRAGMENTS_SCHEMA
    )
    reassembled_df = fragments_df.groupBy("doc_id", "start", "n_tokens").agg(
        _concat_fragments().alias("ids")
    )
    docs_df = complete_df.unionByName(reassembled_df)
    if span is None:
        return docs_df
    return docs_df.where(f"start >= {span.start} AND start < {span.stop}")


def _sort_documents(docs_df: DataFrame) -> DataFrame:
    sort_keys = ["doc_id IS NULL", "doc_id", "xxhash64(text)"]
    # Salt the sort key by row origin, or all duplicates of a row would land in one partition.
    if estimate_hot_keys(docs_df, ["doc_id"]):
        return sort_rows(with_salt_seed(docs_df), [*sort_keys, SALT_SEED_COLUMN])
    return sort_rows(docs_df, sort_keys)


def _read_chunks(spark: SparkSession, store_path: str) -> DataFrame:
    reader = spark.read.schema(from_arrow_schema(_CHUNKS_SCHEMA))
    return reader.parquet(str(SharedPath(spark, store_path) / "chunks"))


def _encode_partition(
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
    form: ChunkFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder()
    pending_ids = np.empty(0, encoder.id_type)
    pending_docs = deque()
    n_encoded = 0
    chunk_offsets = count(0, form.ids_per_chunk)
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"])
        pending_ids = np.append(pending_ids, np.insert(ids, offsets[1:], end_id))
        for doc_id, n_tokens in zip(
            batch["doc_id"].to_pylist(), (np.diff(offsets) + 1).tolist()
        ):
            pending_docs.append(
                {"doc_id": doc_id, "offset": n_encoded, "n_tokens": n_tokens}
            )
            n_encoded += n_tokens
        while len(pending_ids) >= form.ids_per_chunk:
            block, pending_ids = np.split(pending_ids, [form.ids_per_chunk])
            yield _chunk(block, next(chunk_offsets), pending_docs, form)
    if len(pending_ids):
        yield _chunk(pending_ids, next(chunk_offsets), pending_docs, form)


def _chunk(
    ids: np.ndarray, offset: int, pending_docs: deque, form: ChunkFormat
) -> pa.RecordBatch:
    """Compress a block of token ids into a chunk row and dequeue the documents that end in it."""
    stop, documents = offset + len(ids), []
    while pending_docs and pending_docs[0]["offset"] < stop:
        documents.append(pending_docs.popleft())
    if documents[-1]["offset"] + documents[-1]["n_tokens"] > stop:
        pending_docs.appendleft(documents[-1])
    planes = compress_planes(ids, form.plane_bits, form.level)
    row = {
        "part": TaskContext.get().partitionId(),
        "offset": offset,
        "n_ids": len(ids),
        "plane_bits": form.plane_bits,
        "n_bytes": sum(map(len, planes)),
        "planes": planes,
        "documents": documents,
    }
    return pa.RecordBatch.from_pylist([row], _CHUNKS_SCHEMA)


def _build_index(chunks_df: DataFrame) -> DataFrame:
    partition_sizes_df = chunks_df.groupBy("part").agg(F.sum("n_ids").alias("size"))
    partition_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partitions_df = partition_sizes_df.select(
        "part", partition_start.alias("part_start")
    )
    with_file_name_df = chunks_df.withColumn("file_name", col("_metadata.file_name"))
    return with_file_name_df.join(broadcast(partitions_df), "part").selectExpr(
        "part_start + offset AS start",
        "n_ids",
        "n_bytes",
        "file_name",
        "part",
        "offset",
        "documents[0].doc_id AS first_doc_id",
        "element_at(documents, -1).doc_id AS last_doc_id",
        "part_start + documents[0].offset AS first_doc_start",
        "part_start + element_at(documents, -1).offset AS last_doc_start",
    )


def _decode_chunks(
    whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split chunks by document, yielding complete documents if `whole` and fragments otherwise."""
    for batch in batches:
        for row_idx, documents in enumerate(batch["documents"]):
            (chunk,) = batch.drop_columns("documents").slice(row_idx, 1).to_pylist()
            doc_id, offset, n_tokens = documents.values.flatten()
            bounds = np.append(
                np.maximum(offset.to_numpy() - chunk["offset"], 0), chunk["n_ids"]
            )
            ids = decompress_planes(
                chunk["planes"], chunk["plane_bits"], chunk["n_ids"]
            )
            columns = {
                "doc_id": doc_id,
                "start": chunk["part_start"] + offset.to_numpy(),
                "n_tokens": n_tokens,
                "chunk_offset": np.full(len(doc_id), chunk["offset"]),
                "ids": arrays.to_binary(ids, bounds),
            }
            yield pa.record_batch(columns).filter(
                (np.diff(bounds) == n_tokens.to_numpy()) == whole
            )


def _concat_fragments() -> Column:
    """Return an aggregate expression that concatenates a document's fragments in chunk order.

    The cast to string is safe because it preserves the raw bytes.
    """
    sorted_fragments = sort_array(collect_list(struct("chunk_offset", "ids")))["ids"]
    return concat_ws("", sorted_fragments.cast("array<string>")).cast("binary")
