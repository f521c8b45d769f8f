"""Token IDs round-trip through bit and byte planes, chunks and files."""

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from loadcast.llm import jobs, planes
from loadcast.llm.support import arrays
from loadcast.llm.token_ids import TextEncoder
from loadcast.llm.token_store import ChunkFormat, read_token_store, write_token_store
from loadcast.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import generate_text, table


def read_stored_tokens(spark, store_dir, offset_range=None):
    rows = sorted(
        read_token_store(spark, str(store_dir), offset_range).collect(),
        key=lambda row: row.start,
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(deadline=None)
@given(st.data(), st.sampled_from(["<u2", "<u4"]), st.sampled_from([1, 8]))
def test_planes_round_trip(data, dtype, plane_bits):
    token_ids = data.draw(st.lists(st.integers(0, np.iinfo(dtype).max), min_size=1))
    frames = planes.compress_planes(np.array(token_ids, dtype), plane_bits, 1)
    assert len(frames) == np.iinfo(dtype).bits // plane_bits
    assert (
        planes.decompress_planes(frames, plane_bits, len(token_ids)).tolist()
        == token_ids
    )


def test_corrupted_plane_raises_error():
    low, high = planes.compress_planes(
        np.arange(200, dtype="<u2"), planes.BYTE_PLANES, 1
    )
    with pytest.raises(zstandard.ZstdError):
        planes.decompress_planes(
            [low[:50] + b"\xff" + low[51:], high], planes.BYTE_PLANES, 200
        )


def test_fragment_encoding_matches_whole_text_encoding(tricky_texts, library_ids):
    encoder = TextEncoder(read_tokenizer())
    for texts in (tricky_texts[:2000], tricky_texts[1000:], [None, ""]):
        actual = arrays.to_lists(*encoder.encode(pa.array(texts)))
        assert actual.to_pylist() == list(map(library_ids, texts))


def test_other_tokenizers_fall_back_to_whole_text_encoding(library_ids):
    lowercase_config = json.loads(read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    encoded = TextEncoder(json.dumps(lowercase_config)).encode(
        pa.array(["Hello World", None])
    )
    assert arrays.to_lists(*encoded).to_pylist() == [library_ids("hello world"), []]


@pytest.mark.parametrize("plane_bits", [planes.BIT_PLANES, planes.BYTE_PLANES])
def test_edge_case_documents_round_trip_in_order(
    spark, folder, library_ids, plane_bits
):
    rng = random.Random(6)
    rows = [
        (-3, None),
        (-2, ""),
        (-1, "a<|endoftext|>!"),
        (0, generate_text(rng, 30_000)),
    ]
    rows += (
        [(n, generate_text(rng, n)) for n in range(1, 80)]
        + [(90, "twice")] * 2
        + [(None, "no id")]
    )
    docs_df = table(spark, rows).selectExpr(
        "*", "1 AS start", "2 AS _origin", "3 AS part"
    )
    index_df = write_token_store(
        docs_df, str(folder), 0, chunk_format=ChunkFormat(500, plane_bits)
    )

    token_ids = [[*library_ids(text), 0] for _, text in rows]
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = [
        (row[0], offset, ids) for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert read_stored_tokens(spark, folder) == expected
    assert (
        read_stored_tokens(spark, folder, range(offsets[3], offsets[3] + 1))
        == expected[3:4]
    )
    assert (
        read_stored_tokens(spark, folder, range(offsets[3] + 1, offsets[60]))
        == expected[4:60]
    )

    chunks = index_df.orderBy("start").collect()
    chunk_offsets = list(accumulate((chunk.n_ids for chunk in chunks), initial=0))
    assert [chunk.start for chunk in chunks] + [offsets[-1]] == chunk_offsets
    assert all(a.n_ids == 500 for a, b in zip(chunks, chunks[1:]) if a.part == b.part)


def test_empty_store_is_readable_and_never_overwritten(spark, folder):
    assert write_token_store(table(spark, []), str(folder), 0).isEmpty()
    assert (
        read_stored_tokens(spark, folder)
        == read_stored_tokens(spark, folder, range(5))
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(table(spark, []), str(folder), 0)


def test_job_returns_offset_length_and_checksum_per_document(
    spark, small_dir, library_ids
):
    docs = sorted(jobs.read_table(spark, small_dir, "documents").collect())
    token_ids = [np.array([*library_ids(doc.text), 0], "<u4") for doc in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert sorted(jobs.store_token_ids(spark, small_dir).collect()) == expected
