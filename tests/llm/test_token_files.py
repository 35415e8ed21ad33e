import struct
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ambit.llm import queries
from ambit.llm.kernels.token_ids import Encoder
from ambit.llm.kernels.words import ChunkCache
from ambit.llm.tables import resolve_tokenizer_path
from ambit.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import make_documents, generate_text

BYTE_LEVEL_TOKENIZER = resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
TEXT_FRAGMENTS = [
    *"abS'sltdm  \n\t\r1.,é漢😀 \u0085 \u3000\u0301\x1c\x00",
    "'ll",
    "<|endoftext|>",
]


def encode_to_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[queries.ENCODING_TOKENIZER, "word_bpe_49k.json"]
)
def tokenizer_and_encoder(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_to_ids(tokenizer, text) for text in texts
    ]


def test_chunk_cache_evicts_old_chunks_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array(map(len, chunks.to_pylist()), pa.int64())

    cache = ChunkCache(compute_lengths, n_bytes=100)
    for n in [*range(2, 20), 2]:
        assert cache(pa.array([b"x" * n, b"x"], pa.large_binary())).to_pylist() == [
            n,
            1,
        ]
    assert (cache_misses.count(b"x"), cache_misses.count(b"xx")) == (1, 2)


def test_token_index_matches_sequential_encoding(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    start = 0
    expected = []
    for doc in sorted(corpus("documents"), key=lambda doc: doc["doc_id"]):
        ids = [*encode_to_ids(tokenizer, doc["text"]), 2]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert sorted(queries.token_file_index(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_and_selective_reads(spark, tmp_path, encoding, stored):
    session = spark.newSession()
    path = tmp_path / "tokens"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [generate_text(n, 30) for n in range(2000)]
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER)
    layout = TokenFileLayout(encoding, row_group_bytes=10_000, page_rows=20)
    write_token_files(
        make_documents(session, list(enumerate(texts))[::-1]),
        str(path),
        BYTE_LEVEL_TOKENIZER,
        7,
        layout,
    )

    footers = [pq.read_metadata(file) for file in sorted(path.glob("*.parquet"))]
    assert len(footers) > 1 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id_column, ids_column = (
        footers[0].row_group(0).column(index) for index in (0, 4)
    )
    assert (
        stored in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    stream = [token for text in texts for token in [*encode_to_ids(tokenizer, text), 7]]
    [row] = read_token_files(session, str(path)).filter("doc_id = 1500").collect()
    assert (
        tokenizer.decode(row.ids[:-1]) == texts[1500]
        and stream[row.start : row.start + row.n_tokens] == row.ids
    )
    for start, stop in [
        (3, 9),
        (1000, len(stream) * 2 // 3),
        (len(stream) - 5, len(stream) + 5),
        (5, 5),
    ]:
        rows = sorted(read_token_range(session, str(path), start, stop).collect())
        assert [token for row in rows for token in row.ids] == stream[start:stop]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = queries.stored_tokens(
        make_documents(spark, [(5, "a b"), (None, "a"), (5, "a b"), (7, None)])
    ).collect()
    rows.sort(key=lambda row: row.start)
    assert [row[:3] for row in rows] == [(None, 0, 2), (5, 2, 3), (5, 5, 3), (7, 8, 1)]
    assert not queries.stored_tokens(make_documents(spark, [])).collect()
