from __future__ import annotations

import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from kerbstone.llm import pfor, queries, tokenizing
from kerbstone.llm.arrays import lengths_to_offsets
from kerbstone.llm.task_files import create_file
from kerbstone.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from kerbstone.llm.tokenizing import WordEncoder
from tests.comparing import assert_rows_equal, read_rows, to_tuples
from tests.llm.corpora import (
    documents,
    id_bytes,
    make_edge_case_rows,
    reference_token_ids,
    prose,
)

# Whitespace variants, characters that normalization changes or composes, and word-boundary cases.
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r  \x85\x1c\x7f\0absZ'.,!1éÉ×ßẞİΣ中𝐀́가",
    "<|endoftext|>",
]


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_vocabulary", "byte_vocabulary"])
def test_cached_word_encoding_matches_full_text_encoding(request, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 512)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    vocabulary_path = request.getfixturevalue(name)
    rng = random.Random(1)
    encoder = WordEncoder(Path(vocabulary_path).read_text(encoding="utf-8"), 2)
    assert encoder.goes_by_word
    for _ in range(6):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(1500)
        ]
        assert encode_texts(encoder, texts) == reference_token_ids(
            vocabulary_path, texts
        )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(byte_vocabulary):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer.to_str(), 2)
    text = "One, two.\nThree"
    assert not encoder.goes_by_word
    assert encode_texts(encoder, [text]) == [[*tokenizer.encode(text).ids, 2]]


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), min_size=1, max_size=60
    ),
    st.integers(1, 900),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip(choices, count, percentile):
    values = np.random.default_rng(count).choice(np.array(choices, np.uint32), count)
    data, sizes = pfor.encode_blocks(values, percentile)
    assert (
        pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outliers_are_patched_without_increasing_bit_width():
    values = 40_000 + np.arange(pfor.BLOCK_VALUES) % 8
    values[[3, 200]] = 2**32 - 1
    data, _ = pfor.encode_blocks(values, 90)
    assert data[: pfor.HEADER.itemsize].view(pfor.HEADER).tolist() == [
        (40_000, 3, 2, 4)
    ]
    assert len(data) == pfor.HEADER.itemsize + 3 * pfor.BYTES_PER_BIT + 2 * 5


def test_reader_supports_range_reads_and_rejects_truncated_file():
    tokens = np.random.default_rng(0).integers(0, 50_000, 2000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, 90)
    writer.append(pa.array(["a", "b"]), tokens[:700], np.array([0, 1, 700]))
    writer.append(pa.array(["c"]), tokens[700:], np.array([0, 1300]))
    writer.finish()
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert (token_file.document_ids.to_pylist(), token_file.offsets.tolist()) == (
        ["a", "b", "c"],
        [0, 1, 700, 2000],
    )
    for start, end in itertools.combinations(
        [0, 1, 255, 256, 257, 1024, 1999, 2000], 2
    ):
        assert token_file.tokens(start, end).tolist() == tokens[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_failed_write_attempt_leaves_no_visible_file(tmp_path):
    with pytest.raises(TimeoutError), create_file(str(tmp_path), "part-0") as sink:
        sink.write(b"half")
        raise TimeoutError
    assert not list(tmp_path.glob("part-*"))
    for _ in range(2):
        with create_file(str(tmp_path), "part-0") as sink:
            sink.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("part-*")] == [b"whole"]


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, settings_of, tmp_path, word_vocabulary
):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    token_dir = str(tmp_path / "50% of tokens")
    rows = [*make_edge_case_rows(), *[(i, prose(rng, i)) for i in range(80, 0, -1)]]
    write_token_files(documents(spark, rows), token_dir, word_vocabulary, 2)
    actual = sorted(
        to_tuples(read_token_files(spark, token_dir)), key=lambda row: row[1]
    )

    assert len(list(Path(token_dir).glob("*.pfor"))) > 1
    assert [row[0] for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row[1] for row in actual] == list(
        itertools.accumulate((len(row[2]) // 4 for row in actual[:-1]), initial=0)
    )
    expected = zip(
        [row[0] for row in rows],
        map(id_bytes, reference_token_ids(word_vocabulary, [row[1] for row in rows])),
    )
    assert sorted(((row[0], row[2]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), token_dir, word_vocabulary, 2)


def test_empty_table_round_trips(spark, output_dir, word_vocabulary):
    write_token_files(documents(spark, []), output_dir, word_vocabulary, 2)
    assert read_token_files(spark, output_dir).isEmpty()


def test_job_matches_reference_token_ids(spark, small_dir, word_vocabulary):
    docs = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    token_ids = reference_token_ids(word_vocabulary, [row["text"] for row in docs])
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(id_bytes(ids)))
        for row, ids, offset in zip(docs, token_ids, offsets)
    ]
    assert_rows_equal(queries.token_file_digests(spark, small_dir), expected)
