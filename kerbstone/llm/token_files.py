"""Read and write a tokenized corpus as a folder of compressed, seekable files.

The documents' token ids form one stream in ascending order of the id column, split into one file per task. A file
contains, in order: patched frame-of-reference blocks (see ``pfor``); an index of block byte offsets; an Arrow
stream of document ids and lengths; and a footer with the offsets of the index and the Arrow stream. The Parquet
table ``manifest`` lists the files and their offsets in the token stream, and is written last.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import to_binary_column, chunk_row_ranges, lengths_to_offsets
from kerbstone.llm.batches import (
    SLICE_ROWS,
    limit_arrow_batch_size,
    to_record_batch,
    extend_schema,
    sanitize_text,
    slice_text_batches,
)
from kerbstone.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from kerbstone.llm.task_files import resolve_new_output_folder, create_file, open_file
from kerbstone.llm.tokenizing import TOKEN_TYPE, make_encoder_factory
from kerbstone.runtime import get_parallelism
from kerbstone.sources import files
from kerbstone.sources.tables import read_committed_parquet

MAGIC = b"KSPFOR01"
FOOTER_FORMAT = "<QQ8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
READ_TOKENS = 1 << 18


class TokenFileWriter:
    """Appends documents to a file. Blocks span document boundaries, so only the last block is padded."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self._sink = sink
        self._percentile = percentile
        self._pending = np.empty(0, TOKEN_TYPE)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[pa.RecordBatch] = []

    def append(
        self, document_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        # Copy the ids so that the buffer they share with the texts can be freed.
        self._documents.append(
            pa.record_batch(
                {"id": pa.concat_arrays([document_ids]), "length": np.diff(offsets)}
            )
        )
        tokens = np.concatenate([self._pending, tokens])
        aligned_length = len(tokens) - len(tokens) % BLOCK_VALUES
        self._write_blocks(tokens[:aligned_length])
        self._pending = tokens[aligned_length:]

    def finish(self) -> pa.RecordBatch:
        """Write the indexes and return the ``id`` and ``length`` of the file's documents."""
        self._write_blocks(self._pending)
        index = lengths_to_offsets(np.concatenate(self._block_sizes)).astype("<i8")
        documents = pa.concat_batches(self._documents)
        self._sink.write(index.tobytes())
        self._sink.write(documents.schema.serialize())
        self._sink.write(documents.serialize())
        self._sink.write(
            struct.pack(FOOTER_FORMAT, index[-1], index[-1] + index.nbytes, MAGIC)
        )
        return documents

    def _write_blocks(self, tokens: np.ndarray) -> None:
        if len(tokens):
            data, sizes = encode_blocks(tokens, self._percentile)
            self._sink.write(data)
            self._block_sizes.append(sizes)


class TokenFile:
    """Random-access token file reader. Document ``i`` has id ``document_ids[i]`` and starts at token ``offsets[i]``."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("Not a complete token file.")
        index_offset, documents_offset, _ = struct.unpack(FOOTER_FORMAT, footer)
        documents = pa.ipc.open_stream(
            source.read_at(footer_offset - documents_offset, documents_offset)
        ).read_next_batch()
        self._source = source
        self._block_starts = np.frombuffer(
            source.read_at(documents_offset - index_offset, index_offset), "<i8"
        )
        self.document_ids = documents["id"]
        self.offsets = lengths_to_offsets(documents["length"].to_numpy())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the non-empty token range ``[start, end)``, decoding only the blocks that contain it."""
        block_offsets = self._block_starts[
            start // BLOCK_VALUES : (end - 1) // BLOCK_VALUES + 2
        ]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_VALUES :
        ][: end - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    percentile: float = 90,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids to a new folder.

    A null or empty text is encoded as just the end id. Every row is written, including duplicates: null ids sort
    last, and a hash of the text breaks ties between equal ids. Other columns are ignored. An empty input produces
    a folder without token files. ``percentile`` is the percentage of a block's values that must fit its bit width.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    spark = docs.sparkSession
    folder = resolve_new_output_folder(spark, folder)
    limit_arrow_batch_size(spark)
    get_encoder = make_encoder_factory(spark, tokenizer_file, end_id)
    texts_df = docs.select(
        F.col(quoted(id_column)).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = extend_schema(
        texts_df.select(F.col("id").alias("first_id")),
        "file string, n_documents long, n_tokens long",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}.pfor"
        with create_file(folder, name) as sink:
            writer = TokenFileWriter(sink, percentile)
            for batch in itertools.chain([first_batch], slices):
                writer.append(batch["id"], *get_encoder().encode(batch["text"]))
            documents = writer.finish()
        counts = {
            "n_documents": [len(documents)],
            "n_tokens": [documents["length"].to_numpy().sum()],
        }
        yield to_record_batch(
            {"first_id": documents["id"][:1], "file": [name], **counts}, schema
        )

    # The hash lets rows with the same id span partitions, and keeps texts out of the range partitioner's sample.
    sort_keys = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    manifest_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    stream_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df.withColumn("start", stream_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per document: its id, its ``start`` offset in the stream, and little-endian uint32 ``token_ids``."""
    folder = files.qualify_path(spark, folder)
    manifest_df = read_committed_parquet(spark, f"{folder}/manifest")
    schema = extend_schema(
        manifest_df.select(F.col("first_id").alias("id")),
        "start long, token_ids binary",
    )

    def read_file(name: str, stream_offset: int) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/{name}") as source:
            token_file = TokenFile(source)
            for start, end in chunk_row_ranges(
                token_file.offsets, READ_TOKENS, SLICE_ROWS
            ):
                offsets = token_file.offsets[start : end + 1]
                tokens = to_binary_column(
                    token_file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = {
                    "id": token_file.document_ids[start:end],
                    "start": stream_offset + offsets[:-1],
                    "token_ids": tokens,
                }
                yield to_record_batch(columns, schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"])

    repartitioned_df = manifest_df.select("file", "start").repartition(
        get_parallelism(spark)
    )
    return repartitioned_df.mapInArrow(read_files, schema).withColumnRenamed(
        "id", id_column
    )
