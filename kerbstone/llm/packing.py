"""Pack documents into training sequences of bounded length, splitting only those that exceed it."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from kerbstone.llm.batches import (
    limit_arrow_batch_size,
    to_record_batch,
    extend_schema,
    sanitize_text,
    slice_text_batches,
)
from kerbstone.llm.bins import best_fit_decreasing, improve_packing
from kerbstone.llm.tokenizing import make_encoder_factory
from kerbstone.runtime import materialize_with_count, spread, get_parallelism

POOL_PIECES = 8192
# A very large corpus has millions of pools, so cap the partition count at this multiple of the session's parallelism.
MAX_WAVES = 16


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize full texts and split them into chunks of ``capacity`` tokens. Only the first chunk may be shorter.

    Returns the id, the zero-based chunk index ``piece``, its ``start`` in the document, ``length``, and ``token_ids``
    as little-endian uint32. Each document ends with ``end_id``, the only token of a null or empty text. Each
    row is chunked independently, even if its id is null or duplicated. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_file, end_id)
    texts = spread(
        docs.select(
            F.col(quoted(id_column)).alias("id"), sanitize_text(text).alias("text")
        )
    )
    schema = extend_schema(
        texts.select("id"), "piece int, start long, length long, token_ids binary"
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, offsets = get_encoder().encode(batch["text"])
            chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_idx = offsets_to_row_indices(chunk_offsets)
            chunk_idx = np.arange(len(doc_idx))
            bounds = np.append(
                0,
                offsets[doc_idx + 1]
                - (chunk_offsets[doc_idx + 1] - 1 - chunk_idx) * capacity,
            )
            columns = {
                "id": batch["id"].take(doc_idx),
                "piece": chunk_idx - chunk_offsets[doc_idx],
                "start": bounds[:-1] - offsets[doc_idx],
                "length": np.diff(bounds),
                "token_ids": to_binary_column(tokens, bounds),
            }
            yield to_record_batch(columns, schema)

    return texts.mapInArrow(chunk_batches, schema).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    length: str = "length",
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, heuristically minimizing the sequence count.

    Full-length chunks skip the shuffle. The rest are hash-partitioned into pools of about ``pool_pieces``
    chunks, so pools have similar length distributions. Each pool is packed with best-fit decreasing and
    improved by swaps (see ``bins``). Rounding overhead is less than one sequence per pool.

    Duplicate rows are packed independently. Rows whose length is null, below 1 or above ``capacity`` get nulls.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces empty output.
    """
    row = F.struct(
        *[F.col(quoted(name)) for name in chunks.drop("sequence_id", "offset").columns]
    ).alias("row")
    size = F.coalesce(F.col(quoted(length)).cast("long"), F.lit(0)).alias("size")
    is_short = f"size BETWEEN 1 AND {capacity - 1}"
    # Row ids distinguish duplicate rows. Materializing them keeps them stable across downstream task retries.
    indexed_chunks, n_short = materialize_with_count(
        chunks.select(row, size, F.monotonically_increasing_id().alias("number")),
        is_short,
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sequence_ids, offsets = _assign_sequences(
            pool["size"].to_numpy(), pool["number"].to_numpy(), capacity
        )
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_pools = max(math.ceil(n_short / pool_pieces), 1)
    packed = (
        indexed_chunks.filter(is_short)
        .withColumn("pool", F.pmod(F.xxhash64("number"), F.lit(n_pools)).cast("int"))
        .repartitionById(
            min(n_pools, MAX_WAVES * get_parallelism(chunks.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            extend_schema(
                indexed_chunks.select("row"), "sequence_id long, offset long"
            ),
        )
    )
    is_full = F.col("size") == capacity
    passthrough = indexed_chunks.filter(f"NOT ({is_short})").select(
        "row",
        F.when(is_full, F.col("number")).alias("sequence_id"),
        F.when(is_full, 0).cast("long").alias("offset"),
    )
    return packed.unionByName(passthrough).select("row.*", "sequence_id", "offset")


def _assign_sequences(
    sizes: np.ndarray, numbers: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id (the row id of the sequence's first chunk) and its offset in that sequence."""
    bins = improve_packing(best_fit_decreasing(sizes.tolist(), capacity), capacity)
    slot_sizes = np.fromiter(itertools.chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    slot_by_chunk = np.empty(len(slot_sizes), np.int64)
    slot_by_chunk[np.lexsort((numbers, sizes))] = np.argsort(slot_sizes, kind="stable")
    first_slots = bin_offsets[offsets_to_row_indices(bin_offsets)][slot_by_chunk]
    token_offsets = lengths_to_offsets(slot_sizes)
    return (
        numbers[np.argsort(slot_by_chunk)][first_slots],
        token_offsets[slot_by_chunk] - token_offsets[first_slots],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``token_ids`` and chunk starts in ``boundaries``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
            ).alias("token_ids"),
            F.col("pieces.offset").alias("boundaries"),
        )
    )
