"""Compute corpus-wide counts of each document's n-grams without exploding to one row per n-gram.

The corpus is stored as blocks of dictionary-encoded words. Each block sends the local counts of its distinct
n-grams and requests their global counts (see ``key_exchange``), then is grouped with the responses. Block size is
bounded, so the counts can scale far beyond a single machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.llm.arrays import compress, decompress, lengths_to_offsets
from kerbstone.llm.batches import (
    limit_arrow_batch_size,
    to_record_batch,
    extend_schema,
    sanitize_text,
    slice_text_batches,
)
from kerbstone.llm.key_exchange import (
    QUESTIONS,
    ExchangeStage,
    resolve_count_requests,
    decode_counts,
)
from kerbstone.llm.words import split_words, string_hashes
from kerbstone.runtime import materialize, release, short_lived_shuffles, spread

BLOCK_BYTES = 2 << 20


class CorpusBlock(NamedTuple):
    """A block of dictionary-encoded documents.

    Document ``i`` has the value ``rows[i]`` and the word hashes ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    rows: pa.Array
    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class EncodedCorpus:
    """An ASCII-lowercased, tokenized corpus in which each document retains its ``row`` value."""

    def __init__(self, docs: DataFrame, text: str, row: Column):
        limit_arrow_batch_size(docs.sparkSession)
        texts = spread(docs.select(row.alias("row"), sanitize_text(text).alias("text")))
        encoded_ddl = "n_words long, vocabulary binary, codes binary, lengths binary"
        schema = extend_schema(texts.select(F.array("row").alias("rows")), encoded_ddl)
        block_bytes = BLOCK_BYTES

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                to_record_batch(_encode_block(batch), schema)
                for batch in slice_text_batches(batches, block_bytes)
            )

        observation = Observation()
        blocks = texts.mapInArrow(encode_batches, schema).withColumn(
            "asker", F.monotonically_increasing_id()
        )
        self._rows = texts.select("row")
        self._blocks = materialize(
            blocks.observe(observation, F.sum("n_words").alias("words"))
        )
        self._hop = ExchangeStage.first(
            observation.get["words"] or 0,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

    def count(
        self, count_block: Callable[[CorpusBlock], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum the per-block counts by key and materialize the responses.

        ``count_block`` must return a block's distinct keys in ascending order, along with their counts.
        """
        stage = self._hop

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded_block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                requester_id = encoded_block["asker"][0].as_py()
                group = encoded_block["group"][0].as_py()
                yield from stage.questions(
                    requester_id, group, *count_block(_decode_block(encoded_block))
                ).to_batches()

        return resolve_count_requests(
            self._blocks.withColumn("group", F.xxhash64("asker")).mapInArrow(
                build_requests, QUESTIONS
            ),
            stage,
        )

    def finish(
        self,
        answers: Sequence[DataFrame],
        compute_columns: Callable[[CorpusBlock, list[np.ndarray]], Mapping[str, Any]],
        columns_ddl: str,
    ) -> DataFrame:
        """Materialize each document's ``row`` and computed columns, then release the blocks and ``answers``.

        ``compute_columns`` receives a block and, for each DataFrame in ``answers``, the global counts of the keys
        that the block requested. It returns the columns declared in ``columns_ddl``.
        """
        schema = extend_schema(self._rows, columns_ddl)
        n_tables = len(answers)

        def process_block(block_parts: pa.Table) -> pa.Table:
            block = _decode_block(block_parts.filter(block_parts["table"].is_null()))
            responses = block_parts.select(["table", "node", "counts"]).drop_null()
            counts = [
                decode_counts(responses.filter(pc.equal(responses["table"], i)))
                for i in range(n_tables)
            ]
            return pa.table(
                to_record_batch(
                    {"row": block.rows, **compute_columns(block, counts)}, schema
                )
            )

        combined = self._blocks
        for table_idx, table in enumerate(answers):
            responses = table.select(
                "asker", "node", "counts", F.lit(table_idx).alias("table")
            )
            combined = combined.unionByName(responses, allowMissingColumns=True)
        with short_lived_shuffles(combined.sparkSession):
            result = materialize(
                combined.groupBy("asker").applyInArrow(process_block, schema)
            )
        release(self._blocks, *answers)
        return result


def _encode_block(batch: pa.RecordBatch) -> dict[str, Any]:
    words = split_words(pc.ascii_lower(batch["text"]))
    return {
        "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
        "n_words": [len(words.codes)],
        "vocabulary": [string_hashes(words.vocabulary).tobytes()],
        "codes": [compress(words.codes)],
        "lengths": [compress(np.diff(words.offsets))],
    }


def _decode_block(encoded_block: pa.RecordBatch | pa.Table) -> CorpusBlock:
    vocabulary, codes, lengths = (
        encoded_block[name][0].as_py() for name in ("vocabulary", "codes", "lengths")
    )
    offsets = lengths_to_offsets(decompress(lengths, np.int64))
    return CorpusBlock(
        encoded_block["rows"][0].values,
        np.frombuffer(vocabulary, np.uint64),
        decompress(codes, np.int32),
        offsets,
    )
