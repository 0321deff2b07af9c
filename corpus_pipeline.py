"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory, and fits any model
it needs on its input documents only. Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import jaccard, mixing, packing
from kerbstone.llm.language_id import LanguageIdentifier
from kerbstone.llm.quality import QualityFilter
from kerbstone.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    RECIPE,
    SEQUENCE_TOKENS,
    resolve_tokenizer_path,
)
from kerbstone.runtime import materialize, release
from kerbstone.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or diverge from prose in every language."""
    return QualityFilter.fit(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return mixing.mix_documents(docs, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's ``token_ids``, ``sequence_id`` and ``offset``."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
