"""Jobs that apply each corpus operator to the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm import jaccard, language_model, mixing, packing, token_files, warc
from kerbstone.llm.language_id import LanguageIdentifier
from kerbstone.llm.quality import QualityFilter
from kerbstone.llm.tokenizing import TOKEN_TYPE
from kerbstone.llm.toxicity import ToxicityClassifier
from kerbstone.llm.vector_search import PartitionIndex, filter_valid_vectors
from kerbstone.sources.tables import Outputs, read_table

END_ID = 2
STORAGE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
NEIGHBORS = 20
QUERY_EVERY = 20
RECIPE = mixing.MixConfig(weights=(1, 2, 3), budget=1.0, max_epochs=3)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of vocabulary files, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold of a deterministic split by id. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics against the corpus's own language profiles, and flag the documents that pass."""
    docs = read_table(spark, data_dir, "documents")
    return QualityFilter.fit(docs).transform(docs.select("doc_id", "text")).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(1, 5)
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = resolve_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    tokens_dir = Outputs(spark, output_dir).publish(
        "tokens",
        lambda path: token_files.write_token_files(docs, path, vocab_path, END_ID),
    )
    return token_files.read_token_files(spark, tokens_dir).selectExpr(
        "doc_id",
        "start",
        f"length(token_ids) div {TOKEN_TYPE.itemsize} AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, read them back, and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = Outputs(spark, output_dir).publish(
        "archives", lambda path: warc.write_warc(pages, path)
    )

    def get_long(header: str) -> Column:
        return F.try_element_at("headers", F.lit(header.lower())).cast("long")

    size = F.when(
        F.col("record_type") == "revisit", get_long(warc.PAYLOAD_LENGTH_HEADER)
    ).otherwise(F.length("payload"))
    return warc.read_warc(spark, archive_dir).select(
        get_long(warc.PAGE_ID_HEADER).alias("page_id"),
        size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        get_long(warc.ORIGINAL_PAGE_ID_HEADER).alias("refers_to"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, at 0.9 Jaccard similarity over three-word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, with recall measured on a sample."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    index = PartitionIndex.build(vectors)
    queries = index.rows.filter(F.col("id") % QUERY_EVERY == 0).select("id", "vector")
    n_probes, recall = index.calibrate(queries, NEIGHBORS)
    neighbors = index.search(queries, NEIGHBORS, n_probes).withColumnRenamed(
        "id", "vec_id"
    )
    return neighbors.withColumns(
        {"probes": F.lit(n_probes), "sample_recall": F.lit(recall)}
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "text", "lang"
    )
    return (
        LanguageIdentifier.fit(docs.filter("NOT held_out"))
        .transform(docs)
        .drop("text", "lang")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 1, 2 and 3."""
    report = mixing.mix_report(read_table(spark, data_dir, "documents"), RECIPE)
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "text"
    )
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return ToxicityClassifier.fit(docs, labels).transform(docs).drop("text")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of up to 1,024 tokens, and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(docs, vocab_path, END_ID, SEQUENCE_TOKENS)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )
