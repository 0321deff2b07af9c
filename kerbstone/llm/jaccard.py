"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Compute the document frequency of each shingle. A shingle unique to one document cannot contribute to
   an overlap, so it counts towards the set size but has no column in the matrix.
2. Collapse documents with the same set size and shared shingles into an equivalence class, joined only once.
3. Sort classes by MinHash and split them into groups of bounded size. Each group stores its shingle union.
4. Apply prefix filtering: two matching sets must share one of their few rarest shingles. Only those matrix
   columns are probed for candidate groups, so common passages add no work.
5. Use a query's overlap with a group's union as an upper bound on its overlap with each member. For groups
   whose bound reaches the threshold, compute exact overlaps with one matrix product (see ``shingle_groups``).

``group_links`` implements steps 3 to 5. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    rank_hashes,
    sorted_distinct,
)
from kerbstone.llm.corpus_counts import CorpusBlock, EncodedCorpus
from kerbstone.llm.group_links import every_link, spanning_links
from kerbstone.llm.words import extend_hashes
from kerbstone.operators.components import component_labels
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import materialize, release, short_lived_shuffles

_SET_COLUMNS = "size long, class binary, anchor long, shared binary, probes binary, is_clique boolean"

Linker = Callable[[DataFrame, Fraction], DataFrame]


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its set of ASCII-lowercased shingles of ``width`` words; a shorter text
    forms a single shingle. Two documents are linked if their Jaccard similarity is greater than or equal to
    ``threshold``. ``component_id`` is the smallest id in the connected component.

    Texts that are null or contain no words have no shingles or links. Duplicate rows count as separate
    documents and link to each other. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    return _similarity_join(docs, width, threshold, id_column, text, every_link).select(
        F.col("row.id").alias(id_column),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` component, preserving all columns.

    Rows with the same id and text are deduplicated even if the text has no words. Link counts are not needed
    here, so large clusters of near-duplicates are not compared pairwise.
    """
    retained_keys = (
        _similarity_join(docs, width, threshold, id_column, text, spanning_links)
        .filter("row = first")
        .select("row")
        .distinct()
    )
    keyed_docs = docs.select(
        _row_key(id_column, text).alias("row"), F.struct("*").alias("columns")
    )
    return (
        keyed_docs.dropDuplicates(["row"])
        .join(retained_keys, "row")
        .select("columns.*")
    )


def _row_key(id_column: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish rows that share an id."""
    doc_id = F.col(quoted(id_column))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(quoted(text)).alias("hash"),
    )


def _similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    id_column: str,
    text: str,
    find_links: Linker,
) -> DataFrame:
    """Return each ``row`` with ``n_shingles``, ``n_links`` from ``find_links`` and its component's ``first`` row."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    corpus = EncodedCorpus(docs, text, _row_key(id_column, text))
    frequencies = corpus.count(partial(_block_shingle_frequencies, width))
    shingle_sets = corpus.finish(
        [frequencies],
        partial(_compute_set_columns, width, min_similarity),
        _SET_COLUMNS,
    )
    with short_lived_shuffles(docs.sparkSession):
        links = find_links(_classes(shingle_sets), min_similarity)
        labels = component_labels(links.selectExpr("root AS src", "class AS dst"))
        classes = materialize(_aggregate_class_links(shingle_sets, links, labels))
        result = materialize(_members(shingle_sets, classes))
    release(shingle_sets, links, labels, classes)
    return result


def _shingle_sets(
    width: int, block: CorpusBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and a ragged array of each document's indices into them."""
    word_hashes = block.vocabulary.take(block.codes)
    doc_indices = offsets_to_row_indices(block.offsets)
    remaining_words = block.offsets[1:].take(doc_indices) - np.arange(len(word_hashes))
    shingle_hashes = word_hashes
    for shift in range(1, width):
        shingle_hashes = np.where(
            remaining_words > shift,
            extend_hashes(shingle_hashes, np.roll(word_hashes, -shift)),
            shingle_hashes,
        )
    starts = np.flatnonzero(
        remaining_words >= np.minimum(np.diff(block.offsets), width).take(doc_indices)
    )
    unique_indices, ranks = rank_hashes(shingle_hashes.take(starts))
    packed_pairs = sorted_distinct(doc_indices.take(starts) << 32 | ranks)
    offsets = np.searchsorted(packed_pairs, np.arange(len(block.offsets)) << 32)
    return (
        shingle_hashes.take(starts.take(unique_indices)),
        packed_pairs & 0xFFFFFFFF,
        offsets,
    )


def _block_shingle_frequencies(
    width: int, block: CorpusBlock
) -> tuple[np.ndarray, np.ndarray]:
    shingles, shingle_indices, _ = _shingle_sets(width, block)
    return shingles, np.bincount(shingle_indices)


def _compute_set_columns(
    width: int, threshold: Fraction, block: CorpusBlock, counts: list[np.ndarray]
) -> dict[str, Any]:
    """Compute ``_SET_COLUMNS``, populating only ``size`` for documents with too few shared shingles to link."""
    shingles, shingle_indices, offsets = _shingle_sets(width, block)
    frequencies = counts[0].take(shingle_indices)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = np.diff(lengths_to_offsets(frequencies > 1)[offsets]) - min_overlap
    columns = {
        name: [None] * len(sizes)
        for name in ("class", "anchor", "shared", "probes", "is_clique")
    }
    for row in np.flatnonzero((sizes > 0) & (slack >= 0)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        size = int(sizes[row])
        is_shared = frequencies[doc_slice] > 1
        shared = shingles[shingle_indices[doc_slice][is_shared]]
        rarest_first = shared[
            np.argsort(frequencies[doc_slice][is_shared], kind="stable")
        ]
        columns["class"][row] = xxhash.xxh3_128_digest(shared, size)
        # Edits introduce rare shingles, so a MinHash of the more frequent ones matches for almost all near-duplicates.
        columns["anchor"][row] = int(rarest_first[slack[row] :].max() >> 1)
        columns["shared"][row] = shared.tobytes()
        columns["probes"][row] = rarest_first[: slack[row] + 1].tobytes()
        columns["is_clique"][row] = len(shared) >= threshold * (2 * size - len(shared))
    return {"size": sizes, **columns}


def _classes(shingle_sets: DataFrame) -> DataFrame:
    return (
        shingle_sets.filter("class IS NOT NULL")
        .groupBy("class", "size", "anchor")
        .agg(
            F.count("*").alias("copies"),
            F.first("shared").alias("shared"),
            F.first("probes").alias("probes"),
        )
    )


def _aggregate_class_links(
    shingle_sets: DataFrame, links: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the link count, ``first`` row and component ``label`` for each class that has links."""
    intra_class_links = F.greatest(F.count_if("is_clique") - 1, F.lit(0)).alias("inner")
    classes = (
        shingle_sets.filter("class IS NOT NULL")
        .groupBy("class")
        .agg(F.min("row").alias("first"), intra_class_links)
    )
    return (
        classes.join(
            links.groupBy("class").agg(F.sum("links").alias("outer")), "class", "left"
        )
        .join(labels.withColumnRenamed("member", "class"), "class", "left")
        .selectExpr(
            "class",
            "first",
            "coalesce(label, class) AS label",
            "inner + coalesce(outer, 0) AS n_links",
        )
        .filter("n_links > 0")
    )


def _members(shingle_sets: DataFrame, classes: DataFrame) -> DataFrame:
    representatives = classes.groupBy("label").agg(F.min("first").alias("first"))
    class_lookup = salted_lookup(
        classes.drop("first"), representatives, ["label"], ["class"], "inner"
    )
    rows = shingle_sets.select(
        "row", "class", "size", F.col("_metadata.row_index").alias("position")
    )
    joined = salted_lookup(
        rows.filter("class IS NOT NULL"), class_lookup, ["class"], ["row", "position"]
    )
    return joined.unionByName(
        rows.filter("class IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "row",
        "size AS n_shingles",
        "coalesce(first, row) AS first",
        "coalesce(n_links, 0) AS n_links",
    )
