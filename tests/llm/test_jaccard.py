from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import corpus_counts, group_links, queries, shingle_groups
from kerbstone.llm.jaccard import drop_near_duplicates, jaccard_components
from kerbstone.llm.shingle_groups import (
    ShingleGroup,
    ShingleClass,
    build_groups,
    link_groups,
)
from tests.comparing import assert_rows_equal, read_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words


def brute_force_jaccard(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    """Return each row's ID, shingle count, component ID and link count by comparing all pairs."""
    tokenized_texts = [split_words(row[1], lower=True) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized_texts
    ]
    link_counts = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return list(
        zip(
            [row[0] for row in rows],
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate edited copies, sliding windows, one-slot template variants, texts sharing a passage, and short texts."""
    texts, passage = [], prose(rng, 70)
    for size in (30, 80, 200):
        words = split_words(prose(rng, size))
        for _ in range(25):
            edited = list(words[: size - rng.randrange(4)])
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["the", "THE", "of", str(rng.random())]
                )
            texts.append(" ".join(edited))
    texts += [
        " ".join(f"w{i}" for i in range(start, start + 60)) for start in range(0, 90, 3)
    ]
    texts += [f"{passage} {i}" for i in range(15)]
    texts += [
        f"{passage} {prose(rng, size)}" for size in (5, 6, 7, 12, 16, 17, 40, 40, 90)
    ]
    return texts + [
        " ".join(rng.choices("aAbÉé", k=rng.randrange(8))) for _ in range(60)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "members"), [(3, 90, 4), (5, 80, 1024), (1, 50, 7)]
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shingle_groups, "MAX_MEMBERS", members)
    rng = random.Random(width)
    texts = make_near_duplicate_texts(rng)
    rows = [
        *zip(rng.sample(range(5000), len(texts)), texts, strict=True),
        *make_edge_case_rows(),
        (None, texts[0]),
    ]
    assert_rows_equal(
        jaccard_components(documents(spark, rows), width, percent / 100),
        brute_force_jaccard(rows, width, percent),
    )


def test_group_is_not_deserialized_when_similarity_bound_is_below_threshold():
    def make_group(shingles: range, **overrides) -> ShingleGroup:
        shared_shingles = np.array(shingles, np.uint64)
        (record,) = build_groups(
            [
                ShingleClass(
                    bytes([shingles[-1]]),
                    2,
                    len(shared_shingles),
                    shared_shingles,
                    shared_shingles[:1],
                )
            ]
        )
        return ShingleGroup(pa.array([record | overrides])[0])

    threshold = Fraction(9, 10)
    assert (
        link_groups(
            make_group(range(10)),
            make_group(range(8), members=b"unreadable"),
            threshold,
        )
        is None
    )
    assert link_groups(make_group(range(10)), make_group(range(9)), threshold)[
        "links"
    ].tolist() == [2, 2]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(7)
    text = prose(rng, 100)
    other_text = prose(rng, 100)
    expected = [
        (2, f"{text} more", "aa", "web"),
        (3, other_text),
        (3, "same id"),
        (None, "no id"),
        (8, None),
        (9, ""),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (4, text),
            (None, text),
            (3, other_text),
            (8, None),
            (7, other_text.upper()),
        ],
    )
    assert_rows_equal(drop_near_duplicates(docs), documents(spark, expected).collect())


@pytest.fixture
def tiny_groups(monkeypatch):
    """Lower the group limits so that a few dozen near-duplicates are treated as a large cluster."""
    monkeypatch.setattr(shingle_groups, "MAX_MEMBERS", 4)
    monkeypatch.setattr(group_links, "FEW_FULL_GROUPS", 0)


def test_pruning_pairs_within_clusters_preserves_components(
    spark, settings_of, tiny_groups
):
    settings_of({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chain = [
        " ".join(f"c{i}" for i in range(start, start + 40)) for start in range(150)
    ]
    rows = list(enumerate([*make_near_duplicate_texts(random.Random(3)), *chain]))
    expected_ids = {
        (component,) for _, _, component, _ in brute_force_jaccard(rows, 5, 80)
    }
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), expected_ids
    )


def test_large_cluster_needs_about_one_comparison_per_group(
    spark, monkeypatch, tiny_groups
):
    original_compare = group_links._compare
    pair_counts = []

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(group_links, "_compare", compare_spy)
    words = [f"w{i}" for i in range(400)]
    rows = list(
        enumerate(
            " ".join(words[head : 400 - tail])
            for head in range(20)
            for tail in range(20)
        )
    )
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), [(0,)]
    )
    assert 0 < sum(pair_counts) < 2 * len(rows) / shingle_groups.MAX_MEMBERS


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert_rows_equal(
        queries.near_duplicate_components(spark, small_dir),
        brute_force_jaccard(rows, 3, 90),
    )
