"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbstone.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Maps each language to its function words and the syllables used to generate other words.
LANGUAGES = {
    "aa": (
        "the of and to a in is it".split(),
        "th er on an re he in ed nd ha at en".split(),
    ),
    "bb": (
        "der die und den von zu das mit".split(),
        "sch ung keit ein ber pf tz ü ä ver ge".split(),
    ),
    "cc": ("и в не на я что он с".split(), "ст но то ен ов ни ра во ко ть пр".split()),
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id row size key draw label rank class block score kept copies start length offset sequence_id page body "
    "number vector partition n_words component_id _salt odd.name"
).split()


def prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    function_words, syllables = LANGUAGES[language]
    words = [
        (
            rng.choices(
                function_words, [1 / rank for rank in range(1, len(function_words) + 1)]
            )[0]
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and one ID with two texts."""
    rng = random.Random(0)
    duplicate_row = (9006, prose(rng, 60), "aa", "web")
    return [
        (9000, None, None, None),
        (9001, "", "aa", ""),
        (9002, " \t\n\r\v\f ", "aa", "web"),
        (9003, prose(rng, 30_000), "aa", "books"),
        (9004, "x" * 3000, None, "web"),
        (9005, "ÉTÉ été 中文 😀 <|endoftext|> it's\x00 12 + 3\n\n#1 | $2", "aa", None),
        duplicate_row,
        duplicate_row,
        (9007, prose(rng, 40), "aa", "web"),
        (9007, prose(rng, 41), "aa", "web"),
        (None, prose(rng, 70), "aa", "web"),
        (-5, "1234 !!", "aa", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with all the conflicting columns added. Short rows are padded with nulls."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^ \t-\r]+", (text or "").translate(translation_table))


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None], eos_id: int = 2
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
