"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row node bytes copies ranges cut score spans kept count word size shard slot hash item bands "
    "held_out text_key component verdict start length offset sequence_id ids toxic axis0 position"
).split()

_SYLLABLES = "ka lo mi ne ru sa té vo zü pel dor qui".split()


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(Random(seed), num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], F.lit("extra"))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long texts, duplicate rows, and duplicate or null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, generate_text(9004, 40_000)),
        (9005, "ab" * 40_000),
        (9006, generate_text(9006, 60)),
        (9006, generate_text(9006, 60)),
        (9007, generate_text(9007, 50)),
        (9007, generate_text(9008, 50)),
        (None, generate_text(9009, 50)),
        (None, None),
        (-5, "Ünïcode 𝔘 and NUL \0 no\N{NO-BREAK SPACE}split 中文"),
    ]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
