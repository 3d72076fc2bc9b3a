"""Synthetic texts and columns for tests."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "\0",
    "...",
    "É\u0301 İ ΣΑΣ ǅ\u00a0ß 漢字 🙂\u2028\ufffd \U0010ffff",
    "x" * 3000,
]


def words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, 40 per line."""
    tokens = words(Random(seed), n_words)
    return "\n".join(
        " ".join(tokens[start : start + 40]) for start in range(0, n_words, 40)
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose ``names`` collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("other") for name in names.split()})
