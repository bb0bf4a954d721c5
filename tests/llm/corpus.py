"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightmill.common.sizing import create_small_df


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def lowered_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic ten-word sentences, three per line, with Zipf-like word frequencies."""
    rng, parts = random.Random(seed), []
    for position in range(1, n_words + 1):
        word_id = int(5000 ** rng.random())
        word = "".join(
            "ba de fi go hu ka le mi no pu".split()[int(d)] for d in str(word_id)
        )
        is_sentence_end = position % 10 == 0 or position == n_words
        parts.append(
            word + ("." if is_sentence_end else "") + (" " if position % 30 else "\n")
        )
    return "".join(parts).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Éa ÉA éa a b   😀 漢字\x00 ▁",
    "a b c a b c a b",
    make_text(1),
    make_text(1),
    "x" * 100_000,
    make_text(2, 60_000),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or require quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "row", "a.b c")})
