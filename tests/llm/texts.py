"""Synthetic texts and document DataFrame builders for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "1234 5678 !?",
    "ÀÉÎ àéî İıſK straße ΣΑΣ",
    "nul\x00byte and\xa0no-break space　too\x85",
    "日本語の文章 हिन्दी 🙂️ 𝔘𝔫𝔦 é",
    "  it's   spaced \n\n out\r\n" + " " * 37 + "x ",
    "long " * 30_000 + "end",
]

# Column names the operators use internally, which could collide with input columns.
CLASHING_NAMES = (
    "a b band bin bits block cell component component_id content digest edges end fault features"
    " fingerprint floor group_size hits ids is_visitor island keep_id kept label leader members n"
    " no node norm parcel piece place rank rating row salt score segments shard size slot start"
    " state terms tie vector width winner word"
).split()


def generate_prose(
    seed: int, n_words: int = 60, syllables: str = "ta ne mo ri su ke lo an in"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CLASHING_NAMES`` that is not already present."""
    extra_columns = (
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, records, "doc_id long, text string"))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "no id")]
