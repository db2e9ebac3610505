"""Small test corpora. All texts, including the junk samples, are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earlyrisk.session import create_small_df

_SYLLABLES = "ka lo mi ru ten va sol né dor qui ba zu".split()

# The operators' intermediate column names, including case variants, and names that need quoting.
COLLIDING_COLUMN_NAMES = [
    *"key KEY_ Computed row rest lines dropped position member component variant first_numbers".split(),
    *"line_hash host_pages _salt route shard block dimension best hit table_version".split(),
    "a.b",
    "two words",
]


def make_prose(seed: int, sentences: int = 8, words: int = 10) -> str:
    """Generate ``sentences`` random sentences of ``words`` words each, unique to ``seed``."""
    rng = random.Random(seed)

    def make_sentence() -> str:
        return " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
        )

    return " ".join(f"{make_sentence().capitalize()}." for _ in range(sentences))


def make_junk_text(seed: int) -> str:
    words = make_prose(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(sorted(words[:12] * 7)),
    ]
    return variants[seed % len(variants)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "a a a a",
    "É İ ẞ ΟΔΟΣ e\u0301 \u0301x no\u00a0break\u2003wide\u0085next\x1cfile \u00a0 nul\x00byte",
    "日本語のテキストです。次の文！😀👍🏽 it's 12,345 <|endoftext|> <s> #*$%&|<>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line\n",
    "x" * 3000,
    make_prose(-1, sentences=12_000),
]
# The texts above, plus a duplicate row, a duplicate id, a duplicate text, null ids and the bigint min/max ids.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(1, make_prose(901))] * 2,
    (2, make_prose(902)),
    (2, make_prose(903)),
    (3, make_prose(901)),
    (None, make_prose(904)),
    (None, None),
    (2**63 - 1, make_prose(905)),
    (-(2**63), make_prose(906)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns and with ``output_cols``."""
    return df.withColumns(
        {name: lit("mine") for name in [*COLLIDING_COLUMN_NAMES, *output_cols]}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES
    )
