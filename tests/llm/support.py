"""Synthetic texts and brute-force reference helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm.corpus import DOCUMENTS
from tests.support import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic edge cases: null and blank text, Unicode, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "\ufeffÉcole İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "emoji 😀😀 and 漢字かな\u00a0no\u2003break\x1c\x85 \x00 nul",
    "line one\r\n\r\nline one\r\n\x0bIt's  we'll   go\x0c 12345 <|endoftext|> <unk> ▁",
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    *[
        "doc_order",
        "text_hash",
        "_key_0",
        "_found_0",
        "_result_0",
        "_first_0",
        "start",
        "end",
    ],
    *[
        "fingerprint",
        "count",
        "seed",
        "node",
        "spans",
        "score",
        "length",
        "pattern",
        "removed",
    ],
    *["kept", "n_words", "token_ids", "pii_spans", "ranges", "place", "block", "part"],
]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate text from random words to avoid accidental duplicate passages."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_documents(spark: SparkSession, folder: Path, rows: Iterable[tuple]) -> str:
    """Write ``(doc_id, text[, lang])`` rows as Parquet and return the data directory."""
    records = [
        (doc_id, text, *(lang or ["xx"]), "web", len(text or ""))
        for doc_id, text, *lang in rows
    ]
    create_df(spark, DOCUMENTS.schema, records).write.parquet(
        DOCUMENTS.path(str(folder))
    )
    return str(folder)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )
