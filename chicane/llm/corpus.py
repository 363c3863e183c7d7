"""Document keys and helpers for joining results back to the input DataFrame."""

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    required=["doc_id", "text"],
)
CONVERSATIONS = InputTable(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    required=["conv_id", "turn", "role", "text"],
)

DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order bigint, text_hash bigint"
MAX_LONG = 2**63 - 1


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def doc_key_columns() -> list[Column]:
    """Build the two non-null ``DOC_KEY`` columns, which sort documents in corpus order."""
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_LONG))
    return [
        order.alias("doc_order"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_output: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to ``docs`` and add the fields of ``build_output(matched_row)`` as columns.

    ``results`` must have at most one row per ``DOC_KEY``. For unmatched documents, ``matched_row``
    is null.
    """
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "found")
    join_condition = [F.col(key_col)[key] == F.col(match_col)[key] for key in DOC_KEY]
    keyed_docs = docs.withColumn(key_col, F.struct(*doc_key_columns()))
    joined = keyed_docs.join(
        results.select(F.struct("*").alias(match_col)), join_condition, how
    )
    return with_struct_fields(joined, build_output(F.col(match_col))).drop(
        key_col, match_col
    )


def join_doc_text(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the source document's ``text`` to each row of ``results``."""
    joined = join_doc_results(
        docs.select("doc_id", "text"), results, lambda row: row, "inner"
    )
    return joined.select(*results.columns, whole_text().alias("text"))
