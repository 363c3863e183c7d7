"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
but the last return the ``documents`` schema, with ``n_chars`` updated and any extra columns
dropped. Empty input produces empty output at every stage.

    python corpus_pipeline.py data/ packed/
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm.corpus import DOCUMENTS, resolve_tokenizer_path
from chicane.llm.language_id import identify_languages, train_language_model
from chicane.llm.packing import pack_pieces, estimate_shard_count, tokenize_into_pieces
from chicane.llm.pii import redact_pii
from chicane.llm.queries import PACKING_TOKENIZER
from chicane.llm.scratch import lasting_table, temporary_tables
from chicane.llm.simhash import drop_near_duplicates
from chicane.llm.suffix_dedup import remove_repeated_passages
from chicane.runtime import create_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score above ``MIN_LANGUAGE_SCORE`` for one of the labelled languages.

    Null texts and texts with no letters are dropped. Null labels are filled with the prediction.
    If there are no labels to train on, every document that contains a letter is kept.
    """
    docs = DOCUMENTS.conform(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    accepted_df = identify_languages(docs, model).where(
        F.col("score") > MIN_LANGUAGE_SCORE
    )
    return DOCUMENTS.conform(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(
        DOCUMENTS.conform(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50+ words, and drop any document this empties."""
    is_modified = F.col("n_removed_words") > 0
    deduped_df = remove_repeated_passages(DOCUMENTS.conform(docs))
    return _recompute_char_counts(
        deduped_df.where(~is_modified | (F.col("text") != "")), is_modified
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped."""
    return _recompute_char_counts(
        redact_pii(DOCUMENTS.conform(docs)), F.size("pii_spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a 4,096-token sequence."""
    pieces_df = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")),
        estimate_shard_count(docs),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with temporary_tables() as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return lasting_table(packing_stage(spark, docs, sf_dir))


def _recompute_char_counts(docs: DataFrame, is_modified: Column) -> DataFrame:
    existing_count = F.col("n_chars") if "n_chars" in docs.columns else F.length("text")
    n_chars = F.when(is_modified, F.length("text")).otherwise(existing_count)
    return DOCUMENTS.conform(docs.withColumn("n_chars", n_chars))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.data).write.parquet(arguments.output)
