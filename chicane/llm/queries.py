"""Queries that run each corpus operator with default settings on a table in a data directory."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.llm.batches import limit_arrow_batch_size, map_partitions
from chicane.llm.byte_bpe import ByteBpe
from chicane.llm.chat import format_conversations
from chicane.llm.corpus import (
    CONVERSATIONS,
    DOCUMENTS,
    resolve_tokenizer_path,
    whole_text,
    with_struct_fields,
)
from chicane.llm.fingerprints import fingerprint_and_compare
from chicane.llm.language_id import identify_languages, train_language_model
from chicane.llm.packing import pack_pieces, estimate_shard_count, tokenize_into_pieces
from chicane.llm.paragraph_dedup import remove_repeated_paragraphs
from chicane.llm.pii import LEARNED_KIND, detect_pii
from chicane.llm.pii_rules import PII_RULES
from chicane.llm.quality import apply_quality_rules
from chicane.llm.simhash import near_duplicate_groups
from chicane.llm.suffix_dedup import remove_repeated_passages

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words, keeping the first occurrence."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces_with_checksum = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(pieces_with_checksum, estimate_shard_count(docs))


def pii_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its rule-based spans and all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    rule_based_spans = F.filter("pii_spans", lambda span: span["kind"] != LEARNED_KIND)
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(rule.name) for rule in PII_RULES),
        F.sha2(serialize_spans(rule_based_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
        count_spans(LEARNED_KIND),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render each conversation, and report the repairs applied."""
    return format_conversations(CONVERSATIONS.read(spark, data_dir)).drop("segments")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts, clean text and ``kept`` flag."""
    return apply_quality_rules(_read_documents(spark, data_dir)).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(True))
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))

    # Encode and decode in the same worker to avoid serializing token ids to the JVM and back.
    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, decode = bpe.encoder(), bpe.decoder()
        for batch in batches:
            ids = encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_sha256": _sha256_digests(
                        pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
                    ),
                    "decoded_sha256": _sha256_digests(decode(ids)),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    docs = _read_documents(spark, data_dir).withColumn("text", whole_text())
    return map_partitions(docs, encode_and_decode, schema)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and copied passages that match earlier ones from each document."""
    return remove_repeated_paragraphs(_read_documents(spark, data_dir))


def revision_similarity(revisions: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each ``text`` to its ``edited_text`` and ``next_text``.

    The wide fingerprints are reported as SHA-256 digests.
    """
    text_columns = map(whole_text, ["text", "edited_text", "next_text"])
    return with_struct_fields(
        limit_arrow_batch_size(revisions), fingerprint_and_compare(*text_columns)
    ).select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        F.sha2(F.col("fingerprints")[0], 256).alias("fingerprint"),
        F.sha2(F.col("fingerprints")[1], 256).alias("edited_fingerprint"),
        F.col("likeness")[0].alias("near_edited"),
        F.col("likeness")[1].alias("near_next"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.select().read(spark, data_dir)


def _sha256_digests(values: pa.Array) -> pa.StringArray:
    contents = values.cast(pa.binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
