"""Language identification by words, backing off to character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the highest order with a match.
A word here is a lowercased sequence of letters, padded with a space on each side.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import (
    expand_ranges,
    limit_arrow_batch_size,
    map_batches,
    lengths_to_offsets,
)
from chicane.llm.corpus import whole_text, with_struct_fields
from chicane.llm.scratch import temporary_tables
from chicane.llm.words import RollingHash, Words, mix64
from chicane.operators.frames import lookup_join

UNDETERMINED_LANGUAGE = "und"
WHOLE_WORD_ORDER = 0
MAX_MODEL_ROWS = 5_000_000
SEGMENT_LETTERS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Hashes of all known features, plus each language's feature indices and gains.

    A gain is the log ratio of a feature's frequency to the frequency assumed for unseen features.
    """

    languages: list[str]
    max_gram: int
    features: np.ndarray
    gains: list[tuple[np.ndarray, np.ndarray]]


def train_language_model(
    docs: DataFrame, max_gram: int = 4, min_share: float = 1e-5
) -> LanguageModel:
    """Train a model from word and n-gram counts per ``lang``, skipping rows with a null label.

    Each language keeps the features with a relative frequency of at least ``min_share`` among its
    words, or its n-grams of the same order. This caps the model at ``(max_gram + 1) / min_share``
    entries per language, regardless of corpus size. Input rows are not deduplicated.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    with temporary_tables() as store:
        batch_counts = map_batches(
            labelled, _count_words, "lang string, feature string, n bigint"
        )
        word_counts = store(
            batch_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        )
        ngram_counts = store(_count_ngrams(word_counts, max_gram))
        counts = ngram_counts.unionByName(
            word_counts.withColumn("order", F.lit(WHOLE_WORD_ORDER))
        )
        # Materialise totals so Spark knows their size and avoids a skewed vocabulary shuffle.
        totals = store(counts.groupBy("lang", "order").agg(F.sum("n").alias("total")))
        frequency = F.col("n") / F.col("total")
        entries = store(
            lookup_join(counts, totals, ["lang", "order"], "inner")
            .where(frequency >= min_share)
            .select(
                "lang",
                "order",
                "feature",
                F.log(frequency / (min_share / 2)).alias("gain"),
            )
        )
        if (n_entries := entries.count()) > MAX_MODEL_ROWS:
            raise ValueError(
                f"A model of {n_entries} entries is too large; raise min_share"
            )
        return _build_model(entries.toArrow(), max_gram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, using only ``text``.

    The score is the top language's softmax probability over all languages plus an "undetermined"
    class. It increases with the per-word margin and the square root of the word count. Ties are
    broken alphabetically. Returns ``und`` with score 0 if the text is null or has no letters, or
    if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(LanguageModel(**broadcast_model.value), texts)

    # Mark as nondeterministic so a filter on the result does not score every text twice.
    return with_struct_fields(
        limit_arrow_batch_size(docs), predict.asNondeterministic()(whole_text())
    )


def _tokenize_words(texts: pa.StringArray) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " ")
    )


def _pad_words(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise("", words, "", " ")


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize_words(batch["text"])
    labels = batch["lang"].dictionary_encode()
    label_idx = np.repeat(
        labels.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
    )
    pairs, n = np.unique(label_idx << 32 | words.codes, return_counts=True)
    label_idx, word_idx = np.divmod(pairs, 1 << 32)
    features = _pad_words(words.vocabulary).take(word_idx)
    return pa.record_batch(
        {"lang": labels.dictionary.take(label_idx), "feature": features, "n": n}
    )


def _count_ngrams(words: DataFrame, max_gram: int) -> DataFrame:
    # Split into overlapping segments so substring calls stay cheap on very long words.
    pattern = (
        f"(?s)(?=(.{{1,{SEGMENT_LETTERS + max_gram - 1}}})).{{1,{SEGMENT_LETTERS}}}"
    )
    starts = F.sequence(F.lit(1), F.least(F.length("segment"), F.lit(SEGMENT_LETTERS)))
    return (
        words.withColumn(
            "segment", F.explode(F.regexp_extract_all("feature", F.lit(pattern)))
        )
        .withColumn("start", F.explode(starts))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(max_gram))))
        .withColumn("feature", F.expr("substring(segment, start, order)"))
        .where("length(feature) = order AND feature != ' '")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _hash_code_points(
    strings: pa.StringArray,
) -> tuple[RollingHash, np.ndarray, np.ndarray]:
    """Return a rolling hash over the strings' code points, with each string's start and end."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    return RollingHash(mix64(code_points)), offsets[:-1], offsets[1:]


def _build_model(entries: pa.Table, max_gram: int) -> LanguageModel:
    hasher, starts, ends = _hash_code_points(entries["feature"].combine_chunks())
    keys = hasher(starts, ends) + entries["order"].to_numpy().astype(np.uint64)
    features, feature_idx = np.unique(keys, return_inverse=True)
    languages = sorted(entries["lang"].unique().to_pylist())
    language_masks = (
        pc.equal(entries["lang"], language).to_numpy() for language in languages
    )
    gains = [
        (feature_idx[mask], entries["gain"].to_numpy()[mask]) for mask in language_masks
    ]
    return LanguageModel(languages, max_gram, features, gains)


def _match_features(
    model: LanguageModel, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word, feature) indices, matching the whole word or else its longest known n-grams."""
    hasher, starts, ends = _hash_code_points(_pad_words(vocabulary))
    unmatched = np.ones(len(vocabulary), bool)
    matched_words, matched_features = [], []
    for order in [WHOLE_WORD_ORDER, *range(model.max_gram, 0, -1)]:
        word_idx = np.flatnonzero(unmatched)
        if order == WHOLE_WORD_ORDER:
            keys = hasher(starts, ends)
        else:
            range_idx, positions = expand_ranges(
                starts[word_idx], ends[word_idx] - order + 1
            )
            word_idx = word_idx[range_idx]
            keys = hasher(positions, positions + order) + order
        feature_idx = (
            pc.index_in(keys, pa.array(model.features)).fill_null(-1).to_numpy()
        )
        matched_words.append(word_idx[feature_idx >= 0])
        matched_features.append(feature_idx[feature_idx >= 0])
        unmatched[matched_words[-1]] = False
        if not unmatched.any():
            break
    return np.concatenate(matched_words), np.concatenate(matched_features)


def _predict(model: LanguageModel, texts: pa.StringArray) -> pa.StructArray:
    words = _tokenize_words(texts)
    word_idx, feature_idx = _match_features(model, words.vocabulary)
    n_features = np.maximum(np.bincount(word_idx, minlength=len(words.vocabulary)), 1)
    n_words = np.diff(words.offsets)
    text_idx = np.repeat(np.arange(len(texts)), n_words)

    # The last column stays 0: it is the "undetermined" class, which has no features.
    totals = np.zeros((len(texts), len(model.languages) + 1))
    for lang_idx, (lang_features, gains) in enumerate(model.gains):
        feature_gains = np.bincount(lang_features, gains, len(model.features))
        word_gains = (
            np.bincount(word_idx, feature_gains[feature_idx], len(n_features))
            / n_features
        )
        totals[:, lang_idx] = np.bincount(text_idx, word_gains[words.codes], len(texts))

    logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
        np.maximum(n_words, 1)
    )[:, None]
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    best_idx = np.where(has_letter, totals.argmax(axis=1), len(model.languages))
    score = np.where(
        best_idx < len(model.languages), 1 / np.exp(logits).sum(axis=1), 0.0
    )
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(best_idx)
    return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang_pred", "score"])
