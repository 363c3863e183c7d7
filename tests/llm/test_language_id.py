import math
import random
import zlib
from collections import Counter

import pytest

from chicane.llm import queries
from chicane.llm.corpus import DOCUMENTS
from chicane.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import data_dir, create_df, values


def features(word, order):
    padded = f" {word} "
    ngrams = (padded[i : i + order] for i in range(len(padded) - order + 1))
    return [ngram for ngram in ngrams if ngram != " "] if order else [padded]


def brute_force_language_id(training_rows, text):
    weights = {}
    for lang, sample in training_rows:
        for order in range(5):
            counts = Counter(
                f for word in sample.split() for f in features(word, order)
            )
            for feature, n in counts.items():
                weights.setdefault((order, feature), {})[lang] = math.log(
                    n / counts.total() / 5e-6
                )
    scores = Counter()
    for word in text.split():
        backoff_levels = (
            [(n, f) for f in features(word, n) if (n, f) in weights]
            for n in (0, 4, 3, 2, 1)
        )
        known_features = next(filter(None, backoff_levels), [])
        for lang, _ in training_rows:
            scores[lang] += sum(
                weights[key].get(lang, 0) / len(known_features)
                for key in known_features
            )
    [(best_lang, best_score)] = scores.most_common(1)
    temperature = math.sqrt(len(text.split()))
    return best_lang, 1 / sum(
        math.exp((score - best_score) / temperature) for score in [*scores.values(), 0]
    )


def test_scores_match_brute_force_for_known_and_unseen_words(spark):
    rng = random.Random(0)
    training_rows = [
        ("aa", generate_random_text(rng, 200, "abcdé") + " " + "ab" * 100),
        ("bb", generate_random_text(rng, 300, "cdéfg")),
    ]
    texts = [
        generate_random_text(rng, rng.randint(1, 4), "abcdéfgz") for _ in range(60)
    ] + [training_rows[0][1]]

    model = train_language_model(
        create_df(spark, "lang string, text string", training_rows)
    )
    actual = collect_by_doc_id(
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
    )

    for i, text in enumerate(texts):
        assert (actual[i]["lang_pred"], actual[i]["score"]) == pytest.approx(
            brute_force_language_id(training_rows, text)
        )


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    labels_df = DOCUMENTS.read(spark, folder).select("doc_id", "lang")
    held_out = (
        queries.language_id(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 100
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, "abc", "seen" if zlib.crc32(str(i).encode()) % 5 else "hidden")
        for i in range(30)
    ]
    actual_df = queries.language_id(spark, write_documents(spark, tmp_path, rows))
    assert set(values(actual_df, "held_out", "lang_pred")) == {
        (False, "seen"),
        (True, "seen"),
    }


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    training_rows = [
        ("bb", "same words"),
        ("aa", "Same, WORDS!"),
        (None, "other"),
        ("cc", None),
    ]
    model = train_language_model(
        with_conflicting_columns(
            create_df(spark, "lang string, text string", training_rows)
        )
    )
    rows = [
        (None, "same"),
        (1, None),
        (2, ""),
        (3, "12 !? \u0301"),
        (4, "漢字"),
        (5, "s" * 300_000),
    ]

    actual_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, [*rows, rows[0]])), model
    )

    languages, scores = zip(
        *(row[1:] for row in values(actual_df, "doc_id", "lang_pred", "score"))
    )
    assert languages == ("aa", "aa", "und", "und", "und", "aa", "aa")
    assert scores == pytest.approx((0.5, 0.5, 0, 0, 0, 1 / 3, 0.5), abs=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(create_df(spark, "lang string, text string", []))
    assert values(
        identify_languages(create_documents_df(spark, [(1, "abc")]), model), "lang_pred"
    ) == ["und"]
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
