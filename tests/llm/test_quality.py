import random
from collections import Counter

from chicane.llm import queries
from chicane.llm.quality import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_row_contains, data_dir, values


def brute_force_quality_metrics(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [*"abcdefg", "é😀", "#", "&&", "<x>", "\n", "\n", "\r\n"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_random_text(rng, 60_000, "ab"),
        "same\n" * 30_000,
    ]

    actual = collect_by_doc_id(
        apply_quality_rules(create_documents_df(spark, enumerate(texts)))
    )

    for i, text in enumerate(texts):
        assert_row_contains(actual[i], **brute_force_quality_metrics(text))
        assert not (actual[i]["base_failed"] and actual[i]["kept"])


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    rng = random.Random(1)
    # Synthetic web page boilerplate.
    boilerplate = [
        "Home | News | About us",
        "Read more",
        "Buy$$$ now***!",
        "All rights reserved.",
    ]
    body = (
        f"{generate_random_text(rng, 60)}.\n\n{generate_random_text(rng, 20)}. Signed"
    )
    rows = [
        (1, "\n".join([*boilerplate[:2], body, *boilerplate[2:]])),
        (2, f"{body}\n{generate_random_text(rng, 60)}"),
    ]

    actual = collect_by_doc_id(apply_quality_rules(create_documents_df(spark, rows)))

    assert actual[1]["clean_text"] == actual[2]["clean_text"] == body
    assert_row_contains(
        actual[1],
        kept=True,
        n_navigation_lines=1,
        n_punctuation_lines=2,
        n_boilerplate_lines=1,
    )
    assert_row_contains(actual[2], kept=False, base_failed=False, n_punctuation_lines=1)


def test_filter_decisions_match_quality_labels(spark):
    folder = data_dir("sf0.01")
    quality_df = queries.quality_rules(spark, folder)
    assert_no_python_udfs(quality_df)
    labelled_rows = quality_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).collect()
    for label in (0, 1):
        predictions = [
            row.kept
            for row in labelled_rows
            if row.quality == label and row.n_words >= 50
        ]
        assert predictions.count(bool(label)) >= 0.95 * len(predictions) > 0


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "a b."), (None, "a b."), (1, None)])
    )
    actual = values(apply_quality_rules(docs), "n_words", "kept", "clean_text", "count")
    assert actual == [(0, False, "", "mine"), *[(2, False, "a b.", "mine")] * 2]
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
