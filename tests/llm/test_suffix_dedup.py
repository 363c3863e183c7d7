import random

import pytest

from chicane.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def brute_force_dedup(texts, min_words):
    seen, deduped = set(), []
    for text in texts:
        tokens, removed = split_words(text), set()
        for start in range(len(tokens) - min_words + 1):
            window = tuple(tokens[start : start + min_words])
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        deduped.append([word for i, word in enumerate(tokens) if i not in removed])
    return deduped


@pytest.mark.parametrize("max_group", [1, 12, 10_000])
def test_matches_brute_force_regardless_of_max_group(spark, configure, max_group):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(max_group)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 120))) for _ in range(60)]
    texts += ["x " * 40, "x y " * 30, texts[3], *EDGE_CASE_TEXTS]
    docs_df = create_documents_df(spark, enumerate(texts)).repartition(3)

    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(
            docs_df, min_words=9, seed_words=3, max_group=max_group
        )
    )

    expected = brute_force_dedup(texts, 9)
    assert [split_words(rows_by_id[i]["text"]) for i in range(len(texts))] == expected
    removed_counts = [
        len(split_words(text)) - len(tokens) for text, tokens in zip(texts, expected)
    ]
    assert [
        rows_by_id[i]["n_removed_words"] for i in range(len(texts))
    ] == removed_counts
    assert 0 < sum(removed_counts) < sum(len(split_words(text)) for text in texts)


def test_applies_fifty_word_threshold_and_preserves_line_breaks(spark):
    rng = random.Random(1)
    at_threshold = generate_random_text(rng, 50)
    below_threshold = generate_random_text(rng, 49)
    long_text = generate_random_text(rng, 200_000)
    rewrapped = at_threshold.replace(" ", "\n  ", 3)
    rows = [
        (1, f"a {at_threshold} b {below_threshold}"),
        (2, f"é😀 {rewrapped}\nnext line {below_threshold}"),
        (3, f"{long_text} {at_threshold}"),
    ]

    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, rows))
    )

    assert rows_by_id[1]["text"] == rows[0][1]
    assert rows_by_id[2]["text"] == f"é😀\nnext line {below_threshold}"
    assert rows_by_id[2]["removed"] == [{"start": 2, "end": 3 + len(rewrapped)}]
    assert rows_by_id[3]["text"] == long_text


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text, other_text = (
        generate_random_text(random.Random(seed), 60) for seed in (2, 3)
    )
    rows = [(5, text), (5, text), (None, text), (5, other_text), (7, None)]

    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    expected = [(None, ""), *sorted([(5, text), (5, text), (5, other_text)]), (7, None)]
    assert values(result_df, "doc_id", "text", "start") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
