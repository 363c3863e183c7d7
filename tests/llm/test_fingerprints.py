import random

import pytest
from pyspark.sql import functions as F

from chicane.llm.fingerprints import (
    FINGERPRINT_BYTES,
    estimate_similarity,
    update_fingerprint,
    with_fingerprints,
)
from chicane.llm.queries import revision_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, values


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a b\nc\nc",
        "c\n\n a b \r\nc\n",
        "a b\nc",
        "a\nb\nc\nc",
        "c\n" * 65_536,
        None,
        " \n",
    ]
    actual = collect_by_doc_id(
        with_fingerprints(
            with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
        )
    )
    fingerprints = [actual[i]["fingerprint"] for i in range(len(texts))]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints[1:6])) == 5
    assert fingerprints[5] == fingerprints[6] == bytes(FINGERPRINT_BYTES)


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nc", "d\né", "b", "é\na\nc\nd"),
        ("a", None, "a", ""),
        (None, "x", None, "x"),
    ]
    edits_df = create_df(
        spark, "old string, inserted string, deleted string, new string", rows
    )
    hashed_df = with_fingerprints(edits_df, before="old", after="new")
    is_match = update_fingerprint(
        F.col("before"), F.col("inserted"), F.col("deleted")
    ) == F.col("after")
    assert values(hashed_df.select(is_match.alias("same")), "same") == [True] * 3


def test_similarity_approximates_paragraph_jaccard(spark):
    rng = random.Random(0)
    paragraphs = [generate_random_text(rng, 30) for _ in range(4000)]
    offsets = [0, 200, 1000, 2000]
    rows = [
        (n, "\n".join(paragraphs[:2000]), "\n".join(paragraphs[n : n + 2000]))
        for n in offsets
    ]
    rows += [(3000, None, ""), (3001, None, "x")]
    hashed_df = with_fingerprints(
        create_df(spark, "n int, a string, b string", rows), x="a", y="b"
    )

    actual = values(
        hashed_df.withColumn("near", estimate_similarity(F.col("x"), F.col("y"))),
        "n",
        "near",
    )

    expected = [(2000 - n) / (2000 + n) for n in offsets] + [1, 0]
    assert [similarity for _, similarity in actual] == pytest.approx(expected, abs=0.12)
    assert actual[0][1] == 1


def test_revisions_are_hashed_and_compared_in_one_python_pass(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, "a\nb\nc", "a\nb\nd", "c\nb\na"]
    rows = [(i, *triple) for i, triple in enumerate(zip(texts, texts[1:], texts[2:]))]
    schema = "doc_id bigint, text string, edited_text string, next_text string"
    revisions_df = with_conflicting_columns(create_df(spark, schema, rows)).withColumn(
        "likeness", F.lit(0)
    )
    expected_df = with_fingerprints(
        revisions_df, a="text", b="edited_text", c="next_text"
    ).select(
        "doc_id",
        F.sha2("a", 256).alias("fingerprint"),
        F.sha2("b", 256).alias("edited_fingerprint"),
        estimate_similarity(F.col("a"), F.col("b")).alias("near_edited"),
        estimate_similarity(F.col("a"), F.col("c")).alias("near_next"),
    )

    actual_df = revision_similarity(revisions_df)

    assert collect_by_doc_id(
        actual_df.select(expected_df.columns)
    ) == collect_by_doc_id(expected_df)
    actual_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_duplicate_rows_and_empty_input(spark):
    first, second = values(
        with_fingerprints(create_documents_df(spark, [(None, "a")] * 2)), "fingerprint"
    )
    assert first == second
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
