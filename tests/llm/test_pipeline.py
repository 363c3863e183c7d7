import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chicane.llm.corpus import DOCUMENTS, resolve_tokenizer_path
from chicane.llm.queries import PACKING_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import create_df

STAGES = dict(corpus_pipeline.STAGES)


def test_end_to_end_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_text, passage, prefix, suffix = (
        generate_random_text(rng, n) for n in (400, 60, 80, 80)
    )
    other_lang_text = generate_random_text(rng, 90, "qrstuvwxyz")
    rows = [
        (1, clean_text, "aa"),
        (2, clean_text.upper(), "aa"),
        (3, "12345 !!!", "aa"),
        (4, f"{prefix} {passage}", "aa"),
        (5, f"{passage} {suffix}", None),
        # The email address is synthetic.
        (6, f"{other_lang_text} someone@example.org", "bb"),
        (7, passage, "aa"),
    ]

    actual = collect_by_doc_id(
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows))
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    expected = {
        1: clean_text,
        4: rows[3][1],
        5: suffix,
        6: f"{other_lang_text} <EMAIL>",
    }
    assert actual.keys() == expected.keys()
    for doc_id, text in expected.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(actual[doc_id]["token_ids"], "<u4").tolist() == [
            *token_ids,
            1,
        ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 8),
        ("simhash_near_dedup", 8),
        ("suffix_array_dedup", 12),
        ("pii", 12),
        ("best_fit_packing", 12),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, n_rows):
    rows = [(i, text, "aa", "web", 1) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None,) * 5,
        (None, "one line", None, None, None),
        *[(9, "go on", "aa", "web", 5)] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS.schema, rows))

    actual_df = STAGES[name](spark, docs, "")

    assert len(actual_df.collect()) == n_rows
    assert name == "best_fit_packing" or actual_df.dtypes == list(
        DOCUMENTS.types.items()
    )
    assert (
        STAGES[name](spark, create_df(spark, DOCUMENTS.schema, []), "").collect() == []
    )
