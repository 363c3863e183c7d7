import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from chicane.llm import queries
from chicane.llm.gray_index import GrayIndex, gray_rank
from chicane.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.llm.test_components import brute_force_roots
from tests.support import values


def fingerprint(text):
    tokens = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def get_component_ids(texts):
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    roots = brute_force_roots(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [roots.get(i, i) for i in range(len(texts))]


def generate_near_duplicate_chain(rng, n):
    texts = [generate_random_text(rng, 300) for _ in range(3)]
    while len(texts) < n:
        texts.append(
            f"{rng.choice(texts)} {generate_random_text(rng, rng.randint(1, 3))}"
        )
    return texts


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@given(st.lists(st.integers(0, 1023), min_size=2, max_size=90), st.integers(0, 3))
def test_index_finds_same_cell_pairs_within_hamming_distance(numbers, max_distance):
    codes = [(n & 31) << 59 | n >> 5 for n in numbers]
    cells = np.arange(len(codes)) % 2
    index = GrayIndex(np.array(codes, np.uint64), cells)

    actual = [
        tuple(sorted(pair))
        for batch in index.close_pairs(max_distance)
        for pair in zip(*batch)
    ]

    same_cell_pairs = [
        (a, b) for a, b in combinations(range(len(codes)), 2) if cells[a] == cells[b]
    ]
    expected = [
        (a, b)
        for a, b in same_cell_pairs
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]
    assert sorted(actual) == expected


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *generate_near_duplicate_chain(rng, 60),
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_random_text(rng, 30_000),
    ]

    input_dir = write_documents(spark, tmp_path, enumerate(texts))
    actual = values(
        queries.simhash_near_dedup(spark, input_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )

    hex_fingerprints = [f"{fingerprint(text):016x}" for text in texts]
    assert actual == list(
        zip(range(len(texts)), hex_fingerprints, get_component_ids(texts))
    )


def test_splitting_oversized_cells_preserves_components(spark):
    texts = generate_near_duplicate_chain(random.Random(1), 150)
    rows_by_id = collect_by_doc_id(
        near_duplicate_groups(create_documents_df(spark, enumerate(texts)), max_cell=4)
    )
    assert [rows_by_id[i]["component_id"] for i in range(150)] == get_component_ids(
        texts
    )
    assert 3 < len(set(get_component_ids(texts))) < 100


def test_deduplicates_repeated_rows_null_ids_and_empty_texts(spark):
    a, b, c = (generate_random_text(random.Random(seed), 40) for seed in range(3))
    rows = [
        (2, a),
        (2, a),
        (3, a),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
        (8, None),
        (9, ""),
    ]

    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    expected = [(None, b), *sorted([(2, a), (2, c)]), (8, None)]
    assert values(deduped_df, "doc_id", "text", "count") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_cell"):
        near_duplicate_groups(
            create_documents_df(spark, []), max_distance=3, max_cell=4
        )
