import random
from itertools import combinations
from unittest.mock import patch

import pytest

from chicane.llm import minhash
from chicane.llm.minhash import Banding, build_similarity_edges
from chicane.llm.paragraph_dedup import ParagraphMatchConfig, remove_repeated_paragraphs
from chicane.llm.scratch import lasting_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_components import brute_force_roots
from tests.support import create_df, values


def jaccard_similarity(a, b):
    shingles_a, shingles_b = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        for w in (split_words(a), split_words(b))
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def replace_one_word(rng, paragraph):
    tokens = split_words(paragraph)
    tokens[rng.randrange(len(tokens))] = generate_random_text(rng, 1)
    return " ".join(tokens)


def test_lsh_banding_meets_target_recall():
    banding = Banding.tuned(threshold=0.8, recall=0.99, max_hashes=40)
    assert banding.recall(0.8) >= 0.99 and banding.recall(0.2) < 0.02
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(threshold=0.1, recall=0.999, max_hashes=4)


@pytest.mark.parametrize("block", [2, 256])
def test_keeps_first_paragraph_of_each_connected_component(spark, block):
    rng = random.Random(block)
    paragraphs = [generate_random_text(rng, rng.randint(40, 90)) for _ in range(12)]
    for _ in range(90):
        paragraphs.append(replace_one_word(rng, rng.choice(paragraphs)))
    rng.shuffle(paragraphs)
    pairs = combinations(range(len(paragraphs)), 2)
    roots = brute_force_roots(
        p for p in pairs if jaccard_similarity(*(paragraphs[i] for i in p)) >= 0.8
    )
    docs = create_documents_df(
        spark, [(i, "\n".join(paragraphs[i : i + 3])) for i in range(0, 102, 3)]
    )
    whole_paragraph_config = ParagraphMatchConfig(recall=0.9999, pasted_words=10_000)

    actual = collect_by_doc_id(
        remove_repeated_paragraphs(docs, whole_paragraph_config, block)
    )

    retained_paragraphs = [
        line for i in sorted(actual) for line in actual[i]["text"].split("\n") if line
    ]
    assert retained_paragraphs == [
        paragraph for i, paragraph in enumerate(paragraphs) if roots.get(i, i) == i
    ]
    assert 12 <= len(retained_paragraphs) < 60


def test_clusters_template_variants_exactly_without_all_pairs_comparison(spark):
    rng = random.Random(6)

    def generate_shingles(n):
        return [rng.getrandbits(63) for _ in range(n)]

    pivot = generate_shingles(40)
    dissimilar = generate_shingles(30)
    similar = generate_shingles(38)
    bridged = generate_shingles(35)
    templates = [pivot[:38], dissimilar, similar, bridged]
    shingle_sets = [
        pivot,
        bridged,
        *(t + generate_shingles(40 - len(t)) for t in templates for _ in range(100)),
    ]
    rows = [
        (0, node, 1 + (node == 0), shingles)
        for node, shingles in enumerate(shingle_sets)
    ]
    schema = "bucket bigint, node bigint, n_copies bigint, shingles array<bigint>"

    with patch.object(
        minhash, "map_groups", wraps=minhash.map_groups
    ) as map_groups_spy:
        edges_df = build_similarity_edges(
            create_df(spark, schema, rows), 0.8, 16, lasting_table
        )

    pairs = combinations(enumerate(map(set, shingle_sets)), 2)
    expected = [(i, j) for (i, a), (j, b) in pairs if len(a & b) / len(a | b) >= 0.8]
    assert brute_force_roots(values(edges_df, "node", "other")) == brute_force_roots(
        expected
    )
    compared_nodes_df = map_groups_spy.call_args.args[0].select("node").distinct()
    assert compared_nodes_df.count() == 2 * len(templates) + 1


def test_removes_embedded_duplicate_passages_and_keeps_short_common_lines(spark):
    rng = random.Random(4)
    passage = generate_random_text(rng, 50)
    footer = generate_random_text(rng, 12)
    texts = [
        f"{generate_random_text(rng, 70)} {passage} {generate_random_text(rng, 70)}\n{footer}"
        for _ in range(4)
    ]
    texts += [f"{generate_random_text(rng, 100_000)}\n{footer}"]

    actual = collect_by_doc_id(
        remove_repeated_paragraphs(create_documents_df(spark, enumerate(texts)))
    )

    assert [actual[i]["text"] for i in (0, 4)] == [texts[0], texts[4]]
    for i in (1, 2, 3):
        [span] = actual[i]["removed"]
        assert texts[i][span["start"] : span["end"]].strip() in passage
        assert actual[i]["n_removed_words"] >= 32 and actual[i]["text"].endswith(footer)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_random_text(random.Random(5), 60)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, text), (20, text), (None, text)]

    actual_df = remove_repeated_paragraphs(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    expected = [(None, ""), *rows[:-1]]
    assert values(actual_df, "doc_id", "text", "node") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(create_documents_df(spark, [])).collect() == []
