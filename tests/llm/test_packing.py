import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chicane.llm import queries
from chicane.llm.corpus import resolve_tokenizer_path
from chicane.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import values


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_packer_selects_best_fit_sequence(lengths):
    packer = BestFitPacker(16)
    used_tokens = defaultdict(int)
    for length in sorted(lengths, reverse=True):
        best_fit_offset = max(
            (n for n in used_tokens.values() if n + length <= 16), default=0
        )
        sequence_id, offset = packer.place(length)
        assert offset == used_tokens[sequence_id] == best_fit_offset
        used_tokens[sequence_id] += length


def test_pieces_match_tokenizer_and_pack_contiguously(spark, tmp_path, encode):
    rng = random.Random(0)
    texts = [generate_random_text(rng, rng.randint(1, 900)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_random_text(rng, 20_000),
        "x" * 5000,
    ]
    folder = write_documents(spark, tmp_path, enumerate(texts))

    packed_rows = queries.best_fit_packing(spark, folder).collect()

    expected = [
        (
            i,
            start // 4096,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
        )
        for i, token_ids in enumerate(map(encode, texts))
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    ]
    assert (
        sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed_rows)
        == expected
    )
    used_tokens = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == used_tokens[row.sequence_id]
        used_tokens[row.sequence_id] += row.length
    assert max(used_tokens.values()) <= 4096
    assert len(used_tokens) <= sum(used_tokens.values()) / 4096 + 2


def test_multi_shard_packing_preserves_all_rows(spark, vocabulary, encode):
    rows = [(i % 20, f"word number {i % 20}") for i in range(30)] + [
        (None, "no id"),
        (40, None),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary, 16
    )

    sequences = assemble_sequences(
        pack_pieces(pieces_df, n_shards=3, capacity=16)
    ).collect()

    unpacked = [
        (doc_id, token_ids.tolist())
        for row in sequences
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        )
    ]
    assert sorted(unpacked, key=str) == sorted(
        ((i, encode(text)) for i, text in rows), key=str
    )


def test_handles_empty_input_and_blank_texts(spark, vocabulary):
    for rows in ([], [(1, None), (2, " ")]):
        packed_df = pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, rows), vocabulary), 1
        )
        assert values(packed_df, "length") == [1] * len(rows)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            create_documents_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )
