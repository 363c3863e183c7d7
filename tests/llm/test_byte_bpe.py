import base64
import hashlib
import random

import pytest
import tiktoken

from chicane.llm import queries
from chicane.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from chicane.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import create_df, values


def get_reference_encoder(name):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    alphabet = "aab  \n\t'sltre.!-=09éßЖ漢😀\u00a0\u0301"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 30_000),
        "a" * 20_000,
        "=" * 999,
        " " * 77,
    ]
    texts += ["".join(map(chr, range(0x800)))]
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(name))
    reference_encode = get_reference_encoder(name)

    actual = collect_by_doc_id(
        bpe.decode(
            bpe.encode(
                with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
            )
        )
    )

    for i, text in enumerate(texts):
        assert actual[i]["token_ids"] == reference_encode(text or "")
        assert actual[i]["decoded"] == (text or "").encode()


def test_round_trip_report_hashes_every_row(spark, tmp_path):
    folder = write_documents(
        spark, tmp_path, [(1, "Hello world"), (1, "Hello world"), (None, None)]
    )
    report_df = queries.byte_bpe_round_trip(spark, folder)
    empty_hash, ids_hash, text_hash = (
        hashlib.sha256(x).hexdigest() for x in (b"", b"15496 995", b"Hello world")
    )
    assert values(report_df, *report_df.columns) == [
        (None, 0, empty_hash, empty_hash),
        *[(1, 2, ids_hash, text_hash)] * 2,
    ]


def test_handles_null_ids_and_empty_input_and_rejects_invalid_rank_file(
    spark, tmp_path
):
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(queries.BYTE_RANKS))
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([0, None],), ([0],)]
    )
    assert values(bpe.decode(token_ids_df), "decoded") == [None, b"", b"!"]
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).collect() == []
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_rank_file(tmp_path / "ranks")
