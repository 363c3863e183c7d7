"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from chicane.llm import pii, queries
from chicane.llm.pii import BootstrapConfig, detect_pii, redact_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    spans = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [span for _, span in sorted(spans, key=lambda pair: pair[0])]


def test_rule_based_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *" .-+@(_a😀\n",
        "12",
        "255",
        "256",
        "007",
        "x@y.zz",
        "1.2.3.4",
        "+1 (555) 010",
    ]
    fragments += ["4111 1111 1111 1111", "5550100", "0" * 12]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)
    ] + EDGE_CASE_TEXTS

    report_df = queries.pii_detection(
        spark, write_documents(spark, tmp_path, enumerate(texts))
    )

    assert_no_python_udfs(report_df)
    actual = collect_by_doc_id(report_df)
    for i, expected in enumerate(map(brute_force, texts)):
        spans = [
            span
            for span in actual[i]["spans"].split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ]
        assert spans == expected
        assert (
            actual[i]["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in REFERENCE_PATTERNS:
            assert actual[i][f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected
            )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_bootstrapping_propagates_two_hops_but_not_through_common_words(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pii, "MAX_BROADCAST_PATTERNS", broadcast_limit)
    rng = random.Random(1)
    lines = [f"Login: user{n}@example.org" for n in range(40)]
    lines += [
        f"{prefix} staff-{n:04}" for n in range(9) for prefix in ("login:", "badge no")
    ]
    lines += [f"the host{n}@example.org" for n in range(10)] + [
        "the " + " the ".join("x" * 400)
    ]
    lines += ["badge no 77-ab-9001", "the 2031-01-05", "version 10.22.333"]
    texts = [f"{generate_random_text(rng, 3)} {line}." for line in lines]

    actual = collect_by_doc_id(redact_pii(create_documents_df(spark, enumerate(texts))))

    assert actual[0]["text"].endswith("Login: <EMAIL>.")
    assert actual[40]["text"].endswith("login: <IDENTIFIER>.")
    assert actual[len(texts) - 3]["text"].endswith("badge no <IDENTIFIER>.")
    assert [actual[len(texts) - n]["text"] for n in (2, 1)] == texts[-2:]


def test_learns_patterns_from_seeds_and_keys_but_ignores_isolated_checksum(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(7)]
    texts = [f'secret = "{key}"' for key in keys[:6]] + [
        f"commit {keys[6]}",
        'secret = "abc123"',
    ]
    texts += [f"patient P-{n:05}" for n in range(5)]
    config = BootstrapConfig(seeds=tuple(f"P-{n:05}" for n in range(4)))

    redacted_texts = values(
        redact_pii(create_documents_df(spark, enumerate(texts)), config), "text"
    )

    assert set(redacted_texts) == {
        'secret = "<IDENTIFIER>"',
        texts[6],
        "patient <IDENTIFIER>",
    }


def test_redacts_overlapping_spans_long_texts_and_edge_case_rows(spark):
    long_runs = "a" * 200_000 + " " + "1" * 200_000 + " b" + ".b" * 50_000
    rows = [
        (None, "\ufeff😀 10.0.0.1@example.org, 10.0.0.2\ufeff!"),
        (1, "call +1 555 010 0199"),
        (1, "call +1 555 010 0199"),
        (2, None),
        (3, f"{long_runs} x@y.zz"),
        (4, "é a@b.cc " * 20_000),
    ]

    actual_df = redact_pii(with_conflicting_columns(create_documents_df(spark, rows)))

    assert [row[1] for row in values(actual_df, "doc_id", "text")] == [
        "\ufeff😀 <EMAIL>, <IP>\ufeff!",
        "call <PHONE>",
        "call <PHONE>",
        None,
        f"{long_runs} <EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_handles_empty_input(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
