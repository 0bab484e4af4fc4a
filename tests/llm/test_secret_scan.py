"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re
import string
import uuid

import pyarrow.parquet as pq

from tests.compare import collect_column, collect_rows
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.secret_scan import find_secrets, redact_secrets

FAKE_API_KEY = "zQ8vK2xW7pLm4Rt9Yb3NcJ6hF1dS5gAe"


def find_known_pattern_spans(text):
    assignment_regex = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 8),
        ("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
        ("hex", re.compile("([0-9a-f]+)"), 32),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(patterns)
        for match in pattern.finditer(text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def scan_texts(spark, texts):
    return find_secrets(made_up.make_documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )


def test_known_patterns_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["EXAMPLE00", "0123456789abcdef", "secret = ", "short"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [*made_up.EDGE_CASE_TEXTS, "é " * 200_000 + "token=" + "ab12" * 10]
    pq.write_table(made_up.table(enumerate(texts)), tmp_path / "documents.parquet")

    actual = sorted(collect_rows(queries.secret_scan(spark, str(tmp_path))))

    for text, (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        expected = find_known_pattern_spans(text)
        kinds = [span.partition(":")[0] for span in expected]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span[:1] not in ("", "r")
        ] == expected


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ["é Token = 'abcdefgh'", f"secret:{'ab12' * 8}", "password = 1234567"]
    pq.write_table(made_up.table(enumerate(texts)), tmp_path / "documents.parquet")
    result_df = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id")
    assert collect_rows(result_df, "spans", "base_sha256") == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in ("assign:2:19", "assign:0:39,hex:7:39", "")
    ]


def test_detects_random_strings_by_tokenization(spark):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(300)]
    actual = collect_column(
        scan_texts(spark, [f"né: {key}." for key in keys]), "secrets"
    )
    expected = [[{"kind": "random", "start": 4, "end": 4 + len(key)}] for key in keys]
    assert (
        sum(
            spans == expected_spans
            for spans, expected_spans in zip(actual, expected, strict=True)
        )
        >= 297
    )


def test_does_not_flag_digests_identifiers_or_words(spark):
    non_secrets = [
        hashlib.sha256(b"").hexdigest().upper(),
        f"sha256-{FAKE_API_KEY}{FAKE_API_KEY}",
        f"/orders/{uuid.UUID(int=3**80)}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "XMLHttpRequestUploadEventTarget",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/lib/x86_64-linux-gnu/libxkb0",
        "31415926535897932384626433",
        "aB" * 40,
        "-" * 50_000,
    ]
    assert collect_column(scan_texts(spark, non_secrets), "secrets") == [[]] * len(
        non_secrets
    )


def test_redaction_masks_overlapping_findings_once_and_keeps_every_row(spark):
    texts = [
        f"é token='{'ab12' * 10}-x' and {FAKE_API_KEY}",
        f"secret: {FAKE_API_KEY}!",
        "clean",
        "",
        None,
    ]
    scanned_df = scan_texts(spark, texts)
    assert [len(spans) for spans in collect_column(scanned_df, "secrets")] == [
        3,
        1,
        0,
        0,
        0,
    ]
    assert collect_column(redact_secrets(scanned_df), "text") == [
        *("é token='[SECRET]' and [SECRET]", "secret: [SECRET]!", "clean", "", None)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = made_up.make_documents(
        spark, [(None, FAKE_API_KEY), (1, FAKE_API_KEY), (1, FAKE_API_KEY)]
    )
    scanned_df = find_secrets(docs.withColumn("secrets", docs["text"]))
    assert scanned_df.columns == [*docs.columns, "secrets"]
    assert (
        collect_column(scanned_df, "secrets")
        == [[{"kind": "random", "start": 0, "end": 32}]] * 3
    )
    assert scan_texts(spark, []).collect() == []
