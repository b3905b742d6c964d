"""Test secret detection and redaction. All credentials here are fake and grant no access."""

from __future__ import annotations

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmscore.llm import checksums, queries
from firmscore.llm.rows import read_table
from firmscore.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import make_documents_df, with_duplicate_and_null_ids
from tests.support import assert_same_rows

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
BASE = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *"token SECRET Passwd password api_key ApiKey AKIA akia ABCDEF123456 0123456789abcdef".split(),
    *"=:\"' \nxé😀İ",
    "to\u212aen",
    " = ",
]
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def brute_force_spans(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in BASE
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str) -> str:
    quotient, digit = divmod(number, len(alphabet))
    return (encode_base_n(quotient, alphabet) if quotient else "") + alphabet[digit]


def repository_token() -> str:
    payload = "MadeUpForThisTestOnly".ljust(30, "x")
    return f"ghp_{payload}{encode_base_n(zlib.crc32(payload.encode()), BASE62):0>6}"


def wallet_key() -> str:
    raw = bytes.fromhex("0488ade4").ljust(78, b"\0")
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(raw, "big"), re.sub("[0IOl]", "", BASE62))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchored_scan_matches_brute_force(text):
    assert SecretScanner(BASE_RULES).spans(text) == brute_force_spans(text)


def test_rejected_match_still_consumes_input():
    assert SecretScanner(BASE_RULES).spans("token=secret:abcdefghij") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("repository_token", repository_token()),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card", "4111111111111111"),
        ("card", "4111-1111-1111-1111"),
        ("card", "3782 822463 10005"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    scanner = SecretScanner(DEFAULT_RULES)
    assert scanner.spans(secret) == [(kind, 0, len(secret))]
    assert scanner.spans(f"😀 {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.spans(secret[:-1] + "7") == []


def test_bech32_checksum_on_spec_examples():
    assert checksums.has_bech32_checksum("A12UEL5L")
    assert not checksums.has_bech32_checksum("A12UEL5X")


def test_redaction_preserves_rows_and_replaces_only_secrets(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    padding = "plain " * 500_000
    cases = {
        None: None,
        "": "",
        f'é token = "{"ab" * 20}" and {pem_block}!': 'é token = "[REDACTED]" and [REDACTED]!',
        f"{padding}AKIA{'X' * 16}": f"{padding}[REDACTED]",
    }
    documents = with_duplicate_and_null_ids(make_documents_df(spark, list(cases)))
    redacted = redact_secrets(documents)
    assert redacted.columns == documents.columns
    assert_same_rows(redacted.select("text"), [(text,) for text in cases.values()] * 3)
    assert find_secrets(redacted).filter("size(secrets) = 0").count() == 12


def test_empty_table(spark):
    assert find_secrets(redact_secrets(make_documents_df(spark, []))).collect() == []


def test_query_matches_brute_force_without_shuffle(spark, small):
    expected = []
    for doc_id, text in (
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    ):
        spans = brute_force_spans(text, whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in BASE]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result = queries.secret_spans(spark, small)
    assert_same_rows(result.drop("spans"), expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("spans_of(") == 1


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    documents = make_documents_df(spark, [f"é Token = '{'ab' * 16}' passwd=short"])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:43,hex:11:43"
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("doc_id"),
        [
            (
                1,
                0,
                1,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        ],
    )
