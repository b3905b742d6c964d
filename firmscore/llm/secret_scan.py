"""Detect and redact secrets in three stages, each costlier and run less often than the last.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex runs only
at its keyword matches, anchored at the start of the keyword. Each regex match must then pass the
rule's validator, which for most kinds verifies an embedded checksum. Documents are scanned within
their partitions, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from firmscore.llm import checksums
from firmscore.llm.rows import limit_arrow_batch_size, text_or_empty

REDACTION_MARK = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# To detect secrets with no fixed prefix, the automaton also scans a character-class view of the
# text, with "H" for 0-9 and a-f and "X" for anything else. All other keywords must be lowercase.
_HEX_TRANSLATION_TABLE = bytes(
    ord("H" if chr(code) in "0123456789abcdef" else "X") for code in range(256)
)


class SecretRule(NamedTuple):
    """A detection rule. Every match of `pattern` starts with one of `keywords`, ignoring case.

    The secret is the pattern's last capture group, or the whole match if it has none.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 16),
    SecretRule("hex", ("X" + "H" * 32,), r"[0-9a-f]+"),
)

# Credentials with a published format: GitHub and npm tokens, age identities, extended wallet keys,
# payment card numbers, and PEM private key blocks.
FORMAT_RULES = (
    SecretRule(
        "repository_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36,}",
        checksums.has_crc32_suffix,
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksums.has_bech32_checksum,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.has_base58_checksum,
    ),
    SecretRule(
        "card",
        ("X" + "H" * 15, "XHHHHXHHHH"),
        r"(?<![\w+])(?<!\d[.-])"
        r"(?:(?:4\d|5[1-5]|2[2-7]|6[025])\d\d(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
        r"(?!\w|[.-]\d)",
        checksums.has_luhn_digit,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]|-(?!-))+"
        r"-----END [A-Z ]{0,40}-----",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` array of spans: `kind`, `start` and exclusive `end`, in `text` code points.

    Spans are sorted by start, then rule order. Each rule matches left to right without overlaps;
    a match that fails validation is dropped but still consumes its text. Null text has no secrets.
    All rows and columns are preserved, except that an existing `secrets` column is replaced.

    With `whole_matches`, spans cover the full match, so an assignment includes the variable name.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            spans = [scanner.spans(text.as_py(), whole_matches) for text in texts]
            yield pa.array(spans, _SPANS_ARROW_TYPE)

    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("secrets", find_spans(text_or_empty()))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace each secret in `text` with `REDACTION_MARK`, merging overlapping spans.

    Null text stays null. All rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                (scanner.redact(text.as_py()) for text in texts), pa.string()
            )

    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("text", redact_batches(col("text").cast("string")))


class SecretScanner:
    """Scans text for secrets, using rules compiled once per task."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        matches, last_end = [], [0] * len(self._rules)
        for start, rule_id in sorted(self._hits(text)):
            if start >= last_end[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                last_end[rule_id] = match.end()
                secret_group = match.lastindex or 0
                if self._rules[rule_id].is_valid(match[secret_group]):
                    span_group = 0 if whole_matches else secret_group
                    matches.append(
                        (match.start(span_group), rule_id, match.end(span_group))
                    )
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str | None) -> str | None:
        if not text:
            return text
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], REDACTION_MARK]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each rule triggered by a keyword match."""
        # Both views have one character per code point. The prepended "X" lets a character-class
        # keyword match at the start of the text, and shifts its offset past its own leading "X".
        ascii_bytes = text.encode("ascii", "replace")
        for view in (
            ascii_bytes.lower(),
            b"X" + ascii_bytes.translate(_HEX_TRANSLATION_TABLE),
        ):
            for end_index, (length, rule_ids) in self._automaton.iter(view.decode()):
                for rule_id in rule_ids:
                    yield end_index - length + 1, rule_id
