"""Detect credentials in text using regex patterns and a characters-per-token heuristic.

A BPE vocabulary contains the common character sequences of prose and code, so it encodes them at
about three to four characters per token. Random strings lack these sequences and average under two.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, when

from timepoint.llm.arrays import Arrays
from timepoint.llm.frames import merge_spans, extract_outside_spans
from timepoint.llm.tokens import read_vocabulary


class SecretPattern(NamedTuple):
    """A regex, the capture group containing the secret, and that group's minimum length."""

    pattern: str
    group: int
    least: int


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=8,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", group=0, least=16),
    "hex": SecretPattern(r"[0-9a-f]{32,}", group=0, least=32),
}

# Allowlist for the randomness check: values that are random but public, or only look random.
_DIGEST_OR_IDENTIFIER = re.compile(
    r"""
    (0x)?([0-9a-f]{8}){4,16} | (0x)?([0-9A-F]{8}){4,16}         # digests, from MD5 to SHA-512
    | sha(1|256|384|512)-.*                                     # subresource integrity hashes
    | (.*[/_-])?[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}([/_-].*)?   # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                               # ULIDs
    | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}                      # international account numbers
    | [a-z]*+([A-Z][a-z]{2,}+[0-9]{0,4}+)++                     # names in camel case
    | [+/_-]*+(([A-Z]?[a-z]++|[A-Z]*+)[0-9]*+([+/_-]++|=*$))++  # words, numbers, paths and slugs
    """,
    re.VERBOSE,
)

# Pre-tokenization regex for byte-level BPE. Merges apply only within each piece.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the piece length, so long strings are tokenized in chunks.
_CHUNK_CHARS = 1024
_MIN_DISTINCT_CHARACTERS = 8

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = 2.0,
    min_length: int = 20,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    The full ``text`` is scanned, and known patterns are always reported. In addition, a run of at
    least ``min_length`` base64 or base64url characters is reported as ``random`` if it averages
    fewer than ``max_chars_per_token`` under the tiktoken ranks, unless it is a digest, an
    identifier, or contained in another finding. Offsets are in code points, end-exclusive.
    Findings may overlap and are sorted by start, then by ``KNOWN_PATTERNS`` order. An assignment's
    span covers its value; if ``with_names`` is set, it starts at the name instead.

    Null or empty texts have no findings. All rows, including duplicates, and all columns are
    preserved, except that an existing ``secrets`` column is replaced. No shuffle is required.
    """
    ranks = read_vocabulary(ranks_path, "byte_bpe_50k.tiktoken")
    candidate_pattern = SecretPattern(
        rf"[A-Za-z0-9+/_-]{{{min_length},}}=?=?", group=0, least=min_length
    )

    @arrow_udf("ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>")
    def scan(batches: Arrays) -> Arrays:
        encoding = _build_encoding(ranks)
        for texts in batches:
            findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
            for kind, secret_pattern in KNOWN_PATTERNS.items():
                for row, start, end, _ in _find_matches(
                    texts, secret_pattern, whole=with_names
                ):
                    findings[row].append((kind, start, end))
            for row, start, end, value in _find_matches(texts, candidate_pattern):
                if _is_random(encoding, value, max_chars_per_token):
                    findings[row].append(("random", start, end))
            yield pa.array(
                [list(_sort_and_filter_spans(spans)) for spans in findings], _SPANS_TYPE
            )

    return docs.withColumn("secrets", scan("text"))


def redact_secrets(scanned_docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``mask``, merging overlapping spans first."""
    redacted = array_join(
        extract_outside_spans(col("text"), merge_spans(col("secrets"))), mask
    )
    return scanned_docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _build_encoding(ranks: str) -> tiktoken.Encoding:
    lines = map(str.split, ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def _find_matches(
    texts: pa.Array, secret_pattern: SecretPattern, whole: bool = False
) -> Iterator[tuple[int, int, int, str]]:
    """Yield ``(row, start, end, value)`` for each match, prefiltering the texts with Arrow.

    Offsets refer to the value, or to the full match if ``whole`` is set.
    """
    regex = re.compile(secret_pattern.pattern, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, secret_pattern.pattern)
    ).to_pylist():
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        for match in regex.finditer(text):
            if len(match[secret_pattern.group]) >= secret_pattern.least:
                yield row, *match.span(0 if whole else secret_pattern.group), match[
                    secret_pattern.group
                ]


def _is_random(
    encoding: tiktoken.Encoding, value: str, max_chars_per_token: float
) -> bool:
    if len(set(value)) < _MIN_DISTINCT_CHARACTERS or _DIGEST_OR_IDENTIFIER.fullmatch(
        value
    ):
        return False
    chunks = (
        value[start : start + _CHUNK_CHARS]
        for start in range(0, len(value), _CHUNK_CHARS)
    )
    num_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
    return len(value) < max_chars_per_token * num_tokens


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    """Yield spans sorted by start, dropping ``random`` spans contained in a preceding span.

    The input is ordered by kind, and the stable sort preserves that order for ties.
    """
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind in KNOWN_PATTERNS or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
