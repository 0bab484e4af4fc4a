"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE ",
    "one two",
    "one\n\ntwo",
    "one\u00a0two",
    "Ärger İ ß Σ \u212a",
    "ärger i ß σ k",
    "it's  2024 ,\n\n  they'll   say\u2003 so \u00a0 or\x1c \x85 not \n",
    "\x00" * 150,
    "\x00" * 120,
    "😀" * 80,
    "日本語のテキスト、空白なし。" * 30,
    "a" * 5000,
    "la " * 900,
    "12345 67890 !!! ???",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row size length start end spans words mark digest row_key count may_match kept key step "
    "_row _lane _code _word _bits _slice head_id position bucket shard lane host rule ids"
).split()


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 3000
) -> list[str]:
    """Generate synthetic words with a heavily skewed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random()):x}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with up to ``num_edits`` random word substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def awkward_corpus(seed: int = 1) -> list[Row]:
    """Generate an edge-case corpus with unique ids.

    Includes exact and near duplicates, near-duplicate chains, shared passages and unusual texts.
    """
    rng = random.Random(seed)
    passage = generate_words(rng, 60)
    texts = [generate_words(rng, 30_000)]
    texts.append(apply_random_edits(rng, texts[0], 40))
    for length in (2, 4, 9, 12, 25, 40, 70, 120, 300, 800):
        original = variant = generate_words(rng, length)
        texts += [original] * rng.randint(1, 4)
        for _ in range(8):
            variant = apply_random_edits(rng, variant, 1 + length // 80)
            texts += [
                variant,
                apply_random_edits(rng, original, rng.randint(1, 1 + length // 25)),
            ]
    texts += [
        generate_words(rng, rng.randrange(12)) + passage + generate_words(rng, 3)
        for _ in range(40)
    ]
    texts += [generate_words(rng, rng.randrange(1, 400)) for _ in range(100)]
    texts += [
        generate_words(rng, rng.randrange(1, 60), vocabulary=3) for _ in range(30)
    ]
    texts = [
        *map(" ".join, texts),
        *[" ".join(generate_words(rng, 30))] * 150,
        *EDGE_CASE_TEXTS,
    ]
    ids = [-(2**62), 2**62, *rng.sample(range(-99, 9999), len(texts) - 2)]
    rng.shuffle(texts)
    return list(zip(ids, texts, strict=True))


def with_duplicate_and_null_ids(rows: list[Row]) -> list[Row]:
    """Return the rows plus duplicate rows, duplicate ids with other rows' text, and null ids."""
    conflicting_rows = [
        (doc_id, text)
        for (doc_id, _), (_, text) in zip(rows[5:10], rows[10:], strict=False)
    ]
    return [
        *rows,
        *rows[:5],
        *conflicting_rows,
        (None, rows[0][1]),
        (None, "only here"),
        (None, None),
    ]


def max_text_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(
    rows: Iterable[Row], id_column: str = "doc_id", text_column: str = "text"
) -> pa.Table:
    """Build an Arrow table from (id, text) rows."""
    schema = pa.schema({id_column: pa.int64(), text_column: pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df_with_extra_columns(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns likely to cause name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")) | {
        "a.b": expr("map('a', 1)")
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with extra columns likely to cause name collisions."""
    return make_df_with_extra_columns(spark, table(rows))
