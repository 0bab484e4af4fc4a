"""Finding benchmark text in a corpus by winnowing, in built-in functions only.

After Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Of the k-grams in every run of so many words, the one with the least hash is kept. Two
texts that share such a run keep the same k-gram of it, so joining the fingerprints misses none.
Each hit is then extended word by word, so a collision of hashes never counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    reverse,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from timepoint.execution import materialize
from timepoint.llm.frames import (
    ascii_lower,
    get_unique_texts_by_id,
    merge_spans,
    with_bloom_filter_flag,
    exclude_documents,
)

# All of ASCII but digits and lower-case letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A mark is a k-gram's hash with its position in the low bits, so ties go to the leftmost.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Where each document's whole ``text`` repeats a window of a benchmark item's ``text``.

    Words are runs of ASCII digits and letters, in either case, and of any other characters than
    ASCII. A window is so many consecutive words of an item, or all words of a shorter item.

    Returns per ``doc_id``: ``n_words``; ``spans``, the maximal runs of words inside occurrences of
    windows, as ``start`` and ``end`` with the end excluded; their words, ``n_hit``; and the
    distinct ``item_ids`` of those windows, ascending.

    A null text has no words. Documents without an id are left out, and rows that share one are one
    document with the greatest text. An item without an id hits words but is not listed. Other
    columns are ignored, and an empty benchmark hits nothing.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    index, guarantees = _build_benchmark_index(benchmark, window)
    marks = _with_fingerprints(_with_words(get_unique_texts_by_id(docs)), guarantees)
    # A null mark takes each document through the join, so that texts are read only once.
    marks = marks.withColumn("mark", explode(concat("marks", array(lit(None)))))
    marks = marks.withColumn("print", coalesce(_fingerprint(), xxhash64("doc_id")))
    probes = with_bloom_filter_flag(marks, index, "print").filter(
        "may_match OR mark IS NULL"
    )
    probes = probes.select(
        *("doc_id", "print", size("words").cast("bigint").alias("n_words")),
        _fingerprint_position().alias("position"),
        *_context_columns(window, "before", "onward"),
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + _common_prefix_length("onward", "item_onward")
    is_hit = expr("end - start >= needed")
    return (
        probes.join(index, "print", "left")
        .withColumns({"start": start, "end": end})
        .groupBy("doc_id", "n_words")
        .agg(
            merge_spans(collect_set(when(is_hit, struct("start", "end")))).alias(
                "spans"
            ),
            sort_array(collect_set(when(is_hit, col("item_id")))).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """One whole row for each document in which ``find_contamination`` hits no word."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """The stored fingerprints of the items, and the run lengths that they guarantee to find.

    A short item needs denser fingerprints. Its guarantee is the window halved as often as it
    takes, so that the corpus is winnowed in only a few ways however many lengths there are.
    """
    halvings = lit([window >> times for times in range(window.bit_length())])
    guarantee = array_max(F.filter(halvings, lambda words: words <= size("words")))
    items = _with_words(benchmark.select("item_id", "text"))
    items = materialize(items.withColumn("guarantee", guarantee)).filter(
        "guarantee IS NOT NULL"
    )
    guarantees = sorted(items.agg(collect_set("guarantee")).first()[0]) or [window]
    marks = _with_fingerprints(items, guarantees, own=col("guarantee"))
    entries = marks.withColumn("mark", explode_outer("marks")).select(
        *("item_id", _fingerprint().alias("print")),
        F.least(size("words"), lit(window)).alias("needed"),
        *_context_columns(window, "item_before", "item_onward"),
    )
    return materialize(entries.distinct()), guarantees


def _with_words(rows: DataFrame) -> DataFrame:
    words = split(ascii_lower(coalesce("text", lit(""))), _SEPARATORS)
    return rows.withColumn("words", array_remove(words, "")).drop("text")


def _with_fingerprints(
    rows: DataFrame, guarantees: Sequence[int], own: Column | None = None
) -> DataFrame:
    """Add ``marks``: the k-grams that winnowing keeps for each guarantee, or for a row's own."""
    kept = []
    for guarantee in guarantees:
        gram = guarantee // 2 + 1
        rows = rows.withColumn(f"grams_{guarantee}", _hash_kgrams(gram))
        marks = _sliding_minima(f"grams_{guarantee}", guarantee - gram + 1)
        kept.append(
            marks if own is None else when(own == guarantee, marks).otherwise(array())
        )
    return rows.withColumn("marks", concat(*kept))


def _hash_kgrams(gram: int) -> Column:
    def mark(first: Column, at: Column) -> Column:
        code = xxhash64(first, *(get("words", at + shift) for shift in range(1, gram)))
        return shiftleft(code, _POSITION_BITS).bitwiseOR(at)

    return transform(_window_start_elements("words", gram), mark)


def _sliding_minima(grams: str, width: int) -> Column:
    def least(first: Column, at: Column) -> Column:
        return F.least(first, *(get(grams, at + shift) for shift in range(1, width)))

    if width == 1:
        return col(grams)
    return array_distinct(transform(_window_start_elements(grams, width), least))


def _window_start_elements(values: str, width: int) -> Column:
    """The elements with which a run of ``width`` elements starts."""
    return F.slice(values, 1, greatest(size(values) - width + 1, lit(0)))


def _fingerprint() -> Column:
    return shiftright("mark", _POSITION_BITS)


def _fingerprint_position() -> Column:
    return col("mark").bitwiseAND(_POSITION_MASK).cast("int")


def _context_columns(window: int, before: str, onward: str) -> list[Column]:
    """As many words as a window over the mark can reach, going outwards on both sides."""
    behind = F.least(_fingerprint_position(), lit(window - 1))
    return [
        reverse(F.slice("words", _fingerprint_position() - behind + 1, behind)).alias(
            before
        ),
        F.slice("words", _fingerprint_position() + 1, window).alias(onward),
    ]


def _common_prefix_length(words: str, others: str) -> Column:
    agree = zip_with(words, others, lambda word, other: word.eqNullSafe(other))
    return array_position(array_append(agree, False), False).cast("int") - 1
