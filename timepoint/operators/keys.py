"""Primary key deduplication and foreign key checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_by`` values."""
    return _deduplicate_by_key(rows, key, order_by, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by`` values."""
    return _deduplicate_by_key(rows, key, order_by, max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, a partial aggregation can drop duplicates before the shuffle.
    value_columns = [column for column in rows.columns if column not in key]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("_chosen")
    return (
        rows.groupBy(*key)
        .agg(selected_row)
        .select(*key, "_chosen.*")
        .select(rows.columns)
    )


def flag_key_exists(
    rows: DataFrame, parent: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column for whether ``key`` exists in ``parent``, whose keys must be unique."""
    parent_keys = parent.select(*key, lit(True).alias(flag_column))
    return rows.join(parent_keys, list(key), "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def orphans(rows: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``parent``."""
    return rows.join(parent.select(*key), list(key), "left_anti").select(rows.columns)


def flag_possible(
    rows: DataFrame, keys: DataFrame, key: str, most_words: int = 2**20
) -> DataFrame:
    """Add a ``may_match`` flag that is true for every row whose integer ``key`` is in ``keys``.

    The keys are broadcast as a Bloom filter of at most ``most_words`` 64-bit words to avoid
    shuffling ``rows``. The false positive rate increases as the filter fills up.
    """
    bit_index = pmod(xxhash64(col(key).cast("bigint")), lit(64 * most_words))
    bloom_filter = keys.select(bit_index.alias("_code")).groupBy(
        expr("_code DIV 64 AS _word")
    )
    bloom_filter = bloom_filter.agg(
        expr("bit_or(shiftleft(1L, INT(_code % 64))) AS _bits")
    )
    return (
        rows.withColumn("_code", bit_index)
        .join(broadcast(bloom_filter), expr("_code DIV 64 = _word"), "left")
        .withColumn("may_match", expr("getbit(nvl(_bits, 0L), INT(_code % 64)) = 1"))
        .drop("_code", "_word", "_bits")
    )


def with_key_violation(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``reason`` column with each row's first foreign key violation, or null if none."""
    checked = rows.withColumn("reason", lit(None).cast("string"))
    for column, parent in parents.items():
        violation = when(~col("is_known"), f"unknown_{column.removesuffix('_id')}")
        checked = flag_key_exists(checked, parent, [column], "is_known")
        checked = checked.select(
            *rows.columns, coalesce("reason", violation).alias("reason")
        )
    return checked


def with_global_ids(rows: DataFrame) -> DataFrame:
    """Prefix each string id with the feed's ``folder``, as in ``north:R1``, and drop ``folder``.

    This prevents collisions when transit operators use the same route id. A DataFrame without a
    ``folder`` column is returned unchanged.
    """
    if "folder" not in rows.columns:
        return rows
    prefix = expr("replace(replace(folder, '%', '%25'), ':', '%3A') || ':'")
    id_columns = (
        name
        for name, dtype in rows.dtypes
        if name.endswith("_id") and dtype == "string"
    )
    return rows.withColumns({name: concat(prefix, name) for name in id_columns}).drop(
        "folder"
    )
