"""Allow or block URLs by host and path prefix, using a sort-merge range join.

With host labels reversed, a domain and its subdomains form one contiguous key range, as do paths
that share a prefix. URLs are sorted together with the range boundaries, and running sums track the
stack of open ranges. The first sweep finds the rule hosts that match each URL, and the second
finds the longest matching path rule for each of those hosts. Both sweeps share a single shuffle
and use only built-in functions. Rules are never broadcast, so the rule set can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    getbit,
    inline,
    inline_outer,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from timepoint.execution import shuffle_partitions
from timepoint.llm.frames import ascii_lower

VERDICTS = ("allow", "block")
# Nested hosts have distinct label counts, so their stack is a bitmask with one bit per count.
MAX_RULE_LABELS = 62

_OPEN, _POINT, _CLOSE = 1, 0, -1
_SALTS_PER_PARTITION = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each ``page_id`` with its parsed ``host`` and ``path``, ``rule`` and ``verdict``.

    The host is the part of ``url`` after the first ``://`` and before ``/``, ``?`` or ``#``, with
    ASCII letters lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    longer host, then block over allow. If none matches, the rule is null and the verdict is
    ``default``. A null rule path is treated as empty, rules with a null host or verdict are
    ignored, and unknown verdicts raise an error.

    Every row is evaluated, including duplicates and rows with null ids. Other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    urls, rules = _salt_urls_and_rules(
        _with_host_labels(urls),
        _with_host_labels(_validate_and_deduplicate_rules(rules)),
    )
    return (
        _sweep_paths(_sweep_hosts(urls, rules))
        .groupBy("lane", "row", "page_id", "host", "path")
        .agg(F.max("innermost").alias("winner"))
        .select(
            *("page_id", "host", "path", "winner.rule"),
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def _validate_and_deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one validated row per host and path. The greatest ``rule`` struct takes precedence."""
    is_valid = col("verdict").isin(*VERDICTS) & (
        size(_reversed_host_labels()) <= MAX_RULE_LABELS
    )
    error = raise_error(concat_ws(" ", lit("Invalid rule:"), "verdict", "host"))
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule_text = concat("host", "path")
    rule = struct(length(rule_text), length("host"), rule_text.alias("rule"), "verdict")
    return (
        rules.filter("host IS NOT NULL AND verdict IS NOT NULL")
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max(when(is_valid, col("verdict")).otherwise(error)).alias("verdict"))
        .select("host", "path", rule.alias("rule"))
    )


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _with_host_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("labels", _reversed_host_labels())


def _salt_urls_and_rules(
    urls: DataFrame, rules: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a salted partition key, ``lane``, and replicate each rule to every key it could match.

    Hosts are bucketed by their last two labels. Each bucket gets salts in proportion to its URL
    count, which spreads a skewed host across many tasks. Only one row per bucket is broadcast.
    """
    num_buckets = _SALTS_PER_PARTITION * shuffle_partitions(urls.sparkSession)
    bucket = pmod(F.hash(F.slice("labels", 1, 2)), lit(num_buckets))
    urls = urls.withColumn("bucket", bucket)
    share = count("*") / F.sum(count("*")).over(Window.partitionBy())
    salt_counts = broadcast(
        urls.groupBy("bucket").agg(ceil(share * num_buckets).alias("width"))
    )
    salted_key = (col("salt") * num_buckets + col("bucket")).alias("lane")

    all_buckets = sequence(lit(0), lit(num_buckets - 1))
    rule_buckets = when(size("labels") > 1, array(bucket)).otherwise(all_buckets)
    rules = rules.withColumn("bucket", explode(rule_buckets)).join(
        salt_counts, "bucket"
    )
    rules = rules.withColumn("salt", explode(sequence(lit(0), col("width") - 1)))
    salt = pmod(xxhash64("page_id", "host", "path"), col("width"))
    urls = urls.join(salt_counts, "bucket").withColumn("salt", salt)
    return (
        urls.select(salted_key, "labels", "page_id", "host", "path"),
        rules.select(salted_key, "labels", "path", "rule"),
    )


def _sweep_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Union URLs and rules, adding ``levels``: the label counts of their matching rule hosts."""
    key = concat(array_join("labels", "."), lit("."))
    boundaries = (
        rules.select("lane", "labels")
        .distinct()
        .select("*", inline(_prefix_boundary_events(key)))
    )
    points = urls.unionByName(rules, allowMissingColumns=True).select(
        "*", key.cast("binary").alias("key"), lit(_POINT).alias("step")
    )
    bitmask_delta = expr("step * shiftleft(1L, size(labels))")
    all_levels = sequence(lit(1), least(size("labels"), lit(MAX_RULE_LABELS)))
    return (
        points.unionByName(boundaries, allowMissingColumns=True)
        .withColumn("stack", F.sum(bitmask_delta).over(_cumulative_window("lane")))
        .filter(col("step") == _POINT)
        .withColumn(
            "levels", F.filter(all_levels, lambda level: getbit("stack", level) == 1)
        )
        .withColumn("row", monotonically_increasing_id())
        .drop("key", "step", "stack")
    )


def _sweep_paths(df: DataFrame) -> DataFrame:
    """Find the longest matching path rule, ``innermost``, for each URL and matching rule host."""

    def build_key(level: Column) -> Column:
        return concat(array_join(F.slice("labels", 1, level), "."), lit("#"), "path")

    probes = transform(
        "levels", lambda level: _boundary_event(build_key(level).cast("binary"), _POINT)
    )
    events = when(col("rule").isNull(), probes).otherwise(
        _prefix_boundary_events(build_key(size("labels")))
    )
    # The top of the stack is the rule most recently opened at the current depth.
    stack_top = last(when(col("step") == _OPEN, col("rule")), ignorenulls=True)
    return (
        df.select(
            "lane", "row", "page_id", "host", "path", "rule", inline_outer(events)
        )
        .withColumn("depth", F.sum("step").over(_cumulative_window("lane")))
        .withColumn("innermost", stack_top.over(_cumulative_window("lane", "depth")))
        .filter("rule IS NULL")
    )


def _prefix_boundary_events(prefix: Column) -> Column:
    """Return the open and close events that bound all keys with this prefix.

    The byte 0xFF never occurs in UTF-8, so appending it gives a safe upper bound.
    """
    start = prefix.cast("binary")
    return array(
        _boundary_event(start, _OPEN),
        _boundary_event(concat(start, lit(b"\xff")), _CLOSE),
    )


def _boundary_event(key: Column, step: int) -> Column:
    return struct(key.alias("key"), lit(step).alias("step"))


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy("key", desc("step"))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
