"""Edge-case tests for column expressions."""

import math
import random
import statistics
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import collect_column
from timepoint.functions import clock, text
from timepoint.functions.delays import DELAY_BANDS, DelayBand, modelled_delay, severity
from timepoint.functions.rounding import rounded_ratio, rounded_stddev, sum_of_products


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that an expression of the column ``value`` maps inputs to the expected outputs."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(expression, expected):
        input_df = spark.createDataFrame(
            pa.table({"value": list(expected)})
        ).repartition(1)
        results = collect_column(input_df.withColumn("result", expression), "result")
        assert dict(zip(expected, results)) == expected

    return assert_outputs


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_arithmetic(spark, places):
    rng = random.Random(places)
    pairs = [
        (num, denom) for num in range(-60, 61) for denom in (1, 2, 8, 40, 200, 600)
    ]
    pairs += [
        (rng.randrange(-(2**63), 2**63), rng.randrange(1000, 2**63)) for _ in range(300)
    ]
    df = spark.createDataFrame(pairs, "top BIGINT, bottom BIGINT")

    def reference_ratio(num, denom):
        scaled = math.floor(abs(Fraction(num, denom)) * 10**places + Fraction(1, 2))
        scaled = scaled if num > 0 else -scaled
        return scaled / 10**places if places else scaled

    ratios = df.withColumn("ratio", rounded_ratio("top", "bottom", places))
    assert collect_column(ratios, "ratio") == [reference_ratio(*pair) for pair in pairs]


def test_rounded_ratio_is_null_for_zero_or_null_denominator(check):
    check(rounded_ratio("51", "value", 2), {600: 0.09, 0: None, None: None})


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([7], None),
        ([7, 7], 0),
        ([0, 0, 0, 1], 1),
        ([2_000_000_000] * 3 + [2_000_000_005], 3),
        ([0, 2], 1),
        ([-(2**31), 2**31 - 1], 3_037_000_499),
    ],
)
def test_rounded_stddev_is_exact_for_rounding_ties_and_extreme_values(
    spark, values, expected
):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.int32())}))
    stddev = rounded_stddev("count(x)", "sum(x)", sum_of_products("x", "x"))
    assert df.agg(stddev).first()[0] == expected


def test_severity_bounds_are_inclusive(check):
    delays = {
        "Early": [-1],
        "On time": [0, 60],
        "Minor delay": [61, 300],
        "Moderate delay": [301, 900],
        "Significant delay": [901, 1800],
        "Severe delay": [1801, None],
    }
    check(
        severity("value"), {delay: label for label in delays for delay in delays[label]}
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    whitespace = "\t\n\v\f\r" + "".join(
        filter(str.isspace, map(chr, range(32, 0x3001)))
    )
    zero_width = "\N{ZERO WIDTH SPACE}a"
    expected = {
        "a": "a",
        "a\n": "a",
        "\t\xa0a \n b\N{EM SPACE}": "a \n b",
        " ": "",
        None: None,
    }
    check(text.strip("value"), expected | {zero_width: zero_width, whitespace: ""})


def test_parse_integer(check):
    valid = {"03": 3, " +3\xa0": 3, "-2147483648": -(2**31), "0" * 40 + "9": 9}
    invalid = [
        "",
        "bus",
        "3.0",
        "1_0",
        "2147483648",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "3\0",
        None,
    ]
    check(text.parse_integer("value"), valid | dict.fromkeys(invalid))


def test_parse_stop_sequence(check):
    invalid = ["", "-1", "+1", "1.0", "x", "99999999999", None]
    check(
        text.parse_stop_sequence("value"),
        {"007": 7, " 7\t": 7} | dict.fromkeys(invalid, 0),
    )


def test_parse_coordinate(check):
    valid = {
        "1.0000005": "1.000001",
        "-1.0000005": "-1.000001",
        "1.00000049" + "9" * 60: "1",
        " -3.59e+1\t": "-35.9",
        "5.": "5",
        "+.5": "0.5",
        "0e99": "0",
        "1e-999999999": "0",
        "9999.9999994": "9999.999999",
    }
    invalid = [
        "",
        " ",
        "north",
        "NaN",
        "1,5",
        "1d",
        "9999.9999995",
        "1e999999999",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    check(text.parse_coordinate("value"), expected | dict.fromkeys(invalid))


def test_parse_compact_date(check):
    invalid = [
        "20230229",
        "2024-01-01",
        "2024011",
        "202401011",
        "00000101",
        "",
        "20240101\n",
    ]
    expected = {"20240229": date(2024, 2, 29), "00010101": date.min}
    check(text.parse_compact_date("value"), expected | dict.fromkeys(invalid))


def test_sum_of_products_does_not_overflow_at_ten_trillion_rows(spark):
    factors = [
        (-1, 1),
        (2**31 - 1, 2**31 - 1),
        (-(2**31), 2**31 - 1),
        (-(2**31), -(2**31)),
    ]
    scaled_sum_sql = sum_of_products("x", "y").replace("sum(", f"{10**13}L * max(")
    grouped = spark.createDataFrame(factors, "x INT, y INT").groupBy("x", "y")
    actual = {
        (x, y): total for x, y, total in grouped.agg(expr(scaled_sum_sql)).collect()
    }
    assert actual == {(x, y): 10**13 * x * y for x, y in factors}


def test_parse_service_time_to_timestamp(check):
    midnight = datetime(2024, 1, 15)
    max_seconds = int((datetime(9999, 12, 31, 23, 59, 59) - midnight).total_seconds())
    min_seconds = int((datetime.min - midnight).total_seconds())
    valid = dict.fromkeys(
        ["08:05:30", "8:5:30", "08:05:30:x", " +8: 5 :30\xa0"], 29130
    ) | {
        "00:00:00": 0,
        "25:10:00": 90600,
        "08:75:00": 33300,
        "-1:05:00": -3300,
        f"0:0:{max_seconds}": max_seconds,
        f"0:0:{min_seconds}": min_seconds,
        f"{10**30}:-{60 * 10**30}:7": 7,
        f"{10**40}:-{60 * 10**40}:5": 5,
        f"-{7**300}:+1:{3600 * 7**300 - 70}": -10,
    }
    invalid = ["", "08:05", "8::30", "ab:00:00", "08:05:30.5", "8:00:00 PM", None]
    invalid += [f"0:0:{max_seconds + 1}", f"0:0:{min_seconds - 1}", f"0:0:{2**63 - 1}"]
    invalid += ["9" * 34 + ":0:0", "9" * 99 + ":0:0"]
    expected = {
        raw: midnight + timedelta(seconds=value) for raw, value in valid.items()
    }
    timestamp = text.service_time_to_timestamp(
        lit(midnight.date()), text.parse_service_time("value")
    )
    check(timestamp, expected | dict.fromkeys(invalid))


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(check):
    old = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    new = datetime(2024, 1, 15, 0, 44, tzinfo=UTC)
    check(
        clock.time_bucket("value"),
        {old: datetime(1969, 12, 31, 23), new: datetime(2024, 1, 15)},
    )
    check(clock.time_bucket("value", 900), {new: datetime(2024, 1, 15, 0, 30)})
    check(clock.utc_date("value"), {old: old.date(), new: new.date()})
    check(clock.hour_of_day("value"), {old: 23, new: 0})
    check(clock.seconds_between("timestamp_seconds(0)", "value"), {old: -1})


def test_non_utc_bounds_are_aligned_to_utc_hours():
    bound = datetime(2024, 1, 15, 14, tzinfo=timezone(timedelta(hours=5, minutes=30)))
    assert clock.floor_hour(bound) == clock.utc("2024-01-15 08:00")
    assert clock.ceil_hour(bound) == clock.utc("2024-01-15 09:00")
    assert clock.ceil_hour(datetime(2024, 1, 15, 9)) == clock.utc("2024-01-15 09:00")


def sample_delays(spark, seed, rows, partitions=4):
    ids = spark.range(rows, numPartitions=partitions)
    return collect_column(
        ids.withColumn("delay", modelled_delay(seed, ["id"])), "delay"
    )


def test_modelled_delays_match_band_distribution(spark):
    delays = sample_delays(spark, seed=3, rows=600_000)
    pmf = Counter()
    for share_pct, low, high in DELAY_BANDS:
        pmf.update(
            dict.fromkeys(range(low, high + 1), share_pct / 100 / (high - low + 1))
        )
    observed = Counter(delays)
    chi_square = sum(
        (observed[d] - p * len(delays)) ** 2 / (p * len(delays)) for d, p in pmf.items()
    )

    assert set(observed) == set(range(-120, 3601))
    assert abs(chi_square - len(pmf)) < 5 * math.sqrt(2 * len(pmf))
    assert statistics.fmean(delays) == pytest.approx(384, abs=4)
    assert sum(delay > 300 for delay in delays) / len(delays) == pytest.approx(
        0.3281, abs=0.003
    )
    assert abs(statistics.correlation(delays[1:], delays[:-1])) < 0.006


def test_modelled_delays_depend_on_seed_not_partitioning(spark):
    assert sample_delays(spark, 1, 500, partitions=1) == sample_delays(
        spark, 1, 500, partitions=7
    )
    assert sample_delays(spark, 1, 500) != sample_delays(spark, -1, 500)


def test_band_percentages_must_sum_to_100():
    with pytest.raises(ValueError, match="100"):
        modelled_delay(1, ["id"], [DelayBand(99, 0, 1)])
