"""Column expressions. The malformed texts are made up for the tests."""

import csv
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit

from starmart.functions import dates, money, parsing
from starmart.functions.csv_fields import split_fields
from starmart.functions.geo import great_circle_km
from starmart.session import temporary_settings
from tests.support import create_df


def evaluate(spark, expression, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", ([value] for value in values))
    return dict(df.select("value", expression("value")).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_finite_decimal_strings(spark, ansi):
    expected = {
        "12.50": 12.5,
        "+3": 3.0,
        "1.2e2": 120.0,
        "5.": 5.0,
        ".5": 0.5,
        " \t-7\n": -7.0,
    }
    expected |= dict.fromkeys([None, "", ".", "12,50", "$5", "1 2"])
    expected |= dict.fromkeys(["NaN", "inf", "1e999", "1d", "1f", "0x1p3", "\x015"])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parsing.parse_number, expected) == expected


def test_parse_count_truncates_fractional_part(spark):
    expected = {
        "02": 2,
        "2.7": 2,
        "-2.7": -2,
        "3.": 3,
        " +4 ": 4,
        "2147483647": 2147483647,
    }
    expected |= dict.fromkeys(
        [None, "", "x", ".5", "1e2", "2147483648", "\N{ARABIC-INDIC DIGIT FIVE}"]
    )
    assert evaluate(spark, parsing.parse_count, expected) == expected


def test_parse_as_int_rejects_fractional_part(spark):
    assert evaluate(
        spark, lambda column: parsing.parse_as(column, "int"), ["6", "6.0"]
    ) == {"6": 6, "6.0": None}


def test_parse_timestamp_accepts_only_valid_wall_clock_times(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2023-01-31T23:59:59.000001\n": datetime(2023, 1, 31, 23, 59, 59, 1),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    expected |= dict.fromkeys([None, "now", "31/01/2023", "2023", "2023-01-01 10:00"])
    expected |= dict.fromkeys(["2023-02-29", "2023-01-01 24:00:00"])
    assert evaluate(spark, parsing.parse_timestamp, expected) == expected


def test_parse_as_raises_on_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        parsing.parse_as("value", "boolean")


def test_month_offset_counts_boundaries(spark):
    expected = {date(2023, 1, 31): 0, date(2023, 2, 1): 1, date(2024, 1, 1): 12}
    start = lit("2023-01-31").cast("date")
    assert (
        evaluate(spark, lambda end: dates.month_offset(start, end), expected, "date")
        == expected
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts_df = create_df(
        spark, "amount double", [[0.1]] * 1000 + [[1e9], [0.0001], [None]]
    )
    for num_partitions in (1, 7):
        assert (
            amounts_df.repartition(num_partitions)
            .agg(money.money_sum("amount"))
            .first()[0]
            == 1_000_000_100.0001
        )


def test_money_sum_preserves_small_amounts_in_large_totals(spark):
    amounts_df = create_df(spark, "amount double", [[5e11]] * 10 + [[0.0001]] * 10_000)
    assert amounts_df.coalesce(1).agg(money.money_sum("amount")).first()[0] == 5e12 + 1


def test_money_sum_handles_amounts_beyond_decimal_precision_and_scale(spark):
    amounts_df = create_df(
        spark,
        "kind string, amount double",
        [("tiny", 0.00002), ("tiny", 0.00002), ("huge", 1e40)],
    )
    sums = dict(amounts_df.groupBy("kind").agg(money.money_sum("amount")).collect())
    assert sums == pytest.approx({"tiny": 0.00004, "huge": 1e40})


def test_rounds_half_away_from_zero(spark):
    expected = {2.675: 2.68, -2.675: -2.68, 1.0049999999999997: 1.01, 1.00499: 1.0}
    assert (
        evaluate(
            spark, lambda column: money.round_half_away(column, 2), expected, "double"
        )
        == expected
    )


def test_great_circle_distance(spark):
    points_df = create_df(
        spark,
        "lat double, lng double",
        [(0.0, 0.0), (90.0, 0.0), (0.0, 180.0), (None, 0.0)],
    )
    distances = [
        row[0]
        for row in points_df.select(
            great_circle_km(lit(0), lit(0), "lat", "lng")
        ).collect()
    ]
    assert distances == [0, pytest.approx(10007.543), pytest.approx(20015.087), None]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    def parse_expected_fields(line):
        outside_quotes = re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*"(?=,|$)', "", line)
        return None if '"' in outside_quotes else next(csv.reader([line], strict=True))

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    assert evaluate(spark, split_fields, lines) == {
        line: parse_expected_fields(line) for line in lines
    }


def test_split_fields_handles_very_long_fields(spark):
    text = 'a",' * 100_000
    line = '"' + text.replace('"', '""') + '",b'
    assert evaluate(spark, split_fields, [line]) == {line: [text, "b"]}
