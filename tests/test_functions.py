import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from reelwright.functions import dates, money, passwords, text
from reelwright.operators.frames import create_summary_df
from tests.support import collect_rows


def evaluate(spark, expression):
    return collect_rows(spark.range(1).select(expression))[0][0]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("zORA mEI", "Zora mei"),
        ("éVA ", "Éva "),
        ("жУК", "Жук"),
        ("ßA", "SSa"),
        ("", ""),
        (" A", " a"),
    ],
)
def test_capitalize_first_uppercases_only_first_character(spark, name, expected):
    assert evaluate(spark, text.capitalize_first(lit(name))) == expected


def test_case_conversion_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert evaluate(spark, text.capitalize_first(lit("iRÉNIA"))) == "Irénia"
        assert evaluate(spark, text.words(lit("NIGHT CAFÉ"))) == ("night", "café")
    finally:
        locale.setDefault(original_locale)


def test_words_tokenizes_runs_of_letters_marks_and_digits(spark):
    tokens = evaluate(spark, text.words(lit("It's café_4, ½ НОЧЬ😀x")))
    assert tokens == ("it", "s", "café", "4", "ночь", "x")


def test_sorted_string_agg_sorts_and_skips_nulls(spark):
    rows = [(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None), (3, "")]
    aggregated_df = (
        create_summary_df(spark, rows, "id int, text string")
        .groupBy("id")
        .agg(
            text.sorted_string_agg("text").alias("all"),
            text.sorted_string_agg("text", distinct=True),
        )
    )
    assert sorted(collect_rows(aggregated_df)) == [
        (1, "a, a, b", "a, b"),
        (2, None, None),
        (3, "", ""),
    ]


@pytest.mark.parametrize(
    ("amount", "expected"),
    [("12345.6", "$12345.60"), ("0", "$0.00"), ("-2.99", "$-2.99")],
)
def test_format_dollars(spark, amount, expected):
    assert evaluate(spark, money.format_dollars(lit(Decimal(amount)))) == expected


@pytest.mark.parametrize(
    "utc", ["2024-11-03 05:30:00.000001", "2024-11-03 06:30:00.000001"]
)
def test_utc_wall_time_disambiguates_repeated_dst_hour(spark, utc):
    instant = lit(f"{utc}Z").cast("timestamp")
    assert evaluate(spark, dates.utc_wall_time(instant)) == datetime.fromisoformat(utc)


def test_elapsed_time_ignores_date_boundaries_and_dst(spark):
    start = dates.timestamp_ntz_literal(datetime(2024, 3, 9, 2, 30))
    end = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 29, 59, 999_999))
    assert evaluate(spark, dates.full_days_between(start, end)) == 0
    assert evaluate(spark, dates.full_seconds_between(start, end)) == 86_399


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 1, 15), -3, date(2024, 10, 1)),
        (date(2024, 5, 31), -3, date(2024, 2, 1)),
        (date(2024, 12, 31), 1, date(2025, 1, 1)),
    ],
)
def test_first_of_month(day, months, expected):
    assert dates.first_of_month(day, months) == expected


def test_random_hashes_cover_exactly_the_secret_alphabet(spark):
    hashes_df = spark.range(5_000).select(passwords.random_password_hash(length=1))
    expected_hashes = {
        (hashlib.sha256(c.encode()).hexdigest(),) for c in passwords.SECRET_ALPHABET
    }
    assert set(collect_rows(hashes_df)) == expected_hashes
