"""Tests for raw text parsing and exact ratio comparisons."""

import csv
import itertools
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartlens.functions import hashing, numbers, parsing
from cartlens.functions.csv_lines import field_value, split_fields
from cartlens.sources.literals import create_literal_df
from tests.helpers import collect_rows


def apply(spark, column_fn, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_rows(df.select("text", column_fn(F.col("text")).alias("result")))
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parses_timestamps(spark, either_mode):
    expected = {
        "2024-02-29 23:59:59 UTC": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-29 10:00:00": None,
        "2025-03-01 24:00:00": None,
        "2025-03-01 10:00:60": None,
        "2025-3-1 10:00:00": None,
        "2025-03-01T10:00:00": None,
        "2025-03-01 10:00:00 utc": None,
        "2025-03-01 10:00:00\n": None,
        "0000-01-01 00:00:00": None,
        None: None,
    }
    assert apply(spark, parsing.parse_instant, expected) == expected
    assert apply(spark, parsing.parse_clock, expected) == expected


def test_dates_are_utc(spark):
    expected = {
        "2025-03-01 00:10:00": date(2025, 3, 1),
        "1969-12-31 23:59:59": date(1969, 12, 31),
    }
    actual = apply(
        spark, lambda text: parsing.utc_date(parsing.parse_instant(text)), expected
    )
    assert actual == expected


def test_parses_prices(spark, either_mode):
    expected = {"12.50": 12.5, "-3": -3.0, "007": 7.0}
    expected |= dict.fromkeys(
        ["12,50", "$1", "1e3", " 1", "1 ", "NaN", "+1", "1d", "", "٣", None]
    )
    assert apply(spark, parsing.parse_price, expected) == expected


def test_extracts_product_name_from_category_path(spark, either_mode):
    expected = {
        " A.B.c ": "b",
        "solo": None,
        "a..b": "",
        "a.": "",
        "a.É\t": "é\t",
        None: None,
    }
    assert apply(spark, parsing.path_product_name, expected) == expected


def _is_valid_csv_line(line):
    """Validate a CSV line against RFC 4180 using a character-level state machine."""
    transitions = {
        "start": {",": "start", '"': "quoted", "x": "plain"},
        "plain": {",": "start", "x": "plain"},
        "quoted": {",": "quoted", '"': "closed", "x": "quoted"},
        "closed": {",": "start", '"': "quoted"},
        "broken": {},
    }
    state = "start"
    for character in line:
        state = transitions[state].get(
            character if character in ',"' else "x", "broken"
        )
    return state not in ("quoted", "broken")


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for n in range(1, 8)
        for line in itertools.product('\\,"', repeat=n)
    ]
    lines.append('a,"' + 'say ""hi"", ' * 5_000 + '"')
    actual = apply(
        spark, lambda line: F.transform(split_fields(line), field_value), lines
    )
    for line in lines:
        fields = tuple(field or None for field in next(csv.reader([line])))
        assert actual[line] == (fields if _is_valid_csv_line(line) else None), line


def test_content_hash_distinguishes_nulls_empty_strings_and_columns(spark):
    values = list(itertools.product([None, "", "null", "a", '","'], repeat=2))
    hashes_df = create_literal_df(spark, values, "a string, b string").select(
        hashing.content_hash(["a", "b"])
    )
    assert hashes_df.distinct().count() == len(values)


def test_thresholds_are_exact(spark):
    assert numbers.min_count_for_share(0.07, 100) == 7
    denominator = 10**18 // 3
    result_df = spark.range(1).select(
        numbers.ratio_at_least(F.lit(7), F.lit(100), 0.07),
        numbers.ratio_above(F.lit(7), F.lit(100), 0.07),
        numbers.ratio_above(F.lit(denominator + 1), F.lit(denominator), 1),
    )
    assert tuple(result_df.first()) == (True, False, True)


def test_sort_key_orders_ratios_beyond_double_precision(spark):
    rng = random.Random(1)
    denominators = [rng.randrange(10**12, 10**13 - 9) for _ in range(20)]
    ratios = [(n + offset - 1, n + offset) for n in denominators for offset in range(3)]
    ratios += [(1, 3), (2, 6), (0, 5), (5, 5)]
    ratios_df = create_literal_df(spark, ratios, "a long, b long")
    keyed_rows = collect_rows(
        ratios_df.select("a", "b", numbers.ratio_sort_key(F.col("a"), F.col("b")))
    )
    assert len({a / b for a, b in ratios}) < len({Fraction(a, b) for a, b in ratios})
    for (a, b, left_key), (c, d, right_key) in itertools.product(keyed_rows, repeat=2):
        assert (left_key < right_key) == (Fraction(a, b) < Fraction(c, d))
