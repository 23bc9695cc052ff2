import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.functions.cards import card_digits, is_well_formed
from tablewright.functions.masking import mask_keep_last, mask_value
from tablewright.functions.names import snake_case
from tablewright.functions.text import is_blank, strip_space
from tablewright.functions.timestamps import event_date, event_time

TIME_CASES = [
    ("2025-01-01 08:30:00", dt.datetime(2025, 1, 1, 8, 30)),
    ("2025-01-01T08:30:00", dt.datetime(2025, 1, 1, 8, 30)),
    ("2025-01-01", dt.datetime(2025, 1, 1)),
    ("  2025-01-02 22:52:42", dt.datetime(2025, 1, 2, 22, 52, 42)),
    ("2025-01-02 22:52:42  ", dt.datetime(2025, 1, 2, 22, 52, 42)),
    ("2025-01-01 05:04:53.182129", dt.datetime(2025, 1, 1, 5, 4, 53, 182129)),
    ("2025-01-01 05:04:53.5", dt.datetime(2025, 1, 1, 5, 4, 53, 500000)),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    ("2025-02-30 10:00:00", None),
    ("2025-02-29", None),
    ("2025-01-01 24:00:00", None),
    ("2025-01-01 23:59:60", None),
    ("2025-01-01 05:04:53.1234567", None),
    ("2025-01-01 05:04", None),
    ("2025-1-1", None),
    ("02/01/2025", None),
    ("n/a", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_event_time_accepts_only_the_valid_shapes(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r.e for r in df.select(event_time("t").alias("e")).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_event_date_is_the_calendar_date(spark):
    df = spark.createDataFrame([("2025-03-31T23:59:59.999999",), ("junk",)], "t string")
    assert [r.d for r in df.select(event_date("t").alias("d")).collect()] == [dt.date(2025, 3, 31), None]


MASK_CASES = [
    (None, None),
    ("", ""),
    ("abcd", "abcd"),
    ("abcde", "*bcde"),
    ("9123456712345678", "************5678"),
    ("9123 4567 1234 5678", "***************5678"),
    (" 9123 ", "**123 "),
    ("ünïcødé", "***cødé"),
]


def test_mask_keep_last_keeps_length_and_suffix(spark):
    df = spark.createDataFrame([(v,) for v, _ in MASK_CASES], "v string")
    got = [r.m for r in df.select(mask_keep_last("v").alias("m")).collect()]
    assert got == [want for _, want in MASK_CASES]


@pytest.mark.parametrize("value,want", [(v, w) for v, w in MASK_CASES if v is not None])
def test_mask_value_matches_the_column_expression(value, want):
    assert mask_value(value) == want


@pytest.mark.parametrize(
    "name,want",
    [
        ("storeSize", "store_size"),
        ("empId", "emp_id"),
        ("HTTPCode", "http_code"),
        ("userID", "user_id"),
        ("already_snake", "already_snake"),
        ("id", "id"),
        ("version2Name", "version2_name"),
    ],
)
def test_snake_case(name, want):
    assert snake_case(name) == want


def test_card_digits_and_shape(spark):
    rows = [
        ("9123 4567 1234 5678", "9123456712345678", True),
        ("9123-4567-1234-5678", "9123456712345678", True),
        ("  9123456712345678  ", "9123456712345678", True),
        ("019", "019", False),
        ("", "", False),
        (None, None, False),
        ("12345678901234567890", "12345678901234567890", False),
        ("１２３４５６７８９０１２", "１２３４５６７８９０１２", False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "c string")
    got = df.select(card_digits("c").alias("d")).select("d", is_well_formed(F.col("d")).alias("ok")).collect()
    assert [(r.d, r.ok) for r in got] == [(d, ok) for _, d, ok in rows]


def test_strip_space_and_blank(spark):
    df = spark.createDataFrame([(" a ",), ("\t\n",), ("",), (None,), ("b",)], "s string")
    got = df.select(strip_space("s").alias("t"), is_blank("s").alias("b")).collect()
    assert [(r.t, r.b) for r in got] == [("a", False), ("", True), ("", True), (None, True), ("b", False)]


def test_card_number_with_a_final_line_break_is_not_well_formed(spark):
    df = spark.createDataFrame([("9" * 16,), ("9" * 16 + "\n",)], "digits string")  # made-up numbers
    assert [r[0] for r in df.select(is_well_formed(F.col("digits"))).collect()] == [True, False]
