import datetime
import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat_ws, isnotnull, pmod

from tests.support import NOON, at, create_df, money, collect_sorted_rows
from tillflow import schemas
from tillflow.functions import documents, people, text, times
from tillflow.functions.money import gross_line_amount, pro_rata, round_cents
from tillflow.operators.decoding import with_document


def evaluate(spark, schema, inputs, column):
    """Evaluate ``column`` for each input and return the results in input order."""
    rows = [
        (index, *(value if isinstance(value, tuple) else (value,)))
        for index, value in enumerate(inputs)
    ]
    return [
        value
        for _, value in collect_sorted_rows(
            create_df(spark, f"number int, {schema}", rows).select("number", column)
        )
    ]


def assert_column_results(spark, schema, cases, column):
    assert (
        dict(zip(cases, evaluate(spark, schema, cases, column), strict=True)) == cases
    )


def test_pro_rata_matches_exact_rational_arithmetic(spark):
    rng = random.Random(1)

    def random_amount():
        limit = 10 ** rng.choice([1, 1, 3, 9, 18]) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-2)

    def exact_pro_rata(paid, line_amount, order_total):
        if order_total == 0:
            return money(0) if line_amount == 0 else None
        cents = math.floor(
            Fraction(paid) * Fraction(line_amount) / Fraction(order_total) * 100
            + Fraction(1, 2)
        )
        return Decimal(cents).scaleb(-2) if abs(cents) < 10**18 else None

    cases = {
        case: exact_pro_rata(*case)
        for case in [
            (random_amount(), random_amount(), random_amount()) for _ in range(5000)
        ]
    }
    rounding_boundary_totals = [
        sign * money(20_000_000 + delta)
        for sign in (1, -1)
        for delta in (-0.01, 0, 0.01)
    ]
    cases |= {
        case: exact_pro_rata(*case)
        for case in itertools.product(
            [money(1), money(-1)], [money(100_000)], rounding_boundary_totals
        )
    }
    cases |= {
        (None, money(0), money(0)): None,
        (money(1), None, money(1)): None,
        (money(1), money(0), None): None,
    }
    assert_column_results(
        spark,
        "f decimal(18,2), g decimal(28,2), o decimal(18,2)",
        cases,
        pro_rata("f", "g", "o"),
    )


def test_ties_round_toward_positive_infinity(spark):
    cases = {
        Decimal("0.125"): money(0.13),
        Decimal("-0.125"): money(-0.12),
        Decimal("1.005"): money(1.01),
    }
    assert_column_results(spark, "x decimal(10,3)", cases, round_cents(col("x")))


def test_gross_line_amount_is_null_on_overflow(spark):
    cases = {
        (3, money(0.1)): money(0.3),
        (2**62, money(10**15)): None,
        (None, money(1)): None,
    }
    assert_column_results(
        spark, "sku_num long, order_price decimal(18,2)", cases, gross_line_amount()
    )


def test_time_parts_use_utc_before_and_after_epoch(spark):
    before_epoch = datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999, datetime.UTC)
    parts = [
        times.utc_day("t"),
        times.utc_hour("t"),
        times.utc_minute("t"),
        pmod(times.time_slot("t"), 12),
    ]
    cases = {
        at(43_199.999): "2024-01-15 23 59 11",
        at(43_200): "2024-01-16 00 00 0",
        before_epoch: "1969-12-31 23 59 11",
    }
    assert_column_results(spark, "t timestamp", cases, concat_ws(" ", *parts))


@pytest.mark.parametrize(
    "day", ["yesterday", "2024-02-30", "20240115", "2024-01-15 10:00", ""]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="not a date"):
        times.parse_day(day)


def test_age_group_boundaries_use_365_day_years(spark):
    young, middle, old = people.AGE_GROUPS
    group_by_birth_date = {
        "2030-01-01": young,
        "2004-02-06": young,
        "2004-02-05": middle,
        "1993-02-08": middle,
        "1993-02-07": old,
    }
    cases = {
        times.parse_day(day): group for day, group in group_by_birth_date.items()
    } | {None: None}
    assert_column_results(
        spark, "born date", cases, people.age_group("born", datetime.date(2024, 1, 31))
    )


def test_gender_name_maps_only_exact_code_to_male(spark):
    assert_column_results(
        spark,
        "code string",
        {"M": "男", "F": "女", "m": "女", "M ": "女", None: "女"},
        people.gender_name("code"),
    )


def test_matches_only_whole_alphanumeric_tokens(spark):
    cases = {
        "Red Sea": 1,
        "KETTLE_red red": 2,
        "😀red": 1,
        "hundred": 0,
        "red2": 0,
        "réd": 0,
        "red色": 0,
        None: None,
    }
    cases |= {
        "red\N{COMBINING ACUTE ACCENT}": 0,
        "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}red": 1,
    }
    assert_column_results(
        spark,
        "name string",
        cases,
        text.count_matching_tokens("name", "Red, kettle; red"),
    )


def test_body_must_be_single_valid_json_object(spark):
    # The malformed bodies are synthetic test data.
    trailing_content = ['{"a":1} x', '{"a":1}{}', '{"a":1},2', '{"a":1}]']
    malformed = ['{"a":1,}', "{'a':1}", '{"a":NaN}', '{"a":', "[{}]", "4", "", None]
    cases = dict.fromkeys(trailing_content + malformed, False) | dict.fromkeys(
        ["{}", ' \n{"a":[1]}\t', '{"a":1,"a":2}'], True
    )
    parsed_df = with_document(
        create_df(spark, "body string", [(body,) for body in cases])
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("body", isnotnull("document"))))
        == cases
    )


def test_has_field_is_true_unless_missing_null_or_empty_string(spark):
    values = {
        "{}": True,
        "[]": True,
        '" "': True,
        '"null"': True,
        "0": True,
        "false": True,
        '""': False,
        "null": False,
    }
    cases = {f'{{"a":{value}}}': is_present for value, is_present in values.items()} | {
        '{"b":{"a":1}}': False,
        "{": False,
    }
    parsed_df = with_document(
        create_df(spark, "body string", [(body,) for body in cases])
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("body", documents.has_field("a"))))
        == cases
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (schemas.LONG, {"12": 12, "-12.0": -12, "1e3": 1000, "12.5": None}),
        (schemas.LONG, {str(2**63 - 1): 2**63 - 1, str(2**63): None}),
        (
            schemas.MONEY,
            {
                "-0.125": money(-0.12),
                "9999999999999999.99": Decimal("9999999999999999.99"),
                "1e16": None,
            },
        ),
        (
            schemas.TIME,
            {
                "2024-01-15 12:00:00": NOON,
                "2024-02-30 00:00:00": None,
                "2024-01-15": None,
            },
        ),
        (
            schemas.DATE,
            {"2024-01-15": NOON.date(), "0000-00-00": None, "2024-1-5": None},
        ),
    ],
)
def test_try_cast_text_returns_exact_value_or_null(spark, kind, cases):
    assert_column_results(
        spark,
        "value string",
        cases | {"n/a": None, "": None, "true": None},
        documents.try_cast_text("value", kind),
    )
