"""Tests for column expressions. The malformed strings are synthetic test data."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_in_order
from tests.support.sessions import settings
from trueup.functions.delimited import field_value, read_utc_time, split_fields
from trueup.functions.identifiers import (
    extract_customer_id,
    read_decimal_text,
    read_integer,
    extract_space_id,
)
from trueup.functions.money import cents


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Check a column function against ``{input: expected}`` cases, with ANSI mode on and off."""

    def check_cases(column_fn, cases):
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert (
            dict(collect_in_order(df.withColumn("result", column_fn(F.col("value")))))
            == cases
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_read_integer_accepts_sign_leading_zeros_and_surrounding_whitespace(check):
    valid_cases = dict.fromkeys(
        ["7", "07", "+7", " 7", "7 ", "\t7\r\n", "0" * 30 + "7"], 7
    )
    check(
        read_integer,
        {**valid_cases, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
    )


def test_read_integer_returns_null_for_invalid_input(check):
    malformed = [
        "",
        " ",
        "+",
        "7.0",
        "7e0",
        "x7",
        "7 7",
        "- 7",
        "7\x00",
        "\xa07",
        "\u0667",
        None,
    ]
    check(read_integer, dict.fromkeys([*malformed, str(2**63)]))


def test_read_decimal_text_accepts_only_canonical_form(check):
    invalid_cases = dict.fromkeys(["07", "+7", " 7", "-0", "7.0", "x", ""])
    check(read_decimal_text, {"7": 7, "-7": -7, "0": 0, **invalid_cases})


def test_extracts_customer_and_space_from_asset_id(check):
    check(
        lambda asset_id: F.array(
            extract_customer_id(asset_id), extract_space_id(asset_id)
        ),
        {
            "7/1/a": [7, 1],
            "007/ 1/a/2/3": [7, 1],
            "7/1": [7, 1],
            "7": [7, None],
            "7/": [7, None],
            "7//1": [7, None],
            "/1/a": [None, 1],
            "x/1.0/a": [None, None],
            None: [None, None],
        },
    )


def test_lines_split_at_commas_outside_quotes(check):
    long_field = 'x"' * 50_000
    check(
        lambda line: F.transform(split_fields(line), field_value),
        {
            "a, b ,": ["a", " b ", None],
            '"a,b","","say ""hi""",\\': ["a,b", None, 'say "hi"', "\\"],
            '""""': ['"'],
            "": [None],
            '"' + long_field.replace('"', '""') + '"': [long_field],
        },
    )


def test_split_fields_returns_null_for_malformed_quoting(check):
    check(
        split_fields, dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"a\\"b"'])
    )


def test_read_utc_time_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        "2023-02-29 02:47:13.056079+00",
        "2024-05-04 24:00:00.000000+00",
        "2024-05-04 02:47:60.000000+00",
        "2024-05-04 02:47:13.056+00",
        "2024-05-04 02:47:13.056079+01",
        "2024-05-04T02:47:13.056079+00",
        "0000-01-01 00:00:00.000000+00",
    ]
    leap_day = datetime(2024, 2, 29, 2, 47, 13, 56079, UTC)
    check(
        read_utc_time,
        {"2024-02-29 02:47:13.056079+00": leap_day, **dict.fromkeys(invalid)},
    )


def test_cents_rounds_half_away_from_zero(check):
    rng = Random(3)
    prices = [
        0.125,
        -0.125,
        1.005,
        1e12,
        *(round(rng.uniform(-9, 9), 3) for _ in range(500)),
    ]
    check(
        cents,
        {p: int(Decimal(p * 100).quantize(Decimal(1), ROUND_HALF_UP)) for p in prices},
    )


def test_cents_returns_null_for_invalid_prices(check):
    check(cents, dict.fromkeys([1e12 + 1, -1e300, float("inf"), None]))
