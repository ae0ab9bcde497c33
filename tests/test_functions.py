"""Value-level tests for column expressions. The malformed inputs are synthetic."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tallymill.functions import casts, text, times
from tallymill.sources.tables import create_literal_df
from tests.support.compare import assert_same_rows
from tests.support.tables import at


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def assert_maps(request, spark, configure):
    """Check that an expression maps each input to its expected value, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def check(expression, cases):
        df = create_literal_df(spark, [(value,) for value in cases], "text string")
        assert_same_rows(df.select("text", expression), cases.items(), tolerance=0)

    return check


def test_lenient_int(assert_maps):
    valid = {"2007": 2007, "2007.9": 2007, " +2007\t": 2007, "2007.": 2007, "-1.9": -1}
    valid |= {".5": 0, "-.5": 0, "0" * 30 + "7": 7, "2006." + "9" * 30: 2006}
    valid |= {
        "20.5": 20,
        "+999": 999,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "N/A",
        "",
        " ",
        ".",
        "-",
        "2e3",
        "2.0e3",
        "2147483648",
        "20 07",
        "1.2.3",
        None,
    ]
    invalid += [
        "\uff12\uff10\uff10\uff17",
        "2007\u00a0",
        "2007\u2028",
        "2007\x00",
        "200\x00",
    ]
    assert_maps(casts.lenient_int("text"), valid | dict.fromkeys(invalid))


def test_lenient_float(assert_maps):
    valid = {
        "41.49": 41.4900016784668,
        " 1.5\t": 1.5,
        "25e-2": 0.25,
        "-.5": -0.5,
        "2.": 2.0,
    }
    valid |= {"NaN": math.nan, "-Infinity": -math.inf, "1e50": math.inf}
    invalid = [
        "1,25",
        "-",
        "",
        " ",
        "<0.01",
        "1m",
        "1e",
        "\x011",
        "1\x01",
        "\uff11",
        None,
    ]
    assert_maps(casts.lenient_float("text"), valid | dict.fromkeys(invalid))


def test_lenient_cast_to_bigint_rejects_decimals(assert_maps):
    cases = {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        "7\x7f": None,
    }
    assert_maps(casts.lenient_cast("text", "bigint"), cases)


def test_finite_or_null(assert_maps):
    cases = {"-1": -1.0, "NaN": None, "Infinity": None, "-Infinity": None, None: None}
    assert_maps(casts.finite_or_null(F.col("text").cast("double")), cases)


def test_parse_timestamp_is_strict_and_ignores_dst(assert_maps):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1500-01-01 00:00:00"]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00\n",
        None,
    ]
    assert_maps(
        times.parse_timestamp("text"),
        {t: at(t) for t in valid} | dict.fromkeys(invalid),
    )


def test_parse_date_accepts_custom_format(assert_maps):
    cases = {"01/31/2024 23:31": datetime.date(2024, 1, 31), "2024-01-31": None}
    assert_maps(times.parse_date("text", "MM/dd/yyyy HH:mm"), cases)


def test_seconds_between_ignores_dst(assert_maps):
    start = times.parse_timestamp(F.lit("2024-03-10 01:30:00"))
    cases = {
        "2024-03-10 02:30:00": 3600,
        "2024-03-10 03:30:00": 7200,
        "2024-03-10 01:29:59": -1,
    }
    assert_maps(times.seconds_between(start, times.parse_timestamp("text")), cases)


def test_timestamp_ntz_round_trips_through_utc_instant(assert_maps):
    round_trip = times.as_timestamp_ntz(
        times.as_utc_instant(times.parse_timestamp("text"))
    )
    assert_maps(
        round_trip, {t: at(t) for t in ("2024-03-10 02:30:00", "1960-11-03 01:30:00")}
    )


def test_normalize_for_matching_changes_only_ascii(assert_maps):
    cases = {"Acme, Inc. 2": "acmeinc2", "ÉTOILE\u00a0Ü": "Étoile\u00a0Ü", "_-\t": ""}
    assert_maps(text.normalize_for_matching("text"), cases)


def test_csv_field_parsing(assert_maps):
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a"b,"unclosed': ['a"b', "unclosed"],
        ',"",x': [None, None, "x"],
        '"a,b","say \\"hi\\", twice",c': ["a,b", 'say "hi", twice', "c"],
        '"\\""': ['"'],
        '"' + 'x\\"' * 50_000 + '"': ['x"' * 50_000],
    }
    assert_maps(F.transform(text.split_csv_line("text"), text.csv_value), cases)
