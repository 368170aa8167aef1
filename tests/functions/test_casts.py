from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from millrace.functions import casts
from millrace.functions.campaign import utm_tag
from millrace.sources.tables import create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert a column function's output for each input string, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected):
        df = create_local_dataframe(
            spark, [(text,) for text in expected], "text string"
        )
        assert dict(df.select("text", column_fn(col("text"))).collect()) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_outputs
    spark.conf.unset("spark.sql.ansi.enabled")


def test_whole_number(check):
    valid = {"0170698": 170698, " +5 ": 5, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "5.0", "1e3", "sandbox", "5L", "٣", "", None]
    check(casts.whole_number, valid | dict.fromkeys(invalid))


def test_number(check):
    valid = {"2.5": 2.5, " -1e3 ": -1000.0, ".5": 0.5, "7": 7.0}
    check(
        casts.number,
        valid | dict.fromkeys(["NaN", "Infinity", "1d", "0x1p3", "true", ""]),
    )


def test_flag(check):
    check(
        casts.flag,
        dict.fromkeys(["t", "TRUE", " y ", "Yes", "1"], True)
        | dict.fromkeys(["F", " false ", "n", "no", "0"], False)
        | dict.fromkeys(["maybe", "2", "", None]),
    )


def test_utc_time(check):
    valid = {
        "2024-01-10": datetime(2024, 1, 10),
        " 2024-01-10 12:30:05.000001 ": datetime(2024, 1, 10, 12, 30, 5, 1),
        "2024-01-10T12:30": datetime(2024, 1, 10, 12, 30),
        "2024-01-10T12:30Z": datetime(2024, 1, 10, 12, 30),
        "2024-01-10T23:30:00.5-03:00": datetime(2024, 1, 11, 2, 30, 0, 500000),
        "2024-01-10T12:30:00+0530": datetime(2024, 1, 10, 7),
        "2024-01-10T12:30:00+01": datetime(2024, 1, 10, 11, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-11-05T06:30:00Z": datetime(2023, 11, 5, 6, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-01-10 25:00:00",
        "2024-1-5",
        "2024",
        "12:30",
        "now",
        "",
        None,
    ]
    check(casts.utc_time, valid | dict.fromkeys(invalid))


def test_time_arithmetic_ignores_session_time_zone(check):
    midnight = casts.utc_time(lit("2024-03-10"))
    time_in_dst_gap = "2024-03-10 02:30:00.25"
    check(
        lambda text: casts.seconds_between(midnight, casts.utc_time(text)),
        {time_in_dst_gap: Decimal("9000.25"), "2024-03-09 23:59:59.5": Decimal("-0.5")},
    )
    check(
        lambda text: casts.truncate_to_hour(casts.utc_time(text)),
        {time_in_dst_gap: datetime(2024, 3, 10, 2)},
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                "30.0": 30,
                "3e1": 30,
                str(2**63 - 1): 2**63 - 1,
                "30.5": None,
                "true": None,
            },
        ),
        ("double", {"30": 30.0, "0.5": 0.5, str(2**53 + 1): None, "NaN": None}),
        ("boolean", {"true": True, "False": False, "1": None, "often": None}),
        ("string", {"0012": "0012", None: None}),
    ],
)
def test_cast_lossless(check, data_type, expected):
    check(lambda text: casts.cast_lossless(text, data_type), expected)


def test_utm_tag(check):
    check(
        lambda uri: utm_tag(uri, "source"),
        {
            "/?utm_source=goo%20gle&utm_medium=cpc": "goo%20gle",
            "/?utm_source=a#top": "a#top",
            "/?utm_source=a|b": "a",
            "/?utm_source=a$b": "a",
            "/?xutm_source=z": "z",
            "/?utm_source=&utm_source=A&utm_source=B": "A",
            "/?utm_source=&utm_medium=b": "direct",
            "/?UTM_SOURCE=a": "direct",
            None: "direct",
        },
    )
