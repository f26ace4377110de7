"""Tests for column functions against known examples and Python's arithmetic and regex results."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col

from fleetloom.functions import alerts, devices, lifecycle, patches, text, times, zones
from tests.support.landing import timestamp_at


def apply(spark, column_fn, inputs: list, schema: str = "x string") -> list:
    """Evaluate ``column_fn`` on each input, returning tuples if it produces multiple columns."""
    df = spark.createDataFrame(
        [i if isinstance(i, tuple) else (i,) for i in inputs], schema
    )
    result = column_fn(*map(col, df.columns))
    if isinstance(result, dict):
        return [tuple(row) for row in df.select(*result.values()).collect()]
    return [row[0] for row in df.select(result).collect()]


def assert_rule_outputs(
    spark, column_fn, expected: dict, schema: str = "x string"
) -> None:
    assert (
        dict(zip(expected, apply(spark, column_fn, list(expected), schema))) == expected
    )


def make_random_strings(tokens: list[str]) -> list[str]:
    rng = Random(5)
    return ["".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(4000)]


def extract_regex_group(pattern: str, value: str, group: int = 1) -> str | None:
    match = re.search(pattern, value)
    return match and match[group]


def test_operating_system_examples(spark):
    server = "Microsoft Windows Server 2012 R2 Standard"
    desktop = "Microsoft Windows 10 IoT LTSC"
    assert_rule_outputs(
        spark,
        devices.os_columns,
        {
            f"{server} 6.3.9600": (
                server,
                "6.3.9600",
                "Microsoft",
                "Standard",
                False,
                "2012 R2",
            ),
            f"{desktop} 10.0.19044.1": (
                desktop,
                "10.0.19044",
                "Microsoft",
                "IoT",
                True,
                "10",
            ),
            "Windows 11 Enterprise Pro": (
                None,
                None,
                "Microsoft",
                "Workstation",
                False,
                "11",
            ),
            "macOS 14.2.1": ("macOS", "14.2.1", "MacOS", None, False, "14.2"),
            None: (None, None, "Unknown", None, False, None),
        },
    )


def test_os_parsing_matches_reference_regexes(spark):
    words = ["Windows ", "éclair ", "12345 ", "Server\t"]
    inputs = make_random_strings([*words, "R2", "10", ".0.1", " ", "\n", "a"])
    for value, actual in zip(inputs, apply(spark, devices.os_columns, inputs)):
        release = extract_regex_group(r"^(\w{5,}\s)+([\dA-Z.]{1,4}\s?(R2)?)", value, 2)
        name, build = (
            extract_regex_group(r"(.*)\s(\d+\.\d+\.\d+)", value, group)
            for group in (1, 2)
        )
        assert (actual[0], actual[1], actual[5]) == (
            name,
            build,
            release and release.strip(),
        ), value


def test_patch_title_parsing_matches_reference_regexes(spark):
    inputs = make_random_strings(
        ["Fix", " ", "'", "(", "(KB1)", "(KB23)", "\n", "\r", "é"]
    )
    actual = apply(
        spark, lambda title: patches.extract_patch_fields(title, title), inputs
    )
    expected = [
        (
            extract_regex_group(r"([^'(]+)\s", title),
            extract_regex_group(r".*\((KB\d+)\)", title),
        )
        for title in inputs
    ]
    assert [row[:2] for row in actual] == expected


def test_very_long_strings_are_parsed_without_truncation(spark):
    long_prefix = "Windows " * 50_000
    [versioned, unversioned] = apply(
        spark, devices.os_columns, [long_prefix + "11 1.2.3", long_prefix]
    )
    assert (versioned[1], versioned[5], unversioned[1]) == ("1.2.3", "11", None)
    titles = ["x" * 400_000 + "(KB7) end"]
    [patch_fields] = apply(
        spark, lambda title: patches.extract_patch_fields(title, title), titles
    )
    assert patch_fields[:2] == ("KB7)", "KB7")


def test_result_lines_are_not_trimmed(spark):
    inputs = [
        "Message Text : ",
        "HResult : 0x1F\r\nMessage Text : Done \r\nUpdate Source : Peer_2",
    ]
    actual = apply(
        spark, lambda result: patches.extract_patch_fields(result, result), inputs
    )
    assert [row[2:] for row in actual] == [
        (None, None, ""),
        ("0x1F", "Peer_2", "Done \r"),
    ]


def test_patch_percentage_uses_exact_half_even_rounding(spark):
    pairs = [
        (installed, total - installed)
        for total in (32, 800, 4000)
        for installed in range(total + 1)
    ]
    expected = {(a, b): float(round(Fraction(100 * a, a + b), 2)) for a, b in pairs}
    edge_cases = {
        (0, 0): 0.0,
        (1, -1): 0.0,
        (None, 0): None,
        (2**63 - 1, 2**63 - 1): 50.0,
    }
    assert_rule_outputs(
        spark, devices.patch_percentage, expected | edge_cases, "a long, b long"
    )


def test_install_minutes_rounds_half_away_from_zero(spark):
    minutes_by_millis = {
        3: "0.0001",
        -3: "-0.0001",
        2: "0",
        15: "0.0003",
        100_000: "1.6667",
    }
    expected = {
        (timestamp_at(), timestamp_at(milliseconds=millis)): Decimal(minutes)
        for millis, minutes in minutes_by_millis.items()
    }
    assert_rule_outputs(
        spark,
        patches.install_minutes,
        expected | {(timestamp_at(), None): None},
        "a timestamp, b timestamp",
    )


def test_stale_flag_requires_more_than_thirty_days(spark):
    expected = {
        (timestamp_at(-30), timestamp_at()): 0,
        (timestamp_at(-30, microseconds=-1), timestamp_at()): 1,
        (None, timestamp_at()): 0,
    }
    assert_rule_outputs(spark, devices.stale_flag, expected, "a timestamp, b timestamp")


def test_cloud_prefix_must_end_at_a_word_boundary(spark):
    expected = {
        "EC2AMAZ-1": True,
        "IP-10": True,
        "IP-": False,
        "WSAMZNÉ": False,
        "A-IP-1": False,
    }
    assert_rule_outputs(spark, devices.is_cloud_host, expected)


def test_release_cycle_examples(spark):
    expected = {
        ("23H2", "23H2 AC"): ("23H2", "23H2", None, "Standard", "23H2"),
        ("2008-R2-SP1", "2008 R2"): ("2008", "R2", "SP1", "Standard", "2008 R2"),
        ("10-22h2-e", "10 22H2 (E) (W)"): ("10", None, None, "Enterprise", "10"),
        (None, " IoT"): (None, None, None, "IoT", None),
    }
    assert_rule_outputs(
        spark, lifecycle.release_columns, expected, "cycle string, label string"
    )


def test_context_keys_become_snake_case_columns(spark):
    names = {
        "@class": "class",
        "sensorID": "sensor_id",
        "IPAddress": "ipaddress",
        "a__B": "a_b",
    }
    assert_rule_outputs(
        spark,
        alerts.context_column_name,
        {k: f"alert_context_{v}" for k, v in names.items()},
    )


def test_dates_are_formatted_with_ordinal_suffixes(spark):
    ordinals = {1: "1st", 2: "2nd", 11: "11th", 13: "13th", 23: "23rd", 31: "31st"}
    expected = {
        date(2025, 3, day): f"March {ordinal}, 2025"
        for day, ordinal in ordinals.items()
    }
    assert_rule_outputs(spark, times.spoken_date, expected, "x date")


def test_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025",
        "0000-01-01",
        None,
    ]
    assert_rule_outputs(
        spark,
        times.iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_local_hour_applies_dst_and_is_null_for_unknown_timezones(spark):
    unknown_zones = [
        "america/new_york",
        "UTC",
        "+01:00",
        "Mars/Base",
        "SystemV/EST5",
        "'",
        None,
    ]
    expected = {(timestamp_at(), zone): None for zone in unknown_zones}
    expected |= {
        (timestamp_at(), "America/New_York"): 20,
        (timestamp_at(-120), "America/New_York"): 19,
    }

    def get_local_hour(timestamp, _):
        return zones.local_hour(timestamp, zones.valid_timezone_or_null(spark, "zone"))

    assert_rule_outputs(spark, get_local_hour, expected, "time timestamp, zone string")


def test_passwords_are_masked_even_in_truncated_json(spark):
    # These are dummy passwords.
    expected = {
        '{"password" : "a\\"b", "port": 1}': '{"password" : "*****", "port": 1}',
        '{"password":"","password":"half-a-secr': '{"password":"","password":"*****',
    }
    assert_rule_outputs(spark, text.mask_json_passwords, expected)
