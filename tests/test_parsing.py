"""Test timestamp and number parsing against Python's parsers, using synthetic malformed strings."""

import random
from datetime import datetime

from tests.building import frame, hour
from tests.comparing import assert_same_rows
from tilth.functions.clock import epoch_to_hour
from tilth.operators.readings import parse_staged_rows

TIME_FORMAT = "%Y-%m-%dT%H:%M"
VALID_TIMES = ("1969-12-31T23:00", "1968-02-29T00:30", "1970-04-26T02:00")


def damaged(rng: random.Random) -> str:
    chars = list(rng.choice(VALID_TIMES))
    for _ in range(rng.randint(1, 3)):
        chars[rng.randrange(len(chars))] = rng.choice([*"12359-+:.TtZ \t\n٣", "", "10"])
    return "".join(chars)


def reference_parse_time(text: str) -> tuple:
    try:
        time = datetime.strptime(text, TIME_FORMAT)
    except ValueError:
        return None, None, None
    return (
        (time, time.date(), time.hour)
        if f"{time:{TIME_FORMAT}}" == text
        else (None, None, None)
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    rng = random.Random(0)
    texts = {*VALID_TIMES, *(damaged(rng) for _ in range(20_000))}
    parsed_df = parse_staged_rows(
        frame(spark, "hourly_data", [hour(1, text, time_units=text) for text in texts])
    )
    assert_same_rows(
        parsed_df.select("time_units", "time", "date", epoch_to_hour()),
        [(text, *reference_parse_time(text)) for text in texts],
    )


def test_parses_only_plain_decimal_numbers(spark):
    valid_cases = {" 21.5 ": 21.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, "1.0E-4": 0.0001}
    invalid_cases = dict.fromkeys(
        [None, "", " ", "n/a", "21,5", "2 1", "7d", "1f", "0x1p3", ".", "-", "1e"]
    )
    rows = [
        hour(1, None, time_units=text, soil_temperature_6cm=text)
        for text in {**valid_cases, **invalid_cases}
    ]
    parsed_df = parse_staged_rows(frame(spark, "hourly_data", rows))
    assert_same_rows(
        parsed_df.select("time_units", "soil_temperature_6cm"),
        {**valid_cases, **invalid_cases}.items(),
    )
