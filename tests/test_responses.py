"""Test validation and parsing of archive API responses, using synthetic malformed bodies."""

import json
import os

from tests.building import document, frame, make_response
from tests.comparing import assert_same_rows
from tilth.quality.fetches import triage_responses
from tilth.sources.warehouse import Warehouse

VALID_BODY = document(["1970-07-01T00:00", "1970-07-01T01:00"], temperature_2m=[1.5, 2])
VALID_JSON = json.dumps(VALID_BODY)
BODIES = {
    "empty": [None, "", " \t\r\n", "null", " null ", "{}", "{\n}"],
    "malformed": [
        "<html></html>",
        "3",
        '"text"',
        "[]",
        f"[{VALID_JSON}]",
        VALID_JSON[:-1],
        VALID_JSON[: len(VALID_JSON) // 2],
        VALID_JSON + "}",
        VALID_JSON + "]",
        VALID_JSON + "]}",
        VALID_JSON + " x",
        VALID_JSON + ',{"end_of_body":true}]} <html>',
        VALID_JSON + VALID_JSON,
        f"{VALID_JSON},{VALID_JSON}",
        VALID_JSON + ',"more":1',
        VALID_JSON + '],"more":[1',
        VALID_JSON.replace('"', "'"),
        VALID_JSON.replace("[1.5, 2]", "[NaN, 2]"),
        VALID_JSON.replace("[1.5, 2]", "[1.5,, 2]"),
        VALID_JSON.replace("[1.5, 2]", "[1.5, 02]"),
        VALID_JSON.replace("[1.5, 2]", "[1.5, 2,]"),
    ],
    "missing_section": [
        {"error": True, "reason": 'no "hourly" here'},
        {**VALID_BODY, "daily": None},
        {**VALID_BODY, "daily": [VALID_BODY["daily"]]},
        {**VALID_BODY, "hourly": json.dumps(VALID_BODY["hourly"])},
        VALID_JSON.replace('"hourly"', '"Hourly"'),
    ],
    "missing_units": [
        {**VALID_BODY, "daily_units": 7},
        {**VALID_BODY, "hourly_units": ""},
    ],
    "no_hours": [
        document([]),
        {**VALID_BODY, "hourly": {}},
        VALID_JSON.replace('"time"', '"Time"'),
    ],
    "unequal_lengths": [
        document(["a"], rain=[]),
        {**VALID_BODY, "daily": {"time": [], "sunset": [None]}},
    ],
    "usable": [
        VALID_BODY,
        f"\n {json.dumps(VALID_BODY, indent=2, sort_keys=True)}\n",
        VALID_JSON.replace('"hourly"', '"\\u0068ourly"'),
        {**VALID_BODY, "daily": {}, "daily_units": {}, "hourly_units": {}},
        {**VALID_BODY, "end_of_body": "x", "values": 1, "misfit": "x"},
        document([None], gusts=[1, 2, 3]),
        '{"note": 1, "note": 2, ' + json.dumps(document(["a"], cloud_cover=[80.0]))[1:],
        '{"note": ' + "[" * 50_000 + "]" * 50_000 + ", " + VALID_JSON[1:],
    ],
}


def test_quarantines_invalid_responses_with_body_unchanged(spark, tmp_path):
    responses = [
        make_response(1, VALID_JSON),
        make_response(2, VALID_JSON, http_status=None),
        make_response(3, " <html> "),
        make_response(4, None),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    triage_responses(frame(spark, "archive_responses", responses), warehouse)
    assert_same_rows(
        warehouse.read("quarantine").select("response_id", "outcome", "body"),
        [
            (2, "http_error", VALID_JSON),
            (3, "malformed", " <html> "),
            (4, "empty", None),
        ],
    )
