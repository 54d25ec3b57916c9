"""Tests for message parsing. All payloads, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from kerbflow.functions.json_values import JsonObject
from kerbflow.operators.frames import local_table
from kerbflow.plans.messages import parsing
from kerbflow.plans.messages.parsing import GPS_FORMAT, POSITION_FORMAT, REQUEST_FORMAT
from kerbflow.sources.catalog import MESSAGE_SCHEMA
from tests.comparing import collect_dicts, collect_tuples

NOON = datetime(2026, 4, 20, 12)
DEFAULT_PING_FIELDS = {
    "taxi_id": '"528"',
    "timestamp": '"2026-04-20T12:00:00Z"',
    "lat": "33.5",
    "lon": "-7.6",
    "speed": "42.5",
    "status": '"available"',
}
REQUEST = {
    "trip_id": "t",
    "rider_id": "r",
    "origin_zone": 1,
    "destination_zone": 2,
    "requested_at": "2026-04-20T12:00:00Z",
}


def make_ping_payload(**raw_values: str) -> str:
    return (
        "{"
        + ", ".join(
            f'"{key}": {raw}' for key, raw in (DEFAULT_PING_FIELDS | raw_values).items()
        )
        + "}"
    )


def create_messages_df(spark, payloads):
    rows = [(msg_id, 0, NOON, None, payload) for msg_id, payload in enumerate(payloads)]
    return local_table(spark, rows, MESSAGE_SCHEMA)


def collect_parse_results(spark, message_format, payloads, column):
    """Return the parsed column value for each payload, or its reject reason if it was rejected."""
    parsed_rows = collect_dicts(
        message_format.parse(create_messages_df(spark, payloads)).orderBy("msg_id")
    )
    return [row["reject_reason"] or row[column] for row in parsed_rows]


def assert_field_parsing(spark, key, column, cases):
    actual = collect_parse_results(
        spark, GPS_FORMAT, [make_ping_payload(**{key: raw}) for raw in cases], column
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_payload_must_be_single_well_formed_json_object(spark):
    valid = make_ping_payload()
    malformed = [
        "not-json",
        "7",
        "null",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        valid + "]}",
        valid[:-1] + ",}",
        valid.replace('"', "'"),
        valid + "// note",
        make_ping_payload(extra="NaN"),
        make_ping_payload(extra="007"),
        make_ping_payload(extra='"\\x"'),
        make_ping_payload(extra='"a\nb"'),
        make_ping_payload(extra="[1,]"),
        make_ping_payload(lat="1."),
        make_ping_payload(status='{"a":}'),
    ]
    assert set(collect_parse_results(spark, GPS_FORMAT, malformed, "taxi_id")) == {
        "bad_json"
    }
    assert set(
        collect_parse_results(spark, GPS_FORMAT, [None, "", " \n\t"], "taxi_id")
    ) == {"blank"}
    padded = [
        f" \n{valid}\r\n",
        make_ping_payload(extra='{"taxi_id": "inner"}'),
        make_ping_payload(extra=f'"{"x" * 50_000}"'),
    ]
    assert set(collect_parse_results(spark, GPS_FORMAT, padded, "taxi_id")) == {"528"}


def test_text_fields_accept_strings_and_integers(spark):
    valid = {'" a b "': "a b", "12": "12", "-3": "-3", '"true"': "true", '"1.5"': "1.5"}
    valid |= {'"{x}"': "{x}", '"\\u00e9"': "é", "9" * 30: "9" * 30}
    invalid = ['""', '" "', "null", "true", "12.0", "1e3", "1e999", "[1]", '{"a": 1}']
    assert_field_parsing(
        spark, "taxi_id", "taxi_id", valid | dict.fromkeys(invalid, "missing_field")
    )


def test_extra_fields_do_not_affect_parsing(spark):
    extras = [
        '"_seal": "abc"',
        '"_seal": {}',
        '"corrupt": 1',
        '"items": 2',
        '"x": 1, "x": 2',
    ]
    ids = {'"12e4abc"': "12e4abc", '"3e1f0c52-aaaa"': "3e1f0c52-aaaa", '"12e4"': "12e4"}
    ids |= {
        '"true"': "true",
        '"[1]"': "[1]",
        "12e4": "missing_field",
        "true": "missing_field",
    }
    payloads = [
        f"{make_ping_payload(taxi_id=raw)[:-1]}, {extra}}}"
        for extra in extras
        for raw in ids
    ]
    assert collect_parse_results(spark, GPS_FORMAT, payloads, "taxi_id") == [
        *ids.values()
    ] * len(extras)


def test_id_with_numeric_prefix_is_parsed_once(spark):
    """The payload is blanked after the first parse, so a value that needs a second parse becomes null."""
    json_object = JsonObject(source="payload", parsed="parsed")
    messages_df = create_messages_df(
        spark,
        [
            make_ping_payload(taxi_id=raw)
            for raw in ('"3e1f0c52-aaaa"', '"truest"', '"3e1"')
        ],
    )
    parsed_df = messages_df.selectExpr(
        f"{json_object.parse(['taxi_id'])} AS parsed", "'' AS payload"
    )
    actual = parsed_df.selectExpr(json_object.text("taxi_id")).collect()
    assert actual == [("3e1f0c52-aaaa",), ("truest",), (None,)]


def test_numbers_must_be_finite_and_may_be_quoted(spark):
    valid = {"3": 3.0, "-1.5e1": -15.0, '"2.5"': 2.5, '" 7 "': 7.0}
    invalid = [
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1d"',
        '"0x1p3"',
        '"1,5"',
        "true",
        "[1]",
        '""',
    ]
    assert_field_parsing(
        spark, "speed", "speed", valid | dict.fromkeys(invalid, "missing_field")
    )


def test_timestamps_require_timezone_and_truncate_to_milliseconds(spark):
    valid = {
        '"2026-04-20T13:30:00+01:30"': NOON,
        '" 2026-04-20T12:00:00.1239999999Z "': NOON.replace(microsecond=123_000),
        '"1969-12-31T23:59:59.9999Z"': datetime(1969, 12, 31, 23, 59, 59, 999_000),
    }
    invalid = [
        '"2026-04-20T12:00:00"',
        '"2026-04-20 12:00:00Z"',
        '"2026-02-29T12:00:00Z"',
        "1776686400",
        '"2026-04-20T24:00:00Z"',
        '"2026-04-20T12:00:60Z"',
        '"2026-04-20T12:00Z"',
    ]
    assert_field_parsing(
        spark, "timestamp", "event_time", valid | dict.fromkeys(invalid, "bad_time")
    )


def test_field_names_are_case_sensitive(spark):
    uppercase_payload = make_ping_payload().replace("taxi_id", "TAXI_ID")
    assert collect_parse_results(spark, GPS_FORMAT, [uppercase_payload], "taxi_id") == [
        "missing_field"
    ]


def test_invalid_field_falls_back_to_next_alias(spark):
    payloads = [
        make_ping_payload(zoneId="1", zone_id="2", arrondissement_id="3"),
        make_ping_payload(zoneId='"north"', zone_id='"2"', arrondissement_id="3"),
        make_ping_payload(zoneId="1.0", zone_id=str(2**63), arrondissement_id="3"),
        make_ping_payload(zoneId="null"),
        make_ping_payload(zoneId="1", timestamp='"soon"', eventTimeMillis=str(10**15)),
        make_ping_payload(zoneId="1", timestamp='"soon"', event_time_millis='"0"'),
    ]
    actual = collect_parse_results(spark, POSITION_FORMAT, payloads, "zone_id")
    assert actual == [1, 2, 3, "missing_field", "missing_field", 1]


def test_required_fields_are_configurable(spark):
    app_payloads = [json.dumps(REQUEST)]
    assert collect_parse_results(spark, REQUEST_FORMAT, app_payloads, "trip_id") == [
        "missing_field"
    ]
    assert collect_parse_results(
        spark, REQUEST_FORMAT.requiring(REQUEST), app_payloads, "trip_id"
    ) == ["t"]
    with pytest.raises(ValueError, match="colour"):
        REQUEST_FORMAT.requiring(["colour"])


def test_rejects_are_quarantined_once_with_their_payload(spark, tmp_path):
    GPS_FORMAT.parse_and_quarantine(
        create_messages_df(spark, [make_ping_payload(), "oops"]), str(tmp_path)
    )
    parsed_df = GPS_FORMAT.parse_and_quarantine(
        create_messages_df(spark, [make_ping_payload(), "oops", "{}"]), str(tmp_path)
    )
    assert collect_tuples(parsed_df, "msg_id", "trip_id") == [
        (0, ""),
        (1, None),
        (2, None),
    ]
    quarantined = collect_tuples(
        spark.read.parquet(str(tmp_path)), "reject_reason", "payload"
    )
    assert quarantined == [("bad_json", "oops"), ("missing_field", "{}")]


def test_plain_pings_bypass_json_parser(spark, monkeypatch):
    original_parse = JsonObject.parse
    monkeypatch.setattr(
        JsonObject, "parse", lambda *args: f"IF(false, {original_parse(*args)}, NULL)"
    )
    payloads = [
        make_ping_payload(),
        make_ping_payload(speed='"7"', extra="1").replace(" ", ""),
        make_ping_payload(extra="[]"),
    ]
    assert collect_parse_results(spark, GPS_FORMAT, payloads, "speed") == [
        42.5,
        7,
        "bad_json",
    ]


@pytest.mark.parametrize(
    "message_format", [GPS_FORMAT, POSITION_FORMAT, REQUEST_FORMAT]
)
def test_plain_payload_fast_path_matches_json_parser(
    spark, monkeypatch, message_format
):
    values = [
        "0",
        "-0",
        '"-0"',
        "-0.0",
        "1.50",
        '"1.50"',
        "007",
        '"007"',
        "1.",
        '"1',
        '1"',
        "1e3",
        "-",
        "9" * 18,
        "9" * 19,
        "0.1234567890123456789",
        "1776686400000",
        "null",
        "true",
        '"true"',
        '""',
        '" "',
        '" a"',
        '"a,b:}"',
        '"$1"',
        '"lat"',
        '"é"',
        r'"a\"b"',
        '"["',
        '"}"',
        '"2026-02-30T12:00:00Z"',
        '"2026-04-20T12:00:00.1239+01:00"',
    ]
    base_payload = make_ping_payload(
        zone_id="3", call_type='"A"', **{k: json.dumps(v) for k, v in REQUEST.items()}
    )
    payloads = [
        None,
        "",
        "}",
        "{}",
        base_payload,
        f"{base_payload}\n",
        base_payload + "}",
        base_payload[:-1] + ",}",
    ]
    for key in [
        "extra",
        "LAT",
        *(key for aliases in message_format.fields.values() for key in aliases),
    ]:
        for value in values:
            payloads += [
                f'{base_payload[:-1]},"{key}":{value}}}',
                f'{{"{key}": {value}, {base_payload[1:]}',
            ]
    messages_df = create_messages_df(spark, payloads)
    actual = sorted(map(repr, message_format.parse(messages_df).collect()))
    monkeypatch.setattr(parsing, "is_plain", lambda _: "false")
    assert actual == sorted(map(repr, message_format.parse(messages_df).collect()))
