"""GPS, position and request message formats, with parsing shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.calendar import from_epoch_millis, from_iso_text
from kerbflow.functions.json_values import (
    PLAIN_INTEGER,
    PLAIN_NUMBER,
    PLAIN_TEXT,
    JsonObject,
    is_blank,
    is_plain,
    extract_flat_json_fields,
)
from kerbflow.operators.frames import with_columns, with_columns_no_pushdown
from kerbflow.sinks.tables import TableLayout
from kerbflow.sources.catalog import load
from kerbflow.sources.files import exists, read_parquet, repartition_small_scan
from kerbflow.workspace import materialize_to_parquet

ENVELOPE_COLUMNS = ("msg_id", "shard", "received_at")

QUARANTINE_LAYOUT = TableLayout(
    "msg_id BIGINT, shard BIGINT, received_at TIMESTAMP, reject_reason STRING, payload STRING"
)

_PAYLOAD = JsonObject(source="payload", parsed="_json")


@dataclass(frozen=True)
class FieldReader:
    """SQL expression builders for reading a typed JSON field.

    ``parsed`` reads the field by key from the parsed JSON. On the fast path, ``from_text``
    converts raw text that matches the ``spelling`` pattern.
    """

    parsed: Callable[[str], str]
    spelling: str
    from_text: Callable[[str], str]


_TEXT = FieldReader(_PAYLOAD.text, PLAIN_TEXT, str)
_NUMBER = FieldReader(_PAYLOAD.number, PLAIN_NUMBER, "double({})".format)
_INTEGER = FieldReader(_PAYLOAD.integer, PLAIN_INTEGER, "bigint({})".format)
_ISO_TIME = FieldReader(_PAYLOAD.iso_time, PLAIN_TEXT, from_iso_text)
_MILLIS_TIME = FieldReader(
    _PAYLOAD.epoch_millis_time,
    PLAIN_INTEGER,
    lambda text: from_epoch_millis(f"bigint({text})"),
)


@dataclass(frozen=True)
class MessageFormat:
    """Rules for parsing a JSON payload into typed columns.

    ``fields`` maps each column to its JSON key aliases and their readers; the first non-null value
    is used. Messages missing a ``required`` column are rejected. The ``time_as_text`` column is
    coalesced as a string, preserved in ``time_text``, and must then parse as a valid timestamp.
    """

    fields: Mapping[str, Mapping[str, FieldReader]]
    required: tuple[str, ...]
    time_as_text: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    def requiring(self, columns: Iterable[str]) -> MessageFormat:
        """Return a copy of this format with ``columns`` as its required columns."""
        required = tuple(columns)
        if unknown_fields := set(required) - set(self.fields):
            raise ValueError(f"no such fields: {', '.join(sorted(unknown_fields))}")
        return replace(self, required=required)

    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse payloads into typed columns and add a ``reject_reason``.

        Parsed columns are null for rejected messages, and ``payload`` is null for accepted ones.
        """
        is_accepted = "reject_reason IS NULL"
        return with_columns(
            self._read(messages),
            payload=f"IF({is_accepted}, NULL, payload)",
            **{name: f"IF({is_accepted}, {name}, NULL)" for name in self.fields},
        )

    def accepted(self, messages: DataFrame) -> DataFrame:
        """Parse the messages and return only the accepted ones."""
        parsed = self._read(messages).filter("reject_reason IS NULL")
        return parsed.drop("reject_reason", "payload")

    def parse_and_quarantine(
        self, messages: DataFrame, quarantine_path: str
    ) -> DataFrame:
        """Parse a stored log once, materialize it to Parquet and return all messages.

        Rejected messages are appended to the quarantine table, skipping IDs that an earlier run
        already wrote.
        """
        spark = messages.sparkSession
        columns = (*ENVELOPE_COLUMNS, "reject_reason", *self.fields)
        parsed = materialize_to_parquet(
            self.parse(messages).select(*columns, "payload"), "parsed-messages"
        )
        new_rejects = get_rejected_messages(parsed)
        if exists(spark, quarantine_path):
            quarantined_ids = read_parquet(spark, quarantine_path, "msg_id BIGINT")
            new_rejects = new_rejects.join(quarantined_ids, "msg_id", "anti")
        new_rejects.write.parquet(quarantine_path, "append")
        return parsed.select(*columns)

    def _read(self, messages: DataFrame) -> DataFrame:
        """Extract and validate fields. Flat objects of plain values bypass the JSON parser."""
        patterns = {
            key: reader.spelling
            for aliases in self.fields.values()
            for key, reader in aliases.items()
        }

        def build_field_expr(key: str, reader: FieldReader) -> str:
            text = f"nullif(_members[{list(patterns).index(key)}], '')"
            return f"IF(_is_plain, {reader.from_text(text)}, {reader.parsed(key)})"

        columns = {}
        for name, aliases in self.fields.items():
            candidates = [
                build_field_expr(key, reader) for key, reader in aliases.items()
            ]
            columns[name] = (
                f"coalesce({', '.join(candidates)}, {self.defaults.get(name, 'NULL')})"
            )
        parsed = repartition_small_scan(messages.drop("msg_key"), "msg_id")
        parsed = with_columns_no_pushdown(
            parsed, _members=extract_flat_json_fields("payload", patterns)
        )
        parsed = with_columns(parsed, _is_plain=is_plain("_members"))
        parsed = with_columns_no_pushdown(
            parsed, _json=f"IF(_is_plain, NULL, {_PAYLOAD.parse(patterns)})"
        )
        parsed = with_columns_no_pushdown(parsed, **columns)
        malformed_reason = f"IF({is_blank('payload')}, 'blank', 'bad_json')"
        when_clauses = [
            f"WHEN NOT (_is_plain OR {_PAYLOAD.is_well_formed()}) THEN {malformed_reason}"
        ]
        when_clauses += (
            f"WHEN {name} IS NULL THEN 'missing_field'" for name in self.required
        )
        parsed = with_columns(
            parsed, reject_reason=f"CASE {' '.join(when_clauses)} END"
        )
        parsed = parsed.drop("_members", "_is_plain", "_json")
        reason = "reject_reason"
        if time_col := self.time_as_text:
            parsed = with_columns_no_pushdown(
                parsed, time_text=time_col, **{time_col: from_iso_text(time_col)}
            )
            is_invalid_time = f"time_text IS NOT NULL AND {time_col} IS NULL"
            reason = f"coalesce(reject_reason, IF({is_invalid_time}, 'bad_time', NULL))"
        return with_columns_no_pushdown(parsed, reject_reason=reason)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages rejected by :meth:`MessageFormat.parse`, with reason and payload."""
    return parsed.filter("reject_reason IS NOT NULL").select(*QUARANTINE_LAYOUT.columns)


# Raw tracker pings.
GPS_FORMAT = MessageFormat(
    fields={
        "taxi_id": {"taxi_id": _TEXT},
        "event_time": {"timestamp": _TEXT},
        "lat": {"lat": _NUMBER},
        "lon": {"lon": _NUMBER},
        "speed": {"speed": _NUMBER},
        "status": {"status": _TEXT},
        "trip_id": {"trip_id": _TEXT},
    },
    required=("taxi_id", "event_time", "lat", "lon", "speed", "status"),
    time_as_text="event_time",
    defaults={"trip_id": "''"},
)

# Positions with a zone ID, from either another fleet or the GPS normaliser.
POSITION_FORMAT = MessageFormat(
    fields={
        "taxi_id": {"taxiId": _TEXT, "taxi_id": _TEXT},
        "zone_id": {
            "zoneId": _INTEGER,
            "zone_id": _INTEGER,
            "arrondissement_id": _INTEGER,
        },
        "event_time": {
            "eventTimeMillis": _MILLIS_TIME,
            "event_time_millis": _MILLIS_TIME,
            "timestamp": _ISO_TIME,
        },
        "lat": {"lat": _NUMBER},
        "lon": {"lon": _NUMBER},
        "speed": {"speedKmh": _NUMBER, "speed_kmh": _NUMBER, "speed": _NUMBER},
        "status": {"status": _TEXT},
    },
    required=("taxi_id", "zone_id", "event_time", "lat", "lon", "speed", "status"),
)

# Ride requests.
REQUEST_FORMAT = MessageFormat(
    fields={
        "trip_id": {"tripId": _TEXT, "trip_id": _TEXT},
        "rider_id": {"riderId": _TEXT, "rider_id": _TEXT},
        "origin_zone": {"originZone": _INTEGER, "origin_zone": _INTEGER},
        "destination_zone": {"destinationZone": _INTEGER, "destination_zone": _INTEGER},
        "requested_at": {"requestedAt": _TEXT, "requested_at": _TEXT},
        "call_type": {"callType": _TEXT, "call_type": _TEXT},
    },
    required=(
        "trip_id",
        "rider_id",
        "origin_zone",
        "destination_zone",
        "requested_at",
        "call_type",
    ),
    time_as_text="requested_at",
)

IS_AVAILABLE = "lower(status) = 'available'"
IS_OFFLINE = "lower(status) = 'offline'"


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted position messages from a data directory."""
    return POSITION_FORMAT.accepted(load(spark, data_dir, "position_messages"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted ride requests from a data directory."""
    return REQUEST_FORMAT.accepted(load(spark, data_dir, "request_messages"))
