"""Synthetic input tables for the tests, including deliberately corrupted rows.

The dataset is small but dense in edge cases: ties, skew, duplicates, late messages and shared ids.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

# The logs start shortly before midnight, so that they span two days.
LOG_START = datetime(2026, 3, 5, 23, 54)
LOG_SECONDS = 720
_SECOND = timedelta(seconds=1)

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_COORDINATE_COLUMNS = {"lon": _DOUBLE, "lat": _DOUBLE}
_MESSAGE_COLUMNS = {
    "msg_id": _LONG,
    "shard": _LONG,
    "received_at": _TIME,
    "msg_key": _TEXT,
    "payload": _TEXT,
}
TABLE_SCHEMAS = {
    "city_zones": {
        "zone_id": _LONG,
        "zone_name": _TEXT,
        **dict.fromkeys(["lon_min", "lon_max", "lat_min", "lat_max"], _DOUBLE),
    },
    "zone_residents": {"zone_name": _TEXT, "population": _LONG},
    "weather_hours": {
        "observed_at": _TIME,
        "temperature_2m": _DOUBLE,
        "precipitation": _DOUBLE,
    },
    "road_nodes": {"node_id": _LONG, **_COORDINATE_COLUMNS},
    "road_edges": {
        **dict.fromkeys(["edge_id", "from_node", "to_node"], _LONG),
        "length_m": _DOUBLE,
        "road_class": _TEXT,
        "shape": pa.list_(pa.struct(_COORDINATE_COLUMNS)),
    },
    "points_of_interest": {
        "poi_id": _LONG,
        **dict.fromkeys(["poi_name", "category", "geometry_type"], _TEXT),
        **_COORDINATE_COLUMNS,
    },
    "taxi_trips": {
        **dict.fromkeys(
            ["trip_id", "call_type", "origin_call", "origin_stand", "taxi_id"], _TEXT
        ),
        "start_epoch": _LONG,
        "day_type": _TEXT,
        "missing_data": pa.bool_(),
        "polyline": _TEXT,
    },
    "trip_estimates": {
        **dict.fromkeys(["trip_id", "submission"], _TEXT),
        **dict.fromkeys(["travel_sec", "dest_lat", "dest_lon"], _DOUBLE),
    },
    "meter_trips": {
        **dict.fromkeys(["pickup_at", "dropoff_at"], _TIME),
        "passenger_count": _INT,
        "trip_distance": _DOUBLE,
        **dict.fromkeys(["pu_location_id", "do_location_id"], _LONG),
        "payment_type": _INT,
        **dict.fromkeys(["fare_amount", "tip_amount"], _DOUBLE),
    },
    "gps_messages": _MESSAGE_COLUMNS,
    "position_messages": _MESSAGE_COLUMNS,
    "request_messages": _MESSAGE_COLUMNS,
}

ZONES = [
    (1, "Old Town", -7.6603, -7.5801, 33.5602, 33.6204),
    (2, "  Port d'Azur ", -7.5801, -7.4700, 33.5602, 33.6500),
    (4, "Keep", -7.6402, -7.6203, 33.5704, 33.5903),
    (7, " ", -7.6401, -7.7400, 33.6500, 33.5403),
    (9, None, -7.7400, -7.6003, 33.5000, 33.5504),
    (12, "Süd Feld", -7.5902, -7.4700, 33.5000, 33.5706),
    (0, "No Id", -7.8, -7.4, 33.4, 33.7),
    (13, "No Bound", -7.8, None, 33.4, 33.7),
    (14, "Endless", -INF, -7.4, NAN, 33.7),
]
_KNOWN_ZONES = ZONES[:6]
_UNKNOWN_ZONE = (99, None, -7.5, -7.5, 33.5, 33.5)

# Synthetic malformed input strings.
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t",
    "keepalive",
    "42",
    "null",
    "[{}]",
    "{}",
    '{"a": 1} {"a": 2}',
    '{"a": 1,}',
    "{'taxi_id': 'x'}",
    '{"speed": NaN}',
    '{"taxi_id": "cut',
]
MALFORMED_POLYLINES = [
    None,
    "",
    "[]",
    "[ ]",
    "n/a",
    "[[]]",
    "[[-8.6]]",
    "[[-8.6,41.15,3]]",
    '[["-8.6","41.15"]]',
    "[[-8.6,null]]",
    "[[-8.6,41.15],",
    "[[-8.6,41.15]] x",
    "[[-8.6,41.15],]",
    "[[NaN,41.15]]",
]


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the given input table's schema."""
    columns = TABLE_SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)
    return str(path)


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_trip(trip_id: str, points: list | str | None, **overrides: object) -> tuple:
    """Build a raw trip row, using valid defaults for columns that are not overridden."""
    polyline = json.dumps(points) if isinstance(points, list) else points
    defaults = (trip_id, "A", None, None, "taxi", 1_380_000_000, "A", False, polyline)
    return tuple(
        (
            dict(zip(TABLE_SCHEMAS["taxi_trips"], defaults, strict=True)) | overrides
        ).values()
    )


def town(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables for the synthetic town dataset."""
    rng = Random(seed)
    trips = _generate_trips(rng)
    nodes, edges = _generate_road_network(rng)
    hours = (datetime(2013, 7, 1) + timedelta(hours=hour) for hour in range(0, 8760, 7))
    return {
        "city_zones": ZONES,
        "zone_residents": [
            ("Old Town", 9000),
            ("keep", 40),
            ("Port d'Azur", 701),
            ("Gone", 100),
        ],
        "weather_hours": [
            (
                hour,
                rng.choice([3, 15, 28, 31, NAN, None]),
                rng.choice([0, 0.2, NAN, None]),
            )
            for hour in (*hours, datetime(2013, 7, 1, 1, 30))
        ],
        "road_nodes": nodes,
        "road_edges": edges,
        "points_of_interest": [
            (
                poi_id,
                None,
                None,
                rng.choice(["Point", "MultiPoint", "point", "Polygon"]),
                *coords,
            )
            for poi_id, coords in enumerate(_spot(rng) for _ in range(200))
        ],
        "taxi_trips": trips,
        "trip_estimates": [
            (
                rng.choice([None, "unknown", *(row[0] for row in trips[:30])]),
                rng.choice(["team", "Team", "team "]),
                rng.choice([300.0, -5.0, 42.5, NAN, INF, None]),
                rng.choice([41.15, 41.12, 41.19, NAN, None]),
                rng.choice([-8.6, -8.55, -INF]),
            )
            for _ in range(120)
        ]
        + [(None, "blind", 1.0, 1.0, 1.0)],
        "meter_trips": [_generate_ride(rng) for _ in range(1500)] + [(None,) * 9] * 2,
        "gps_messages": _generate_message_log(
            rng, _generate_fleet_reports(rng, _generate_ping)
        ),
        "position_messages": _generate_message_log(
            rng, _generate_fleet_reports(rng, _generate_position)
        ),
        "request_messages": _generate_message_log(rng, _generate_requests(rng)),
    }


def _maybe_inject_anomaly(
    chance: Random, normal_value: object, *anomalies: object
) -> object:
    return chance.choice(anomalies) if chance.random() < 0.04 else normal_value


def _spot(chance: Random) -> tuple:
    coords = (
        round(chance.uniform(-7.75, -7.46), 6),
        round(chance.uniform(33.49, 33.66), 6),
    )
    return _maybe_inject_anomaly(
        chance, coords, (-7.5801, 33.6), (-7.8, 33.7), (0.0, 0.0), (None, 33.6)
    )


def _path(chance: Random) -> list[list[float]]:
    lon = chance.uniform(-8.71, -8.49)
    lat = chance.uniform(41.095, 41.205)
    max_step = chance.choice([0, 0.0002, 0.004, 0.01, 0.02, 0.03])
    points = []
    for _ in range(chance.choice([1, 2, 3, 5, 9, 14])):
        points += [[round(lon, 6), round(lat, 6)]] * chance.choice([1, 1, 1, 2])
        lon = lon + chance.uniform(-max_step, max_step)
        lat = lat + chance.uniform(-max_step, max_step) / 2
    return points


def _generate_trips(chance: Random) -> list[tuple]:
    rows = [
        make_trip(
            f"T{index}",
            _path(chance),
            call_type=chance.choice(["A", "B", "C", "C", "a", "C ", "", None]),
            origin_call=chance.choice([None, "17"]),
            taxi_id=chance.choice(["shared", "shared", None, f"taxi-{index % 40}"]),
            start_epoch=_maybe_inject_anomaly(
                chance,
                chance.randrange(1_372_600_000, 1_404_200_000),
                None,
                0,
                -1,
                2**62,
            ),
            day_type=chance.choice(["A", "A", "B", "", None]),
            missing_data=_maybe_inject_anomaly(chance, False, True, None),
        )
        for index in range(400)
    ]
    # A demand spike in an outer zone, from Sunday 29 December through the week that spans New Year.
    outer_path = [[-8.52, 41.11], [-8.56, 41.16]]
    rows += [
        make_trip(f"C{n}", outer_path, start_epoch=1_388_300_000 + n * 7000)
        for n in range(90)
    ]
    rows += [
        make_trip(f"T{n}", polyline) for n, polyline in enumerate(MALFORMED_POLYLINES)
    ]
    rows += [make_trip("spaced", " [ [-8.61 , 41.15] ,\n[-8.6e0,4.114E1],[-8,41] ] ")]
    rows += [make_trip("long", [[-8.69, 41.11], [-8.51, 41.19]] * 3)]
    rows += [make_trip("é", _path(chance)) for _ in range(4)]
    rows += [make_trip("é", [[-8, 41]], missing_data=None)]
    rows += rows[:20] + [rows[20]] * 150
    chance.shuffle(rows)
    return rows


def _generate_road_network(
    chance: Random, grid_size: int = 9
) -> tuple[list[tuple], list[tuple]]:
    node_coords = {
        100
        + x * grid_size
        + y: (
            round(-7.72 + 0.029 * x + chance.uniform(-0.008, 0.008), 6),
            round(33.515 + 0.016 * y + chance.uniform(-0.004, 0.004), 6),
        )
        for x in range(grid_size)
        for y in range(grid_size)
    }
    # The two westernmost node columns are disconnected from the rest; the last node is isolated.
    links = [(a, a + 1) for a in node_coords if (a - 100) % grid_size < grid_size - 1]
    links += [
        (a, a + grid_size)
        for a in node_coords
        if a + grid_size in node_coords and (a - 100) // grid_size != 1
    ]
    edges = []
    for a, b in (link for link in links if max(node_coords) not in link):
        for from_node, to_node in chance.choice(
            [[(a, b)], [(b, a)], [(a, b), (b, a)], [(a, b)] * 2]
        ):
            endpoints = [node_coords[from_node], node_coords[to_node]]
            curve = [
                endpoints[0],
                (endpoints[0][0] + 0.0011234567, endpoints[1][1]),
                endpoints[1],
            ]
            shape = chance.choice([None, curve, curve[::-1], curve[:1], [*curve, None]])
            length = _maybe_inject_anomaly(
                chance, chance.uniform(1500, 3500), 0.0, -1.0, NAN, INF
            )
            edges.append((from_node, to_node, length, None, shape))
    edges += [
        (130, 130, 5.0, None, None),
        (100, 7, 1.0, None, None),
        (7, 170, 1.0, None, None),
    ]
    nodes = [(node_id, *coords) for node_id, coords in node_coords.items()]
    nodes += [(999, *node_coords[140]), (998, NAN, 33.6)]
    return nodes, [(edge_id, *edge) for edge_id, edge in enumerate(edges)]


def _generate_ride(chance: Random) -> tuple:
    pickup = datetime(2018, 12, 31) + timedelta(seconds=chance.uniform(0, 400_000))
    duration_sec = _maybe_inject_anomaly(
        chance, chance.uniform(100, 2500), -30, 0, 59.5, 60, 10_800, 10_801
    )
    return (
        _maybe_inject_anomaly(chance, pickup, None),
        pickup + timedelta(seconds=duration_sec),
        _maybe_inject_anomaly(chance, 1, 6, None),
        _maybe_inject_anomaly(
            chance, round(chance.uniform(0, 14), 1), 0.1, 900.0, NAN, INF, None
        ),
        _maybe_inject_anomaly(
            chance, chance.choice([1, 1, 19, 20, 130, 265, 401]), None
        ),
        _maybe_inject_anomaly(chance, chance.choice([1, 21, 140, 265]), None),
        1,
        _maybe_inject_anomaly(
            chance, round(chance.uniform(3, 60), 1), 2.5, -4.0, NAN, None
        ),
        None,
    )


def _generate_timestamp_string(chance: Random, second: float) -> str | None:
    event_time = LOG_START + timedelta(seconds=second)
    return _maybe_inject_anomaly(
        chance,
        f"{event_time.isoformat()}Z",
        f"{(event_time + timedelta(hours=1)).isoformat(timespec='seconds')}.123999+01:00",
        f" {event_time.isoformat()}Z ",
        event_time.isoformat(),
        "2026-02-30T00:00:00Z",
        None,
    )


def _generate_ping(chance: Random, taxi: str, second: int) -> dict:
    lon, lat = _spot(chance)
    return {
        "taxi_id": _maybe_inject_anomaly(chance, taxi, f" {taxi}", 77, 7.5, ""),
        "timestamp": _generate_timestamp_string(chance, second),
        "lat": _maybe_inject_anomaly(chance, lat, str(lat)),
        "lon": lon,
        "speed": _maybe_inject_anomaly(
            chance, round(chance.uniform(0, 60), 2), 150, 150.01, -3, "NaN", True
        ),
        "status": chance.choice(
            ["available"] * 4 + ["AVAILABLE", "occupied", "Offline"]
        ),
        "trip_id": chance.choice([None, "", 'R"1']),
    }


def _generate_position(chance: Random, taxi: str, second: int) -> dict:
    zone_id, _, west, east, south, north = chance.choice([*_KNOWN_ZONES, _UNKNOWN_ZONE])
    fields = _generate_ping(chance, taxi, second) | {"arrondissement_id": zone_id}
    fields |= _maybe_inject_anomaly(
        chance, {"lon": (west + east) / 2, "lat": (south + north) / 2}, {}
    )
    millis = int((LOG_START - datetime(1970, 1, 1)).total_seconds() + second) * 1000
    alias_variants = (
        {"taxiId": "T1", "zoneId": "2", "eventTimeMillis": millis, "speedKmh": 1},
        {
            "taxiId": " ",
            "zoneId": "north",
            "zone_id": 1,
            "event_time_millis": str(millis),
        },
        {"zoneId": 2.0, "eventTimeMillis": 10**18, "speed_kmh": "12.5"},
    )
    return fields | _maybe_inject_anomaly(chance, {}, *alias_variants)


def _generate_fleet_reports(chance: Random, make_report) -> list[tuple[int, dict]]:
    """Generate a report every 15 seconds of each shift, with gaps. Several trackers share an id."""
    reports = []
    for taxi in ["shared"] * 8 + ["t1", *(f"T{index}" for index in range(30))]:
        start, end = sorted(chance.sample(range(0, LOG_SECONDS + 200, 5), 2))
        gap_start = chance.randrange(LOG_SECONDS)
        seconds = range(start, min(end, LOG_SECONDS), 15)
        reports += [
            (s, make_report(chance, taxi, s))
            for s in seconds
            if not 0 < s - gap_start < 95
        ]
    return reports


def _generate_requests(chance: Random) -> list[tuple[int, dict]]:
    zone_ids = [zone[0] for zone in (*_KNOWN_ZONES, _UNKNOWN_ZONE)]
    events = [
        (chance.randrange(LOG_SECONDS), chance.choice(zone_ids)) for _ in range(450)
    ]
    events += [(chance.randrange(300, 330), chance.choice([1, 4])) for _ in range(90)]
    requests = []
    for index, (second, origin) in enumerate(events):
        fields = {
            "trip_id": f"trip-{_maybe_inject_anomaly(chance, index, 0, index - 1)}",
            "rider_id": chance.choice(["desk", "invité", 12]),
            "origin_zone": _maybe_inject_anomaly(chance, origin, str(origin), "x"),
            "destination_zone": chance.choice(zone_ids),
            "requested_at": _generate_timestamp_string(chance, second),
            "call_type": _maybe_inject_anomaly(chance, "A", None),
        }
        alias_variants = (
            {"originZone": 2, "riderId": "r"},
            {"requestedAt": "soon"},
            {"tripId": ""},
        )
        requests.append(
            (second, fields | _maybe_inject_anomaly(chance, {}, *alias_variants))
        )
    return requests


def _generate_message_log(
    chance: Random, events: list[tuple[int, dict]]
) -> list[tuple]:
    """Build a log with whole-second arrivals, including late, duplicate and malformed messages."""
    arrivals = [
        (chance.randrange(LOG_SECONDS), payload) for payload in MALFORMED_PAYLOADS
    ]
    for second, fields in events:
        for _ in range(_maybe_inject_anomaly(chance, 1, 2)):
            delay = _maybe_inject_anomaly(
                chance, chance.randrange(-1, 4), 100, 181, 215, 400
            )
            payload = json.dumps(fields, ensure_ascii=False)
            arrivals.append((min(second + delay, LOG_SECONDS), payload))
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        (
            index * 1000,
            chance.choice([0, 0, 1, 5]),
            LOG_START + offset_sec * _SECOND,
            None,
            payload,
        )
        for index, (offset_sec, payload) in enumerate(arrivals)
    ]
