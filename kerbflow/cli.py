"""Command-line interface. Each job is a function whose keyword parameters become CLI options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbflow.errors import DataQualityError
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import union_by_name
from kerbflow.plans.chain import run_batch_chain
from kerbflow.plans.demand.history import compute_daily_rates
from kerbflow.plans.forecast.features import HISTORY_PERIOD, Period, build_features
from kerbflow.plans.forecast.model import (
    HOLDOUT_START,
    forecast_day,
    forecast_rows,
    train_model,
)
from kerbflow.plans.kpis.publishing import (
    hourly_table,
    publish_kpis,
    refresh_weeks,
    weekly_table,
)
from kerbflow.plans.messages.parsing import POSITION_FORMAT
from kerbflow.plans.meters.rides import project_rides
from kerbflow.plans.meters.summaries import publish_cell_demand
from kerbflow.plans.roads.mapping import map_trips
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.plans.serving import audits, dashboards, stores
from kerbflow.plans.serving.queries import service_level_report
from kerbflow.plans.trips.audits import FLEET_SALT
from kerbflow.plans.trips.curation import curate_trips, read_curated
from kerbflow.plans.trips.paths import export_trip_points
from kerbflow.plans.trips.scoring import score_submissions
from kerbflow.queries import all_queries
from kerbflow.session import build_session
from kerbflow.sinks.reports import format_markdown_table
from kerbflow.sources.catalog import read_input, read_zones
from kerbflow.sources.files import read_table
from kerbflow.streaming.archive import (
    MAX_RECORDS_PER_FILE,
    GPS_TOPIC,
    REQUEST_TOPIC,
    archive_logs,
)
from kerbflow.streaming.chain import advance_live_chain
from kerbflow.streaming.closed_windows import append_closed_windows
from kerbflow.streaming.demand import DemandAggregator, DemandSinks
from kerbflow.streaming.fleet import fleet_table, track_fleet
from kerbflow.streaming.gps import NormaliserSinks, normalise_pings
from kerbflow.streaming.logs import open_log
from kerbflow.streaming.matcher import MatcherSinks, TripMatcher, trip_table
from kerbflow.streaming.progress import Progress
from kerbflow.workspace import cached

log = logging.getLogger(__name__)


def write_or_show(df: DataFrame, output: str | None, replace: bool = False) -> None:
    """Write the DataFrame to ``output`` as Parquet, or show its first rows if no path is given."""
    if output:
        df.write.parquet(output, "overwrite" if replace else "errorifexists")
    else:
        df.show(truncate=False)


def curate(spark: SparkSession, *, trips: str, zones: str, output: str) -> None:
    """Clean, deduplicate and remap raw trips, assign zones, and write the curated table."""
    curate_trips(spark, trips, zones, output)


def trip_points(spark: SparkSession, *, trips: str, zones: str, output: str) -> None:
    """Export each GPS point in the raw trips with all zones that contain it."""
    export_trip_points(spark, trips, zones, output)


def project_meters(spark: SparkSession, *, records: str, output: str) -> None:
    """Clean taximeter records and write the rides within the city's land area."""
    project_rides(spark, records, output)


def cell_demand(spark: SparkSession, *, records: str, zones: str, output: str) -> None:
    """Write taximeter demand aggregated by grid cell, weekday and hour."""
    publish_cell_demand(spark, records, zones, output)


def kpis(
    spark: SparkSession, *, curated: str, output: str, fallback: str | None = None
) -> None:
    """Upsert the weekly and hourly KPI tables from the curated trips."""
    weekly = weekly_table(spark, f"{output}/weekly_kpis")
    publish_kpis(
        spark, curated, weekly, hourly_table(spark, f"{output}/hourly_kpis"), fallback
    )


def refresh_hourly(
    spark: SparkSession,
    *,
    curated: str,
    table: str,
    run_id: int,
    since: date | None = None,
) -> None:
    """Incrementally upsert hourly KPIs for weeks with trips since a date, recording the run id."""
    target = hourly_table(spark, table, with_runs=True)
    refresh_weeks(read_curated(spark, curated), target, run_id, since)


def features(
    spark: SparkSession,
    *,
    curated: str,
    zones: str,
    readings: str,
    weather: str,
    output: str,
    first_day: date = HISTORY_PERIOD.first_day,
    last_day: date = HISTORY_PERIOD.last_day,
) -> None:
    """Build the demand model's feature table for a date range."""
    build_features(
        spark, curated, zones, readings, weather, output, Period(first_day, last_day)
    )


def train(
    spark: SparkSession,
    *,
    features: str,
    model: str,
    held_out_from: date = HOLDOUT_START,
) -> None:
    """Tune, evaluate and save the demand model."""
    train_model(spark, features, model, held_out_from)


def forecast(
    spark: SparkSession,
    *,
    model: str,
    features: str,
    zones: str,
    days: list[date],
    output: str,
    replace: bool = False,
) -> None:
    """Forecast half-hourly demand per zone for the given days using the saved model."""
    forecasts = union_by_name(
        forecast_day(spark, model, features, zones, day) for day in days
    )
    write_or_show(forecasts, output, replace)


def forecast_at(
    spark: SparkSession,
    *,
    model: str,
    features: str,
    zones: str,
    asks: str,
    output: str,
    replace: bool = False,
) -> None:
    """Forecast demand for each (zone_id, at) row in the input table."""
    requests_df = read_table(spark, asks, "zone_id BIGINT, at TIMESTAMP")
    write_or_show(forecast_rows(requests_df, model, features, zones), output, replace)


def merge_forecast(spark: SparkSession, *, curated: str, demand: str) -> None:
    """Merge each zone's daily rate into a stored demand table as its forecast."""
    rates = compute_daily_rates(read_curated(spark, curated))
    stores.merge_forecasts(stores.demand_table(spark, demand), rates)


def map_roads(
    spark: SparkSession,
    *,
    trips: list[str],
    nodes: str,
    edges: str,
    zones: str,
    output: str,
    fallback: str | None = None,
    salt: str = FLEET_SALT,
) -> None:
    """Map trips from the first readable path onto the road network, adding durations and fares."""
    map_trips(
        spark,
        trips,
        RoadNetwork.read(spark, nodes, edges),
        zones,
        output,
        fallback,
        salt,
    )


def score(spark: SparkSession, *, estimates: str, trips: str) -> None:
    """Score submitted travel time and destination predictions."""
    print(
        format_markdown_table(
            score_submissions(spark, estimates, trips).orderBy("submission")
        )
    )


def batch_chain(spark: SparkSession, *, data: str, output: str) -> None:
    """Run the batch pipeline (curation, KPIs and features) on a data directory."""
    print(format_markdown_table(run_batch_chain(spark, data, output)))


def normalise(
    spark: SparkSession,
    *,
    pings: str,
    zones: str,
    output: str,
    checkpoint: str,
    publish_to: str | None = None,
    every_seconds: int | None = None,
    batch_limit: int | None = None,
) -> None:
    """Normalise the raw GPS ping stream into privacy-safe positions."""
    sinks = NormaliserSinks.under(spark, output, publish_to)
    source = open_log(pings, batch_limit)
    progress = Progress(checkpoint, every_seconds)
    normalise_pings(spark, source, read_zones(spark, zones), sinks, progress)


def demand(
    spark: SparkSession,
    *,
    positions: str,
    requests: str,
    output: str,
    checkpoint: str,
    publish_to: str | None = None,
    every_seconds: int | None = None,
    batch_limit: int | None = None,
    trust_positions: bool = False,
    keep_history: bool = False,
) -> None:
    """Aggregate position and request streams into 30-second zone demand (default TTL: one day)."""
    sinks = DemandSinks.under(spark, output, publish_to)
    progress = Progress(checkpoint, every_seconds)
    retention = None if keep_history else stores.DEMAND_RETENTION
    job = DemandAggregator(spark, sinks, progress, trust_positions, retention)
    job.run(open_log(positions, batch_limit), open_log(requests, batch_limit))


def closed_windows(
    spark: SparkSession,
    *,
    positions: str,
    requests: str,
    output: str,
    checkpoint: str,
    every_seconds: int | None = None,
) -> None:
    """Aggregate position and request streams into an append-only table of closed demand windows."""
    sources = open_log(positions), open_log(requests)
    append_closed_windows(spark, *sources, output, Progress(checkpoint, every_seconds))


def match(
    spark: SparkSession,
    *,
    positions: str,
    requests: str,
    zones: str,
    output: str,
    checkpoint: str,
    publish_to: str | None = None,
    every_seconds: int | None = None,
    batch_limit: int | None = None,
    position_shards: list[int] | None = None,
    request_shards: list[int] | None = None,
    settle: bool = False,
) -> None:
    """Match streaming requests to taxis; --settle resolves pending requests at end of input."""
    sinks = MatcherSinks.under(spark, output, publish_to)
    progress = Progress(checkpoint, every_seconds)
    shards = position_shards, request_shards
    job = TripMatcher(spark, read_zones(spark, zones), sinks, progress, *shards)
    job.run(open_log(positions, batch_limit), open_log(requests, batch_limit), settle)


def fleet(
    spark: SparkSession,
    *,
    positions: str,
    output: str,
    checkpoint: str,
    every_seconds: int | None = None,
    batch_limit: int | None = None,
) -> None:
    """Maintain the table of active taxis from the position stream."""
    source = open_log(positions, batch_limit)
    progress = Progress(checkpoint, every_seconds)
    track_fleet(spark, source, fleet_table(spark, output), progress)


def archive(
    spark: SparkSession,
    *,
    pings: str,
    requests: str,
    output: str,
    checkpoint: str,
    keep_running: bool = False,
    file_records: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Stream raw pings and requests into compressed archive files."""
    topics = {GPS_TOPIC: open_log(pings), REQUEST_TOPIC: open_log(requests)}
    archive_logs(spark, topics, output, checkpoint, keep_running, file_records)


def live_chain(
    spark: SparkSession,
    *,
    pings: str,
    requests: str,
    zones: str,
    output: str,
    checkpoint: str,
    batch_limit: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Run the normaliser and then the demand aggregator on new records since the last run."""
    sources = open_log(pings, batch_limit), open_log(requests, batch_limit)
    advance_live_chain(
        spark, *sources, read_zones(spark, zones), output, checkpoint, max_batches
    )


def store_positions(spark: SparkSession, *, positions: str, store: str) -> None:
    """Upsert a batch of position messages into the serving store, and expire old rows."""
    messages = read_input(spark, "position_messages", positions)
    now = stores.last_arrival(messages)
    stores.PositionStore(spark, store).write(POSITION_FORMAT.accepted(messages), now)


def vehicles(
    spark: SparkSession,
    *,
    store: str,
    since: datetime,
    until: datetime | None = None,
    zone_ids: list[int] | None = None,
    output: str | None = None,
    replace: bool = False,
) -> None:
    """Export or preview the stored positions in a time range."""
    positions = stores.PositionStore(spark, store).read()
    write_or_show(
        dashboards.filter_positions(positions, since, until, zone_ids), output, replace
    )


def demand_windows(
    spark: SparkSession,
    *,
    demand: str,
    since: datetime,
    until: datetime | None = None,
    zone_ids: list[int] | None = None,
    output: str | None = None,
    replace: bool = False,
) -> None:
    """Export or preview the stored demand windows in a time range."""
    windows = stores.stored_demand(spark, demand, since)
    write_or_show(
        dashboards.filter_demand(windows, since, until, zone_ids), output, replace
    )


def demand_panels(
    spark: SparkSession,
    *,
    demand: str,
    zones: str,
    output: str,
    now: datetime | None = None,
    replace: bool = False,
) -> None:
    """Write the demand dashboard tables: latest windows, demand pressure and top zones."""
    now = now or datetime.now(UTC)
    zone_map = read_zones(spark, zones)
    recent_demand = stores.stored_demand(spark, demand, now - stores.DEMAND_RETENTION)
    with cached(recent_demand.filter(f"window_start <= {literal(now)}")) as windows:
        write_or_show(
            dashboards.latest_windows(windows, now), f"{output}/latest_windows", replace
        )
        write_or_show(
            dashboards.get_current_pressure(windows, zone_map, now),
            f"{output}/pressure",
            replace,
        )
        write_or_show(
            dashboards.get_most_requested_zones(windows, zone_map, now),
            f"{output}/top_zones",
            replace,
        )


def day_report(spark: SparkSession, *, trips: str, day: date) -> None:
    """Print a day's totals, match latency and latest trips from the matcher's trip table."""
    matched = trip_table(spark, trips).required().read(f"request_date = {literal(day)}")
    latest_trips = dashboards.get_latest_trips_per_day(matched).orderBy("recency")
    for report in (
        dashboards.compute_daily_totals(matched),
        audits.match_latency(matched),
        latest_trips,
    ):
        print(format_markdown_table(report), end="\n\n")


def privacy(spark: SparkSession, *, positions: str, zones: str) -> None:
    """Fail if a published position is not a zone centre."""
    valid_positions = POSITION_FORMAT.accepted(
        read_input(spark, "position_messages", positions)
    )
    audit = audits.audit_privacy(valid_positions, read_zones(spark, zones))
    if not audit.passed:
        raise DataQualityError(
            f"{audit.leaking} of {audit.checked} positions are no zone centre"
        )


def service_levels(
    spark: SparkSession, *, data: str, report: str, replace: bool = False
) -> None:
    """Write the service level report for the logs in a data directory."""
    print(format_markdown_table(service_level_report(spark, data, report, replace)))


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and preview the result or write it as Parquet."""
    write_or_show(all_queries()[name](spark, data), output)


JOBS = (
    curate,
    trip_points,
    project_meters,
    cell_demand,
    kpis,
    refresh_hourly,
    features,
    train,
    forecast,
    forecast_at,
    merge_forecast,
    map_roads,
    score,
    batch_chain,
    normalise,
    demand,
    closed_windows,
    match,
    fleet,
    archive,
    live_chain,
    store_positions,
    vehicles,
    demand_windows,
    demand_panels,
    day_report,
    privacy,
    service_levels,
    query,
)

_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "list[str]": {"nargs": "+"},
    "list[int]": {"nargs": "+", "type": int},
    "list[date]": {"nargs": "+", "type": date.fromisoformat},
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *params = inspect.signature(job).parameters.values()
    for param in params:
        kwargs = dict(_OPTION_TYPES[param.annotation.removesuffix(" | None")])
        if job is query and param.name == "name":
            kwargs["choices"] = sorted(all_queries())
        required = param.default is param.empty
        flag = f"--{param.name.replace('_', '-')}"
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **kwargs
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the platform's jobs."""
    return run_job(JOBS, "kerbflow", "Taxi platform jobs on Spark.", argv)


def run_job(
    jobs: Sequence[Callable], program: str, description: str, argv: Sequence[str] | None
) -> int:
    """Run the job selected by ``argv``. Return 1 on missing input or a data quality error."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    try:
        job(build_session(f"kerbflow {job.__name__}"), **options)
    except (DataQualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
