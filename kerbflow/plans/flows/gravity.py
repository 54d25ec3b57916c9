"""Observed and modelled flows between zones.

Trips are aggregated to counts first. All later steps operate on the origin-destination matrix,
whose size is independent of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.geo import MEAN_EARTH_RADIUS_KM, haversine_km, point
from kerbflow.functions.scalars import literal, ratio
from kerbflow.operators.balancing import balance
from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.trips.curation import ENDPOINTS
from kerbflow.plans.zones.profile import ZONE_AREA_KM2

ZONE_PAIR_KEYS = ["origin_zone", "dest_zone"]
MIN_DISTANCE_KM = 0.5

# Down-weight intrazonal flows, since people rarely take a taxi within their own zone.
SAME_ZONE_FACTOR = 0.05


def count_observed_flows(curated: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count ``trips`` for every origin-destination pair, including pairs with no trips."""
    counts = aggregate_by(curated, *ZONE_PAIR_KEYS, trips="count(*)")
    return zones.matrix().join(counts, ZONE_PAIR_KEYS, "left").fillna({"trips": 0})


def label_flows(flows: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add short zone labels and each pair's origin share to :func:`count_observed_flows` output."""
    flows = zones.attach(flows, "origin_zone", origin_name="zone_name")
    flows = zones.attach(flows, "dest_zone", dest_name="zone_name")
    labels = (
        f"coalesce(substring_index({endpoint}_name, ' ', 1), string({endpoint}_zone)) AS {endpoint}_label"
        for endpoint in ENDPOINTS
    )
    share = ratio("trips", "sum(trips) OVER (PARTITION BY origin_zone)", 0)
    return flows.selectExpr(
        *ZONE_PAIR_KEYS, *labels, "trips", f"{share} AS origin_share"
    )


def with_deterrence(pairs: DataFrame, zones: ZoneMap, decay: DataFrame) -> DataFrame:
    """Add ``distance_km``, the fitted ``beta`` and the deterrence ``weight`` to each zone pair."""
    areas = zones.frame.selectExpr(
        "zone_id AS origin_zone", f"{ZONE_AREA_KM2} AS area_km2"
    )
    pairs = zones.with_centres(pairs).join(areas, "origin_zone")
    centre_distance = haversine_km(point("origin"), point("dest"), MEAN_EARTH_RADIUS_KM)
    distance = f"IF(origin_zone = dest_zone, sqrt(area_km2 / pi()), {centre_distance})"
    pairs = with_columns(
        pairs, distance_km=f"greatest({distance}, {literal(MIN_DISTANCE_KM)})"
    )
    pairs = pairs.withColumn("beta", decay.select("beta").scalar())
    damping = f"IF(origin_zone = dest_zone, {literal(SAME_ZONE_FACTOR)}, 1D)"
    return with_columns(pairs, weight=f"{damping} / pow(distance_km, beta)")


def compute_destination_probabilities(
    zones: ZoneMap, profile: DataFrame, decay: DataFrame
) -> DataFrame:
    """Compute the gravity flow and choice probability of every destination for each origin."""
    pairs = (
        with_deterrence(zones.matrix(), zones, decay)
        .join(profile.selectExpr("zone_id AS origin_zone", "population"), "origin_zone")
        .join(profile.selectExpr("zone_id AS dest_zone", "attractiveness"), "dest_zone")
        .selectExpr(
            *ZONE_PAIR_KEYS,
            "distance_km",
            "beta",
            "population * attractiveness * weight AS flow",
        )
    )
    total = "sum(flow) OVER (PARTITION BY origin_zone)"
    pairs = with_columns(
        pairs, probability=f"IF({total} > 0, flow / {total}, 1 / {zones.count})"
    )
    cumulative = "sum(probability) OVER (PARTITION BY origin_zone ORDER BY dest_zone)"
    return with_columns(pairs, cumulative=cumulative)


def balance_flows(flows: DataFrame, zones: ZoneMap, decay: DataFrame) -> DataFrame:
    """Scale gravity flows to match each zone's observed departure and arrival totals."""
    cells = with_deterrence(flows, zones, decay).selectExpr(
        *ZONE_PAIR_KEYS, "trips AS observed", "weight"
    )
    return balance(cells, *ZONE_PAIR_KEYS).select(*ZONE_PAIR_KEYS, "observed", "flow")
