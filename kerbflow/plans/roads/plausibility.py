"""Data quality and realism checks for trips mapped onto the road network."""

from kerbflow.functions.scalars import is_between
from kerbflow.operators.checks import Check, Quantile

# The published mapped trip table must pass all of these checks to be valid.
MAPPED_TRIP_CHECKS = (
    Check("trips", "count(*)", "measured >= 100"),
    Check("repeated_ids", "count(*) - count(DISTINCT trip_id)", "measured = 0"),
    Check("origin_zones", "size(collect_set(origin_zone))", "measured >= 10"),
    Check("median_km", Quantile("distance_km", 0.5), is_between("measured", 1, 12)),
    Check("mean_km", "avg(distance_km)", is_between("measured", 1.5, 12)),
    Check("p95_km", Quantile("distance_km", 0.95), "measured < 30"),
    Check("min_km", "min(distance_km)", "measured >= 0"),
    Check("min_fare", "min(fare)", "measured >= 10"),
    Check("mean_fare", "avg(fare)", is_between("measured", 20, 200)),
    Check("min_minutes", "min(duration_sec / 60)", "measured >= 1"),
    Check("mean_minutes", "avg(duration_sec / 60)", is_between("measured", 3, 60)),
    Check(
        "share_2024",
        "avg(int(year(timestamp_seconds(start_epoch)) = 2024))",
        "measured >= 0.9",
    ),
)

# Trips from another city must meet these stricter thresholds to be a proxy for the target city.
REALISM_CHECKS = (
    Check("route_coverage", "avg(int(route_generated))", "measured >= 0.85"),
    Check("median_km", Quantile("distance_km", 0.5), is_between("measured", 1.5, 8)),
    Check("mean_km", "avg(distance_km)", is_between("measured", 2, 8)),
    Check("p95_km", Quantile("distance_km", 0.95), "measured < 20"),
    Check("mean_fare", "avg(fare)", is_between("measured", 25, 80)),
    Check("p5_fare", Quantile("fare", 0.05), "measured >= 10"),
    Check("median_fare", Quantile("fare", 0.5), is_between("measured", 20, 65)),
    Check("p95_fare", Quantile("fare", 0.95), "measured <= 200"),
    Check("mean_seconds", "avg(duration_sec)", is_between("measured", 300, 1800)),
    Check("p5_seconds", Quantile("duration_sec", 0.05), "measured >= 60"),
    Check("p95_seconds", Quantile("duration_sec", 0.95), "measured <= 3600"),
    Check(
        "detour_factor",
        "try_divide(sum(IF(route_generated, distance_km, 0)),"
        " sum(IF(route_generated, straight_km, 0)))",
        is_between("measured", 1.3, 1.6),
    ),
)
