"""Zone profiles: population, area and points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.geo import box_area_km2
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import aggregate_by
from kerbflow.operators.zones import ZoneMap

ATTRACTION_PER_RESIDENT = 0.30
ATTRACTION_PER_PLACE = 3.0

ZONE_AREA_KM2 = box_area_km2("lon_max - lon_min", "lat_max - lat_min", "centre_lat")


def profile_zones(zones: ZoneMap, residents: DataFrame, pois: DataFrame) -> DataFrame:
    """Compute each zone's population, area, density, POI count and attractiveness.

    Population is imputed with the median for zones missing from the census. The census has only
    one row per zone name, so the built-in percentile is safe here.
    """
    point_pois = pois.filter("geometry_type IN ('Point', 'MultiPoint')")
    zoned = zones.containing(point_pois, ("lon", "lat"), "zone_ids", edges=False)
    counts = aggregate_by(
        zoned.selectExpr("explode(zone_ids) AS zone_id"), "zone_id", n="count(*)"
    )
    median = residents.selectExpr("bigint(percentile(population, 0.5))").scalar()
    return (
        zones.frame.join(residents.toDF("zone_name", "residents"), "zone_name", "left")
        .join(counts, "zone_id", "left")
        .withColumn("median", median)
        .selectExpr(
            "zone_id",
            "zone_name",
            "coalesce(residents, median) AS population",
            f"{ZONE_AREA_KM2} AS area_km2",
            "population / area_km2 AS density",
            "coalesce(n, 0) AS poi_count",
            f"{literal(ATTRACTION_PER_RESIDENT)} * population"
            f" + {literal(ATTRACTION_PER_PLACE)} * poi_count AS attractiveness",
        )
    )
