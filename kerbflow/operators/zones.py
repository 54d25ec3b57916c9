"""Point-in-zone lookups for rectangular zones that may overlap or leave gaps."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame

from kerbflow.functions.geo import (
    BoundingBox,
    Grid,
    Point,
    point_literal,
    haversine_km,
    plane_degrees,
)
from kerbflow.functions.scalars import is_finite, literal
from kerbflow.operators.frames import (
    broadcast_if_small,
    with_columns,
    with_columns_no_pushdown,
    local_table,
    aggregate_by,
)
from kerbflow.operators.nearest import PLANE_DEGREES, SiteIndex
from kerbflow.operators.ordering import with_row_number
from kerbflow.workspace import checkpoint, checkpoint_with_metrics

ZONE_SCHEMA = (
    "zone_id BIGINT, zone_name STRING, lon_min DOUBLE, lon_max DOUBLE,"
    " lat_min DOUBLE, lat_max DOUBLE, centre_lon DOUBLE, centre_lat DOUBLE"
)

# Up to this many zones, the bounds checks for both trip endpoints fit the JVM's method size limit
# for compilation.
MAX_INLINE_ZONES = 20

# Builds a SQL predicate on the point (_lon, _lat) from the SQL expression for each zone attribute.
_ZonePredicate = Callable[[Mapping[str, str]], str]

_BOUNDS = ("lon_min", "lon_max", "lat_min", "lat_max")


def clean_zones(raw_df: DataFrame) -> DataFrame:
    """Keep zones with a positive id and finite bounds, fix swapped bounds and add zone centres."""
    valid_df = raw_df.filter(" AND ".join(["zone_id > 0", *map(is_finite, _BOUNDS)]))
    return valid_df.selectExpr(
        "zone_id",
        "nullif(trim(zone_name), '') AS zone_name",
        "least(lon_min, lon_max) AS lon_min",
        "greatest(lon_min, lon_max) AS lon_max",
        "least(lat_min, lat_max) AS lat_min",
        "greatest(lat_min, lat_max) AS lat_max",
        "(lon_min + lon_max) / 2 AS centre_lon",
        "(lat_min + lat_max) / 2 AS centre_lat",
    )


def _contains_point_expr(zone: Mapping[str, str], below: str = "<=") -> str:
    return (
        f"{zone['lon_min']} {below} _lon AND _lon {below} {zone['lon_max']}"
        f" AND {zone['lat_min']} {below} _lat AND _lat {below} {zone['lat_max']}"
    )


class ZoneMap:
    """Zone lookups over the output of :func:`clean_zones`, for batch and streaming DataFrames.

    Up to ``inline_limit`` zones are inlined as SQL literals, so point lookups need no join. Larger
    sets are indexed by grid cell and joined on the point's cell. Both strategies return the same
    results.
    """

    def __init__(self, zones: DataFrame, inline_limit: int = MAX_INLINE_ZONES):
        head_rows = zones.take(inline_limit + 1)
        if len(head_rows) <= inline_limit:
            self._inline = sorted(head_rows, key=lambda zone: zone.zone_id)
            self._source, self.count = zones, len(head_rows)
        else:
            self._inline = None
            self._source, metrics = checkpoint_with_metrics(zones, count="count(*)")
            self.count = metrics["count"]

    @cached_property
    def frame(self) -> DataFrame:
        """Snapshot of the zones taken when this map was created."""
        if self._inline is None:
            return self._source
        return local_table(self._source.sparkSession, self._inline, ZONE_SCHEMA)

    @cached_property
    def extent(self) -> BoundingBox:
        """The minimum bounding box of all zones."""
        bound_exprs = (f"{name[-3:]}({name})" for name in _BOUNDS)
        return BoundingBox(*self.frame.selectExpr(*bound_exprs).first())

    def assign(
        self,
        df: DataFrame,
        point: Point,
        output_col: str,
        prefer: Literal["lowest_id", "smallest"] = "lowest_id",
        on_miss: int | Literal["drop", "nearest"] | None = None,
    ) -> DataFrame:
        """Add the id of the zone that contains the point, boundaries included.

        ``prefer`` breaks ties between overlapping zones. ``on_miss`` handles unmatched points: an
        integer is used as the default id, ``"drop"`` removes the row, ``"nearest"`` assigns the
        zone with the nearest centre, and ``None`` leaves the id null.
        """
        assigned_df = self._search(df, point, output_col, _contains_point_expr, prefer)
        if on_miss == "drop":
            return assigned_df.filter(f"{output_col} IS NOT NULL")
        if on_miss == "nearest":
            return self._fill_nearest(assigned_df, point, output_col)
        return (
            assigned_df
            if on_miss is None
            else with_columns(
                assigned_df, **{output_col: f"coalesce({output_col}, {on_miss})"}
            )
        )

    def containing(
        self, df: DataFrame, point: Point, output_col: str, edges: bool = True
    ) -> DataFrame:
        """Add an array of the ids of all zones that contain the point, sorted ascending."""
        return self._search(
            df,
            point,
            output_col,
            lambda zone: _contains_point_expr(zone, "<=" if edges else "<"),
            "all",
        )

    def centred_near(
        self, df: DataFrame, point: Point, output_col: str, degrees: float
    ) -> DataFrame:
        """Add the id of a zone whose centre is less than ``degrees`` away on both axes, or null."""

        def near_centre_expr(zone: Mapping[str, str]) -> str:
            return (
                f"abs(_lon - {zone['centre_lon']}) < {literal(degrees)}"
                f" AND abs(_lat - {zone['centre_lat']}) < {literal(degrees)}"
            )

        return self._search(
            df, point, output_col, near_centre_expr, "lowest_id", margin=2 * degrees
        )

    def attach(self, df: DataFrame, key: str, /, **columns: str) -> DataFrame:
        """Add zone columns, given as ``alias=column``, by the zone id in ``key``; null if unknown."""
        if not self._inline:
            alias_exprs = (f"{column} AS {alias}" for alias, column in columns.items())
            lookup_df = self.frame.selectExpr(f"zone_id AS {key}", *alias_exprs)
            return df.join(broadcast_if_small(lookup_df, self.count), key, "left")

        def lookup_expr(column: str) -> str:
            when_clauses = " ".join(
                f"WHEN {zone.zone_id} THEN {literal(zone[column])}"
                for zone in self._inline
            )
            return f"CAST(CASE {key} {when_clauses} END AS {dict(self._source.dtypes)[column]})"

        return with_columns(
            df, **{alias: lookup_expr(column) for alias, column in columns.items()}
        )

    def known_only(self, df: DataFrame, key: str = "zone_id") -> DataFrame:
        """Filter to rows whose ``key`` is a known zone id."""
        if self._inline:
            return df.filter(
                f"{key} IN ({', '.join(str(zone.zone_id) for zone in self._inline)})"
            )
        zone_ids = self.frame.selectExpr(f"zone_id AS {key}")
        return df.join(broadcast_if_small(zone_ids, self.count), key, "left_semi")

    def ids_and_total(self) -> DataFrame:
        """Return every ``zone_id``, plus id 0 for the all-zones total row in reports."""
        total_df = local_table(self.frame.sparkSession, [(0,)], "zone_id BIGINT")
        return self.frame.select("zone_id").union(total_df)

    def matrix(self) -> DataFrame:
        """Return every (``origin_zone``, ``dest_zone``) pair in the origin-destination matrix."""
        size = max(self.count, 1)
        cells = self.frame.sparkSession.range(
            self.count**2, numPartitions=1 + size**2 // 100_000
        )
        if self._inline:
            ids_expr = (
                f"array({', '.join(f'{zone.zone_id}L' for zone in self._inline)})"
            )
            return cells.selectExpr(
                f"{ids_expr}[id div {size}] AS origin_zone",
                f"{ids_expr}[id % {size}] AS dest_zone",
            )
        indexed_zones = with_row_number(
            self.frame.select("zone_id"), [], "zone_id", "position", split=False
        )
        return (
            cells.selectExpr(f"id div {size} + 1 AS row", f"id % {size} + 1 AS col")
            .join(
                indexed_zones.selectExpr("position AS row", "zone_id AS origin_zone"),
                "row",
            )
            .join(
                indexed_zones.selectExpr("position AS col", "zone_id AS dest_zone"),
                "col",
            )
            .select("origin_zone", "dest_zone")
        )

    def with_centres(self, zone_pairs: DataFrame) -> DataFrame:
        """Add the centre coordinates of ``origin_zone`` and ``dest_zone`` (``origin_lon``, etc.)."""
        for prefix in ("origin", "dest"):
            centre_cols = {f"{prefix}_lon": "centre_lon", f"{prefix}_lat": "centre_lat"}
            zone_pairs = self.attach(zone_pairs, f"{prefix}_zone", **centre_cols)
        return zone_pairs

    @cached_property
    def proximity(self) -> DataFrame:
        """For each zone, all other zones ranked by centre-to-centre distance, starting at 1."""
        distance_expr = haversine_km(
            ("origin_lon", "origin_lat"), ("dest_lon", "dest_lat")
        )
        distances = self.with_centres(
            self.matrix().filter("origin_zone <> dest_zone")
        ).selectExpr(
            "origin_zone AS zone_id",
            "dest_zone AS other_zone",
            f"{distance_expr} AS distance_km",
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY zone_id ORDER BY distance_km, other_zone)"
        )
        return with_columns(distances, proximity_rank=rank_expr)

    @cached_property
    def search_orders(self) -> DataFrame:
        """Each ``zone_id`` with its ``other_zones`` array, nearest first; checkpointed for reuse."""
        sorted_zones_expr = (
            "sort_array(collect_list(struct(proximity_rank, other_zone)))"
        )
        return checkpoint(
            aggregate_by(
                self.proximity, "zone_id", other_zones=f"{sorted_zones_expr}.other_zone"
            )
        )

    def _search(
        self,
        df: DataFrame,
        point: Point,
        output_col: str,
        predicate: _ZonePredicate,
        match_mode: str,
        margin: float = 0.0,
    ) -> DataFrame:
        # Like null, NaN matches no zone, but it avoids a null check per comparison in generated code.
        lon, lat = (f"coalesce({coord}, double('nan'))" for coord in point)
        points = with_columns_no_pushdown(df, _lon=lon, _lat=lat)
        if self._inline is None:
            result_df = self._search_grid(
                points, output_col, predicate, match_mode, margin
            )
        else:
            result_df = with_columns_no_pushdown(
                points, **{output_col: self._search_inline(predicate, match_mode)}
            )
        return result_df.drop("_lon", "_lat")

    def _search_inline(self, predicate: _ZonePredicate, match_mode: str) -> str:
        zones = self._inline
        if not zones:
            return (
                "CAST(array() AS ARRAY<BIGINT>)"
                if match_mode == "all"
                else "bigint(NULL)"
            )
        if match_mode == "smallest":
            zones = sorted(
                zones,
                key=lambda zone: (zone.lon_max - zone.lon_min)
                * (zone.lat_max - zone.lat_min)
                * math.cos(math.radians(zone.centre_lat)),
            )
        conditions = {
            zone.zone_id: predicate(
                {name: literal(value) for name, value in zone.asDict().items()}
            )
            for zone in zones
        }
        if match_mode == "all":
            match_exprs = ", ".join(
                f"IF({sql}, {zone_id}L, 0L)" for zone_id, sql in conditions.items()
            )
            return f"array_remove(array({match_exprs}), 0L)"
        when_clauses = " ".join(
            f"WHEN {sql} THEN {zone_id}L" for zone_id, sql in conditions.items()
        )
        return f"CASE {when_clauses} END"

    def _search_grid(
        self,
        points: DataFrame,
        output_col: str,
        predicate: _ZonePredicate,
        match_mode: str,
        margin: float,
    ) -> DataFrame:
        grid, cells = self._zones_by_cell(margin)
        x, y = grid.cell_of(("_lon", "_lat"))
        condition = predicate({name: f"z.{name}" for name in self.frame.columns})
        area_expr = "(z.lon_max - z.lon_min) * (z.lat_max - z.lat_min) * cos(radians(z.centre_lat))"
        sort_key = f"struct({area_expr if match_mode == 'smallest' else '0'} AS area, z.zone_id)"
        matches_expr = f"sort_array(transform(filter(_zones, z -> {condition}), z -> {sort_key})).zone_id"
        joined_df = with_columns(points, _x=x, _y=y).join(cells, ["_x", "_y"], "left")
        result_expr = (
            f"coalesce({matches_expr}, array())"
            if match_mode == "all"
            else f"get({matches_expr}, 0)"
        )
        return with_columns_no_pushdown(joined_df, **{output_col: result_expr}).drop(
            "_x", "_y", "_zones"
        )

    def _zones_by_cell(self, margin: float) -> tuple[Grid, DataFrame]:
        """Index zones by the grid cells they overlap. On average a zone overlaps at most nine."""
        width, height = self._typical_size
        grid = Grid(0.0, 0.0, width + 2 * margin, height + 2 * margin)
        margin_expr = literal(margin)
        west, south = grid.cell_of(
            (f"lon_min - {margin_expr}", f"lat_min - {margin_expr}")
        )
        east, north = grid.cell_of(
            (f"lon_max + {margin_expr}", f"lat_max + {margin_expr}")
        )
        exploded_df = with_columns(
            self.frame, _zone="struct(*)", _x=f"explode(sequence({west}, {east}))"
        )
        exploded_df = with_columns(
            exploded_df, _y=f"explode(sequence({south}, {north}))"
        )
        cells = aggregate_by(exploded_df, "_x", "_y", _zones="collect_list(_zone)")
        return grid, broadcast_if_small(cells, 9 * self.count)

    @cached_property
    def _typical_size(self) -> tuple[float, float]:
        return self.frame.selectExpr(
            "greatest(sqrt(avg(pow(lon_max - lon_min, 2))), 1e-6)",
            "greatest(sqrt(avg(pow(lat_max - lat_min, 2))), 1e-6)",
        ).first()

    def _fill_nearest(
        self, assigned_df: DataFrame, point: Point, output_col: str
    ) -> DataFrame:
        if self._inline is None:
            centre_exprs = (
                "zone_id AS site_id",
                "centre_lon AS lon",
                "centre_lat AS lat",
            )
            index = SiteIndex(self.frame.selectExpr(*centre_exprs), PLANE_DEGREES)
            nearest_df = index.nearest(assigned_df, point, "_nearest", "_apart")
            return with_columns(
                nearest_df, **{output_col: f"coalesce({output_col}, _nearest)"}
            ).drop("_nearest", "_apart")
        if not self._inline:
            return assigned_df
        centre_exprs = ", ".join(
            "named_struct('zone_id', {}L, 'lon', {}, 'lat', {})".format(
                zone.zone_id, *point_literal(zone.centre_lon, zone.centre_lat)
            )
            for zone in self._inline
        )
        sort_key = (
            f"struct({plane_degrees(point, ('z.lon', 'z.lat'))} AS apart, z.zone_id)"
        )
        nearest_expr = (
            f"array_min(transform(array({centre_exprs}), z -> {sort_key})).zone_id"
        )
        needs_fallback = (
            f"{output_col} IS NULL AND {is_finite(point[0])} AND {is_finite(point[1])}"
        )
        return with_columns(
            assigned_df,
            **{output_col: f"IF({needs_fallback}, {nearest_expr}, {output_col})"},
        )
