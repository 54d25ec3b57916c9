"""Exact nearest-neighbour search, without a search radius.

The broadcast and grid join strategies both prune with the triangle inequality. A site cannot be
nearest to any point in a region if its distance from the region's centre exceeds the closest
site's by more than the region's diameter.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from kerbflow.functions.geo import BoundingBox, Grid, Point, haversine_km, plane_degrees
from kerbflow.functions.scalars import clamp, finite_or_null, is_finite
from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from kerbflow.workspace import checkpoint_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BROADCAST_SITES = 200_000

_SITE_TYPE = "STRUCT<site_id: BIGINT, lon: DOUBLE, lat: DOUBLE>"
_MAX_BRUTE_FORCE_COMPARISONS = 4096
_SPLIT_FACTOR = 4
_MIN_SPAN_DEGREES = 1e-6

# Sites within this tolerance of the minimum distance stay candidates, to allow for rounding error.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 1.000001, 1e-13


@dataclass(frozen=True)
class DistanceMetric:
    """A SQL distance function and a Euclidean embedding that preserves the order of distances."""

    distance: Callable[[Point, Point], str]
    embed: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _to_unit_vector(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


GREAT_CIRCLE_KM = DistanceMetric(haversine_km, _to_unit_vector)
PLANE_DEGREES = DistanceMetric(plane_degrees, lambda lon, lat: np.array([lon, lat]))


class SiteIndex:
    """A nearest-neighbour index over ``sites``, with columns ``site_id``, ``lon`` and ``lat``.

    Up to ``broadcast_sites`` sites are broadcast, which avoids shuffling the points. Larger sets
    stay partitioned and are joined to the points by grid cell. Both strategies only generate
    candidates; the same SQL expression then selects the nearest.
    """

    def __init__(
        self,
        sites: DataFrame,
        metric: DistanceMetric = GREAT_CIRCLE_KM,
        broadcast_sites: int = MAX_BROADCAST_SITES,
    ):
        self._metric = metric
        self._sites = sites.select("site_id", "lon", "lat").filter(
            is_finite("lon + lat")
        )
        collected_sites = self._sites.limit(broadcast_sites + 1).toArrow()
        can_broadcast = 0 < collected_sites.num_rows <= broadcast_sites
        self._lookup = (
            self._broadcast_lookup(collected_sites.sort_by("site_id"))
            if can_broadcast
            else None
        )

    def nearest(
        self, df: DataFrame, point: Point, site_col: str, distance_col: str
    ) -> DataFrame:
        """Add the nearest site's id and distance, breaking ties by lowest id."""
        lon, lat = (finite_or_null(value) for value in point)
        if self._lookup is None:
            with_candidates = self._join_grid(
                with_columns_no_pushdown(df, _lon=lon, _lat=lat)
            ).drop("_lon", "_lat")
        else:
            with_candidates = df.withColumn(
                "_sites", self._lookup(expr(lon), expr(lat))
            )
        distance_expr = self._metric.distance(point, ("site.lon", "site.lat"))
        distances = f"transform(_sites, site -> struct({distance_expr} AS apart, site.site_id AS id))"
        has_coords = f"{lon} + {lat} IS NOT NULL"
        with_nearest = with_columns_no_pushdown(
            with_candidates, _best=f"IF({has_coords}, array_min({distances}), NULL)"
        )
        return with_columns(
            with_nearest, **{site_col: "_best.id", distance_col: "_best.apart"}
        ).drop("_sites", "_best")

    def _broadcast_lookup(self, sites: pa.Table) -> Callable:
        embed = self._metric.embed
        sites_broadcast = self._sites.sparkSession.sparkContext.broadcast(
            (
                sites.to_struct_array().combine_chunks(),
                embed(*map(np.array, sites.columns[1:])),
            )
        )

        def lookup(lon: pa.Array, lat: pa.Array) -> pa.Array:
            site_rows, site_vectors = sites_broadcast.value
            points = embed(
                *(values.to_numpy(zero_copy_only=False) for values in (lon, lat))
            )
            valid_idx = np.flatnonzero(np.isfinite(points).all(axis=0))
            point_idx, site_idx = _find_candidate_sites(
                points[:, valid_idx], site_vectors
            )
            order = point_idx.argsort()
            offsets = np.searchsorted(
                valid_idx[point_idx[order]], np.arange(len(lon) + 1)
            )
            return pa.ListArray.from_arrays(offsets, site_rows.take(site_idx[order]))

        return arrow_udf(lookup, f"ARRAY<{_SITE_TYPE}>")

    def _join_grid(self, points: DataFrame) -> DataFrame:
        """Join each point to the candidate sites of its grid cell.

        The grid is refined until it has at least as many cells as there are sites.
        """
        point = ("_lon", "_lat")
        bounds_exprs = {
            f"{axis}_{agg}": f"coalesce({agg}(_{axis}), 0)"
            for axis in ("lon", "lat")
            for agg in ("min", "max")
        }
        points, bounds = checkpoint_with_metrics(points, **bounds_exprs)
        bbox, cells_per_side, num_sites = BoundingBox(**bounds), 1, self._sites.count()
        candidates = with_columns(self._sites, _x="0L", _y="0L")
        while cells_per_side**2 < num_sites:
            cells_per_side *= _SPLIT_FACTOR
            candidates = self._refine(candidates, _build_grid(bbox, cells_per_side))
        cells = aggregate_by(
            candidates, "_x", "_y", _sites="collect_list(struct(site_id, lon, lat))"
        )
        x, y = (
            clamp(index, 0, cells_per_side - 1)
            for index in _build_grid(bbox, cells_per_side).cell_of(point, 0.0)
        )
        return (
            with_columns(points, _x=x, _y=y)
            .join(cells, ["_x", "_y"], "left")
            .drop("_x", "_y")
        )

    def _refine(self, candidates: DataFrame, grid: Grid) -> DataFrame:
        distance = self._metric.distance
        centre = grid.point_in("_x", "_y")
        exploded = with_columns(
            candidates, _part=f"explode(sequence(0, {_SPLIT_FACTOR**2 - 1}))"
        )
        children = with_columns(
            exploded,
            _x=f"_x * {_SPLIT_FACTOR} + _part % {_SPLIT_FACTOR}",
            _y=f"_y * {_SPLIT_FACTOR} + _part div {_SPLIT_FACTOR}",
        )
        with_distance = with_columns(children, _apart=distance(centre, ("lon", "lat")))
        corners = (
            grid.point_in("_x", "_y", "0D", y_offset) for y_offset in ("0D", "1D")
        )
        radius = (
            f"greatest({', '.join(distance(centre, corner) for corner in corners)})"
        )
        return (
            with_columns(
                with_distance, _excess="_apart - min(_apart) OVER (PARTITION BY _x, _y)"
            )
            .filter(f"_excess <= 2.000001D * {radius}")
            .select("site_id", "lon", "lat", "_x", "_y")
        )


def _build_grid(bbox: BoundingBox, cells_per_side: int) -> Grid:
    width = max(bbox.lon_max - bbox.lon_min, _MIN_SPAN_DEGREES)
    height = max(bbox.lat_max - bbox.lat_min, _MIN_SPAN_DEGREES)
    return Grid(
        bbox.lon_min, bbox.lat_min, width / cells_per_side, height / cells_per_side
    )


def _find_candidate_sites(
    points: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return nearest-neighbour candidates as paired column indices of ``points`` and ``sites``."""
    num_points = points.shape[1]
    if num_points <= 1 or num_points * sites.shape[1] <= _MAX_BRUTE_FORCE_COMPARISONS:
        distances = np.linalg.norm(points[:, :, None] - sites[:, None, :], axis=0)
        min_distances = distances.min(axis=1, keepdims=True)
        return np.nonzero(
            distances <= min_distances * _RELATIVE_SLACK + _ABSOLUTE_SLACK
        )
    low, high = points.min(axis=1), points.max(axis=1)
    distances = np.linalg.norm(sites - (low + high)[:, None] / 2, axis=0)
    max_distance = distances.min() + np.linalg.norm(high - low)
    candidate_idx = np.flatnonzero(
        distances <= max_distance * _RELATIVE_SLACK + _ABSOLUTE_SLACK
    )
    matches = []
    for half_idx in np.array_split(
        points[np.argmax(high - low)].argpartition(num_points // 2), 2
    ):
        point_idx, site_idx = _find_candidate_sites(
            points[:, half_idx], sites[:, candidate_idx]
        )
        matches.append((half_idx[point_idx], candidate_idx[site_idx]))
    return tuple(map(np.concatenate, zip(*matches, strict=True)))
