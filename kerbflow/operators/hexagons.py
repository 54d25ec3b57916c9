"""Indexing points in H3, the standard global hexagon grid, with built-in functions only.

A point is projected onto the nearest face of an icosahedron and rounded to that face's hexagon
lattice. Each coarser resolution groups seven cells into one, which gives one digit of the index,
until one of the 122 base cells is left.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from kerbflow.functions.geo import Point
from kerbflow.functions.scalars import finite_or_null, literal
from kerbflow.operators.frames import with_columns_no_pushdown

MAX_RESOLUTION = 15

# The grid's 20 faces: latitude and longitude of the centre and azimuth of the i axis, in radians.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# The distance between base cells on a face that touches the unit sphere.
_BASE_SPACING = (3 - math.sqrt(5)) / 2

# Lattice steps (i, j), counter-clockwise in sixths of a turn, and where the pentagons lie.
_NEIGHBOUR_OFFSETS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
_CORNERS = ((2, 0), (0, 2), (-2, -2))

# Faces share the base cells on their edges and corners. These faces give such a cell its axes.
_HOME_FACES = {
    (1, 1): (*range(5), *range(10, 15)),
    (-1, 0): (*range(5), *range(15, 20)),
    (0, -1): (*range(5, 10), *range(15, 20)),
    (2, 0): (0, *range(5, 15), 19),
}

# The digit of the step (i, j) is 4i + 2j modulo 7, so multiplying by 5 turns it by a sixth.
_ROTATE_60_FACTOR = 5


def with_hex_cell(df: DataFrame, at: Point, out: str, resolution: int) -> DataFrame:
    """Add the H3 index of the point as hexadecimal text; null if a coordinate is not finite."""
    if not 1 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"the resolution must be from 1 to {MAX_RESOLUTION}")
    lon, lat = (f"radians({finite_or_null(value)})" for value in at)
    axes = [_face_axes(face, resolution) for face in range(len(_FACES))]
    depths = ", ".join(_dot(map(literal, centre.tolist())) for centre, _, _ in axes)
    duals = np.array([np.linalg.inv(face).T[1:].ravel() for face in axes])
    i, j = (
        f"{_dot(f'_dual[{at + k}]' for k in range(3))} / array_max(_depths)"
        for at in (0, 3)
    )
    steps = {
        "_xyz": f"array(cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat}))",
        "_depths": f"array({depths})",
        "_face": "int(array_position(_depths, array_max(_depths))) - 1",
        "_dual": _lookup_constant_row(duals, "_face", "DOUBLE"),
        "_spot": f"struct({i} AS i, {j} AS j)",
        "_base": _base_cell_and_digits(
            *_nearest_cell("_spot.i", "_spot.j"), resolution
        ),
        "_turn": _lookup_constant_row(
            _build_base_cell_table(),
            "_face * 25 + (_base.i + 2) * 5 + _base.j + 2",
            "INT",
        ),
    }
    for name, sql in steps.items():
        df = with_columns_no_pushdown(df, **{name: sql})
    return with_columns_no_pushdown(df, **{out: _encode_h3_index(resolution)}).drop(
        *steps
    )


def _dot(vector: Iterable[str]) -> str:
    return (
        "(" + " + ".join(f"_xyz[{k}] * {value}" for k, value in enumerate(vector)) + ")"
    )


def _lookup_constant_row(table: np.ndarray, row: str, sql_type: str) -> str:
    """A row of a constant table. One string is far cheaper to plan than a literal per cell."""
    cells = ",".join(map(str, table.flat))
    width = table.shape[1]
    flat = f"CAST(split('{cells}', ',') AS ARRAY<{sql_type}>)"
    return f"slice({flat}, int({row}) * {width} + 1, {width})"


def _nearest_cell(i: str, j: str) -> tuple[str, str]:
    """Three families of lines cut the plane into triangles, each a sixth of one hexagon."""
    a = f"floor(2 * {i} - {j})"
    b = f"floor({i} + {j})"
    c = f"floor(2 * {j} - {i})"
    return f"floor(({a} + {b} + 2) / 3)", f"floor(({b} + {c} + 2) / 3)"


def _base_cell_and_digits(i: str, j: str, resolution: int) -> str:
    """A cell's base cell and the digits that lead down from it. Odd levels are skewed one way."""
    odd = "level % 2 = 1"
    up_i = f"bigint(rint(IF({odd}, 3 * c.i - c.j, 2 * c.i + c.j) / 7))"
    up_j = f"bigint(rint(IF({odd}, c.i + 2 * c.j, 3 * c.j - c.i) / 7))"
    digit = f"pmod(4 * c.i + 2 * c.j - IF({odd}, 6 * {up_i} + 10 * {up_j}, 0), 7)"
    return (
        f"aggregate(sequence({resolution}, 1),"
        f" struct({i} AS i, {j} AS j, CAST(array() AS ARRAY<BIGINT>) AS digits),"
        f" (c, level) -> struct({up_i} AS i, {up_j} AS j, array({digit}) || c.digits AS digits))"
    )


def _encode_h3_index(resolution: int) -> str:
    """Turn the digits to the base cell's own axes, and pack them behind the index's header."""
    turn = "IF(get(array_remove(_base.digits, 0L), 0) = _turn[2], _turn[3], _turn[1])"
    header = f"{(1 << 7 | resolution) << 7}L + _turn[0]"
    packed = f"aggregate(_base.digits, {header}, (bits, digit) -> bits * 8 + digit * {turn} % 7)"
    unused_bits = 3 * (MAX_RESOLUTION - resolution)
    return f"lower(hex(shiftleft({packed} + 1, {unused_bits}) - 1))"


def _face_axes(face: int, resolution: int = 0) -> np.ndarray:
    """The face's centre and its lattice's i and j steps, as vectors in space."""
    lat, lon, azimuth = _FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    north = np.cross(centre, east)
    azimuth -= resolution % 2 * math.asin(math.sqrt(3 / 28))
    spacing = _BASE_SPACING / math.sqrt(7) ** resolution
    bearings = (azimuth, azimuth - math.tau / 3)
    steps = [
        spacing * (north * math.cos(angle) + east * math.sin(angle))
        for angle in bearings
    ]
    return np.array([centre, *steps])


@cache
def _build_base_cell_table() -> np.ndarray:
    """For each face, i and j, the base cell's number, counted from the north, and its turn."""
    views = defaultdict(list)
    for face in range(len(_FACES)):
        for spot in ((0, 0), *_NEIGHBOUR_OFFSETS, *_CORNERS):
            position = np.array([1, *spot]) @ _face_axes(face)
            views[round(position[2] / np.linalg.norm(position), 6)].append((face, spot))
    table = np.zeros((len(_FACES), 5, 5, 4), dtype=int)
    for number, (_, shared) in enumerate(sorted(views.items(), reverse=True)):
        home = next((v for v in shared if v[0] in _HOME_FACES.get(v[1], ())), shared[0])
        for face, (i, j) in shared:
            table[face, i + 2, j + 2] = number, *_turn((face, (i, j)), home)
    # The ragged outlines of two base cells inside each neighbouring face reach across the edge.
    for edge in (shared for shared in views.values() if len(shared) == 2):
        for (face, middle), (other, other_middle) in (edge, edge[::-1]):
            for side in (-1, 1):
                i, j = (
                    2 * np.array(middle)
                    + _NEIGHBOUR_OFFSETS[
                        (_NEIGHBOUR_OFFSETS.index(middle) + 3 + side) % 6
                    ]
                )
                other_i, other_j = _NEIGHBOUR_OFFSETS[
                    (_NEIGHBOUR_OFFSETS.index(other_middle) + side) % 6
                ]
                number = table[other, other_i + 2, other_j + 2, 0]
                table[face, i + 2, j + 2] = number, *_turn(
                    (face, middle), (other, other_middle)
                )
    return table.reshape(-1, 4)


def _turn(view: tuple, home: tuple) -> tuple[int, int, int]:
    """The factor that turns digits from a face's axes to those of the cell's home face.

    A pentagon lacks the direction of the digit 1. Also returned are the leading digit that would
    land there, and the factor that takes it on to the neighbouring direction instead.
    """
    (face, spot), (home_face, home_spot) = view, home
    if spot not in _CORNERS:
        sixths = (
            0
            if view == home
            else _NEIGHBOUR_OFFSETS.index(home_spot)
            + 3
            - _NEIGHBOUR_OFFSETS.index(spot)
        )
        return pow(_ROTATE_60_FACTOR, sixths, 7), 0, 0
    corner = np.array([1, *spot]) @ _face_axes(face)
    start, end = (np.cross(corner, _face_axes(f)[0]) for f in (home_face, face))
    angle = math.atan2(
        np.cross(start, end) @ corner / np.linalg.norm(corner), start @ end
    )
    fifths = round(5 * angle / math.tau) % 5
    sixths = (
        2 * (_CORNERS.index(home_spot) - _CORNERS.index(spot)) + fifths + (fifths > 0)
    )
    past_gap = sixths + (1 if fifths == 0 else -1)
    return tuple(
        pow(_ROTATE_60_FACTOR, power, 7) for power in (sixths, -sixths, past_gap)
    )
