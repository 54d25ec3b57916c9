"""Geographic and operational constants for the target city."""

from kerbflow.functions.geo import BoundingBox, Grid

# Source trips were recorded in another city. Its bounding box is rescaled to the urban area, or to
# the wider service area within which GPS pings are considered valid.
SOURCE_BBOX = BoundingBox(lon_min=-8.7, lon_max=-8.5, lat_min=41.1, lat_max=41.2)
CITY_BBOX = BoundingBox(lon_min=-7.73, lon_max=-7.48, lat_min=33.51, lat_max=33.645)
SERVICE_AREA = BoundingBox(lon_min=-7.8, lon_max=-7.4, lat_min=33.4, lat_max=33.7)

SOURCE_TIME_ZONE = "Europe/Lisbon"

# The inner-city grid. Its first 20 x 20 cells span lon -7.68..-7.58 and lat 33.52..33.60.
CITY_GRID = Grid(
    lon_origin=-7.68, lat_origin=33.52, cell_width=0.005, cell_height=0.004
)
GRID_CELLS_PER_SIDE = 20

# Land lies south of the line lat = slope * lon + intercept, between these longitudes.
COAST_SLOPE = 0.3
COAST_INTERCEPT = 35.88
LAND_LONGITUDES = (-7.75, -7.45)

# Longitude and latitude of the central business district.
BUSINESS_DISTRICT = (-7.620, 33.588)

# Zone ids up to 5 are the commercial centre, 6-10 are residential, and the rest are outskirts.
ZONE_RING_LIMITS = (5, 10)

PING_INTERVAL_SECONDS = 15
SLOT_SECONDS = 1800
CRUISING_SPEED_KMH = 25.0

# Ratio of road distance to straight-line distance.
DETOUR_FACTOR = 1.42
