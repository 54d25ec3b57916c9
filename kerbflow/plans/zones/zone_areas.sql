-- Each zone with its area.
SELECT *, greatest((lon_max - lon_min) * 111.32 * cos(radians(centre_lat))
                   * (lat_max - lat_min) * 111.32, 0.01) AS area_km2
FROM zones_load
