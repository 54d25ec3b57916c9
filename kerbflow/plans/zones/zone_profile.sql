-- Each zone's residents, density and points of interest.
SELECT zone_id, zone_name, population, area_km2, population / area_km2 AS density, poi_count,
       0.30::DOUBLE * population + 3 * poi_count AS attractiveness
FROM (SELECT z.*,
             coalesce(r.population,
                      (SELECT trunc(median(population))::BIGINT FROM zone_residents)) AS population,
             (SELECT count(*) FROM points_of_interest p
              WHERE geometry_type IN ('Point', 'MultiPoint')
                AND p.lon > z.lon_min AND p.lon < z.lon_max
                AND p.lat > z.lat_min AND p.lat < z.lat_max) AS poi_count
      FROM zone_areas z LEFT JOIN zone_residents r ON r.zone_name = z.zone_name)
