-- Each zone's other zones, ranked by the distance between centres.
SELECT *, row_number() OVER (PARTITION BY zone_id
                             ORDER BY distance_km, other_zone)::INT AS proximity_rank
FROM (SELECT a.zone_id, b.zone_id AS other_zone,
             2 * 6371 * asin(sqrt(
                pow(sin(radians(b.centre_lat - a.centre_lat) / 2), 2)
                + cos(radians(a.centre_lat)) * cos(radians(b.centre_lat))
                  * pow(sin(radians(b.centre_lon - a.centre_lon) / 2), 2))) AS distance_km
      FROM zones_load a JOIN zones_load b ON a.zone_id <> b.zone_id)
