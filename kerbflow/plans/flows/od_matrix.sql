-- Trips between every pair of zones.
SELECT *, trips / greatest(sum(trips) OVER (PARTITION BY origin_zone), 1) AS origin_share
FROM (SELECT o.zone_id AS origin_zone, d.zone_id AS dest_zone,
             coalesce(string_split(o.zone_name, ' ')[1], o.zone_id::VARCHAR) AS origin_label,
             coalesce(string_split(d.zone_name, ' ')[1], d.zone_id::VARCHAR) AS dest_label,
             (SELECT count(*) FROM trips_curate t
              WHERE t.origin_zone = o.zone_id AND t.dest_zone = d.zone_id) AS trips
      FROM zones_load o JOIN zones_load d ON true)
