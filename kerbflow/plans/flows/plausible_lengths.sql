-- The trip lengths that distance statistics use.
SELECT length_km FROM trip_lengths WHERE length_km > 0.2 AND length_km < 80
