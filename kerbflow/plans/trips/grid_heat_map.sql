-- Points, trips and trip starts per grid cell.
SELECT floor((lon + 7.68 + 1e-9) / 0.005)::INT AS grid_x,
       floor((lat - 33.52 + 1e-9) / 0.004)::INT AS grid_y,
       count(*) AS points, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (point_index = 0) AS origins
FROM kept_points
GROUP BY grid_x, grid_y
