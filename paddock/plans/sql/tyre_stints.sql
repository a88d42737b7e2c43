-- Stints between pit stops for every car that completed laps.
WITH cars AS (SELECT raceId, driverId, max(laps) AS laps FROM results WHERE laps > 0 GROUP BY ALL),
ends AS (SELECT DISTINCT p.raceId, p.driverId, p.lap AS end_lap FROM pit_stops p
           JOIN cars c ON p.raceId = c.raceId AND p.driverId = c.driverId WHERE p.lap < c.laps
         UNION ALL SELECT raceId, driverId, laps FROM cars)
SELECT raceId, driverId, CAST(row_number() OVER w AS INTEGER) AS stint,
       CAST(coalesce(lag(end_lap) OVER w, 0) + 1 AS INTEGER) AS start_lap, CAST(end_lap AS INTEGER) AS end_lap,
       CAST(end_lap - coalesce(lag(end_lap) OVER w, 0) AS INTEGER) AS laps
  FROM ends WINDOW w AS (PARTITION BY raceId, driverId ORDER BY end_lap)
