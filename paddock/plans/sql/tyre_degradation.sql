-- Slope of lap time against lap number within each stint, without slow laps.
WITH cars AS (SELECT raceId, driverId, max(laps) AS laps FROM results WHERE laps > 0 GROUP BY ALL),
ends AS (SELECT DISTINCT p.raceId, p.driverId, p.lap AS end_lap FROM pit_stops p
           JOIN cars c ON p.raceId = c.raceId AND p.driverId = c.driverId WHERE p.lap < c.laps
         UNION ALL SELECT raceId, driverId, laps FROM cars),
dl AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
typical AS (SELECT raceId, driverId, median(milliseconds) AS ms FROM dl GROUP BY ALL),
-- a lap belongs to the stint that the first end on or after it closes
placed AS (SELECT dl.*, (SELECT count(*) FROM ends e WHERE e.raceId = dl.raceId AND e.driverId = dl.driverId
                            AND e.end_lap < dl.lap) + 1 AS stint
             FROM dl JOIN cars c ON c.raceId = dl.raceId AND c.driverId = dl.driverId AND dl.lap <= c.laps
             JOIN typical t ON t.raceId = dl.raceId AND t.driverId = dl.driverId
            WHERE dl.lap > 1 AND dl.milliseconds <= 1.125 * t.ms)
SELECT raceId, driverId, CAST(stint AS INTEGER) AS stint, count(*) AS laps_used, round(regr_slope(milliseconds, lap), 9) AS ms_per_lap
  FROM placed GROUP BY ALL HAVING count(*) >= 5
