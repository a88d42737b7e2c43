-- Drivers with at least one percent of all lap rows.
WITH c AS (SELECT driverId, count(*) AS laps FROM lap_times GROUP BY driverId)
SELECT driverId, laps, laps / (SELECT sum(laps) FROM c) AS share FROM c WHERE laps >= 0.01 * (SELECT sum(laps) FROM c)
