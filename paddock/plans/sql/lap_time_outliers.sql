-- Laps slower than 1.5 times the driver's median in that race.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
m AS (SELECT raceId, driverId, lap, milliseconds, median(milliseconds) OVER (PARTITION BY raceId, driverId) AS median_ms FROM dl)
SELECT raceId, driverId, lap, milliseconds, CAST(median_ms AS DOUBLE) AS median_ms FROM m WHERE milliseconds > 1.5 * median_ms
