-- Longest run of consecutive race wins per winning driver.
WITH s_results AS (
SELECT resultId, raceId, driverId, constructorId, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, CAST(trunc(TRY_CAST(NULLIF(CAST(grid AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS grid,
       CAST(trunc(TRY_CAST(NULLIF(CAST(position AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
       NULLIF(time, '\N') AS time, CAST(trunc(TRY_CAST(NULLIF(CAST(milliseconds AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS milliseconds, CAST(trunc(TRY_CAST(NULLIF(CAST(fastestLap AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS fastestLap,
       CAST(trunc(TRY_CAST(NULLIF(CAST(rank AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime, TRY_CAST(NULLIF(CAST(fastestLapSpeed AS VARCHAR), '\N') AS DOUBLE) AS fastestLapSpeed, statusId
  FROM results
),
e AS (SELECT f.driverId, f.raceId, max(CASE WHEN f.position IS NOT NULL AND f.positionOrder = 1 THEN 1 ELSE 0 END) AS win
        FROM s_results f GROUP BY f.driverId, f.raceId),
o AS (SELECT e.*, r.date, sum(1 - win) OVER (PARTITION BY e.driverId ORDER BY r.date, e.raceId ROWS UNBOUNDED PRECEDING) AS breaks
        FROM e JOIN races r ON e.raceId = r.raceId),
runs AS (SELECT driverId, breaks, count(*) AS run FROM o WHERE win = 1 GROUP BY driverId, breaks)
SELECT driverId, max(run) AS longest_streak FROM runs GROUP BY driverId
