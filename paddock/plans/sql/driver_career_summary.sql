-- Career totals per driver with a race result.
WITH s_results AS (
SELECT resultId, raceId, driverId, constructorId, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, CAST(trunc(TRY_CAST(NULLIF(CAST(grid AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS grid,
       CAST(trunc(TRY_CAST(NULLIF(CAST(position AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
       NULLIF(time, '\N') AS time, CAST(trunc(TRY_CAST(NULLIF(CAST(milliseconds AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS milliseconds, CAST(trunc(TRY_CAST(NULLIF(CAST(fastestLap AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS fastestLap,
       CAST(trunc(TRY_CAST(NULLIF(CAST(rank AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime, TRY_CAST(NULLIF(CAST(fastestLapSpeed AS VARCHAR), '\N') AS DOUBLE) AS fastestLapSpeed, statusId
  FROM results
)
SELECT f.driverId, count(DISTINCT f.raceId) AS starts,
       count(*) FILTER (WHERE f.position IS NOT NULL AND f.positionOrder = 1) AS wins,
       count(*) FILTER (WHERE f.position IS NOT NULL AND f.positionOrder <= 3) AS podiums,
       sum(f.points) AS points, min(r.year) AS first_year, max(r.year) AS last_year
  FROM s_results f LEFT JOIN races r ON f.raceId = r.raceId
 GROUP BY f.driverId
