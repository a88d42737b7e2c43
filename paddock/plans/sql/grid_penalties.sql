-- Results whose grid differs from the qualifying position.
WITH s_results AS (
SELECT resultId, raceId, driverId, constructorId, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, CAST(trunc(TRY_CAST(NULLIF(CAST(grid AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS grid,
       CAST(trunc(TRY_CAST(NULLIF(CAST(position AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
       NULLIF(time, '\N') AS time, CAST(trunc(TRY_CAST(NULLIF(CAST(milliseconds AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS milliseconds, CAST(trunc(TRY_CAST(NULLIF(CAST(fastestLap AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS fastestLap,
       CAST(trunc(TRY_CAST(NULLIF(CAST(rank AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime, TRY_CAST(NULLIF(CAST(fastestLapSpeed AS VARCHAR), '\N') AS DOUBLE) AS fastestLapSpeed, statusId
  FROM results
)
SELECT r.resultId, q.qualifyId, r.raceId, r.driverId, q.position AS qualifying_position, r.grid,
       r.grid - q.position AS places
  FROM s_results r JOIN qualifying q ON r.raceId = q.raceId AND r.driverId = q.driverId
 WHERE r.grid IS NOT NULL AND q.position IS NOT NULL AND r.grid <> q.position
