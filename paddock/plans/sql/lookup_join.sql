-- Results with the driver's display name.
WITH s_results AS (
SELECT resultId, raceId, driverId, constructorId, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, CAST(trunc(TRY_CAST(NULLIF(CAST(grid AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS grid,
       CAST(trunc(TRY_CAST(NULLIF(CAST(position AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS position, NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps,
       NULLIF(time, '\N') AS time, CAST(trunc(TRY_CAST(NULLIF(CAST(milliseconds AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS milliseconds, CAST(trunc(TRY_CAST(NULLIF(CAST(fastestLap AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS fastestLap,
       CAST(trunc(TRY_CAST(NULLIF(CAST(rank AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime, TRY_CAST(NULLIF(CAST(fastestLapSpeed AS VARCHAR), '\N') AS DOUBLE) AS fastestLapSpeed, statusId
  FROM results
),
s_drivers AS (
SELECT driverId, NULLIF(driverRef, '\N') AS driverRef, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, NULLIF(code, '\N') AS code,
       NULLIF(forename, '\N') AS forename, NULLIF(surname, '\N') AS surname, dob, NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM drivers
)
SELECT r.resultId, r.driverId, r.positionOrder, d.forename || ' ' || d.surname AS driver
  FROM s_results r LEFT JOIN s_drivers d ON r.driverId = d.driverId
