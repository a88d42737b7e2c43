-- The greatest standings date.
WITH s_driver_standings AS (
SELECT driverStandingsId, raceId, driverId, points, position, NULLIF(positionText, '\N') AS positionText, wins FROM driver_standings
),
s_races AS (
SELECT raceId, year, round, circuitId, NULLIF(name, '\N') AS name, date, NULLIF(time, '\N') AS time, NULLIF(url, '\N') AS url,
       CAST(TRY_STRPTIME(NULLIF(fp1_date, '\N'), '%Y-%m-%d') AS DATE) AS fp1_date, NULLIF(fp1_time, '\N') AS fp1_time,
       CAST(TRY_STRPTIME(NULLIF(fp2_date, '\N'), '%Y-%m-%d') AS DATE) AS fp2_date, NULLIF(fp2_time, '\N') AS fp2_time,
       CAST(TRY_STRPTIME(NULLIF(fp3_date, '\N'), '%Y-%m-%d') AS DATE) AS fp3_date, NULLIF(fp3_time, '\N') AS fp3_time,
       CAST(TRY_STRPTIME(NULLIF(quali_date, '\N'), '%Y-%m-%d') AS DATE) AS quali_date, NULLIF(quali_time, '\N') AS quali_time,
       CAST(TRY_STRPTIME(NULLIF(sprint_date, '\N'), '%Y-%m-%d') AS DATE) AS sprint_date, NULLIF(sprint_time, '\N') AS sprint_time
  FROM races
),
s_drivers AS (
SELECT driverId, NULLIF(driverRef, '\N') AS driverRef, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, NULLIF(code, '\N') AS code,
       NULLIF(forename, '\N') AS forename, NULLIF(surname, '\N') AS surname, dob, NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM drivers
),
g_driver_standings AS (
SELECT f.driverStandingsId, f.points, f.position, f.wins, r.name AS race, r.year, r.date,
       d.forename || ' ' || d.surname AS driver
  FROM s_driver_standings f
  LEFT JOIN s_races r ON f.raceId = r.raceId
  LEFT JOIN s_drivers d ON f.driverId = d.driverId
)
SELECT max(date) AS date FROM g_driver_standings
