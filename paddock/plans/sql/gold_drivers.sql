-- Gold drivers: silver rows with ids replaced by labels.
WITH s_drivers AS (
SELECT driverId, NULLIF(driverRef, '\N') AS driverRef, CAST(trunc(TRY_CAST(NULLIF(CAST(number AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS number, NULLIF(code, '\N') AS code,
       NULLIF(forename, '\N') AS forename, NULLIF(surname, '\N') AS surname, dob, NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM drivers
)
SELECT driverId, number, dob, nationality, forename || ' ' || surname AS driver FROM s_drivers
