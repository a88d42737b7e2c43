-- Gold races: silver rows with ids replaced by labels.
WITH s_races AS (
SELECT raceId, year, round, circuitId, NULLIF(name, '\N') AS name, date, NULLIF(time, '\N') AS time, NULLIF(url, '\N') AS url,
       CAST(TRY_STRPTIME(NULLIF(fp1_date, '\N'), '%Y-%m-%d') AS DATE) AS fp1_date, NULLIF(fp1_time, '\N') AS fp1_time,
       CAST(TRY_STRPTIME(NULLIF(fp2_date, '\N'), '%Y-%m-%d') AS DATE) AS fp2_date, NULLIF(fp2_time, '\N') AS fp2_time,
       CAST(TRY_STRPTIME(NULLIF(fp3_date, '\N'), '%Y-%m-%d') AS DATE) AS fp3_date, NULLIF(fp3_time, '\N') AS fp3_time,
       CAST(TRY_STRPTIME(NULLIF(quali_date, '\N'), '%Y-%m-%d') AS DATE) AS quali_date, NULLIF(quali_time, '\N') AS quali_time,
       CAST(TRY_STRPTIME(NULLIF(sprint_date, '\N'), '%Y-%m-%d') AS DATE) AS sprint_date, NULLIF(sprint_time, '\N') AS sprint_time
  FROM races
),
s_circuits AS (
SELECT circuitId, NULLIF(circuitRef, '\N') AS circuitRef, NULLIF(name, '\N') AS name, NULLIF(location, '\N') AS location,
       CASE WHEN lower(trim(NULLIF(country, '\N'), ' ')) IN ('usa', 'united states', 'u.s.', 'u.s.a', 'us', 'united states of america')
            THEN 'USA' ELSE NULLIF(country, '\N') END AS country,
       lat, lng, CAST(trunc(TRY_CAST(NULLIF(CAST(alt AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS alt, NULLIF(url, '\N') AS url
  FROM circuits
)
SELECT r.year, r.round, r.name, r.date, r.time, c.name AS circuit, c.country
  FROM s_races r LEFT JOIN s_circuits c ON r.circuitId = c.circuitId
