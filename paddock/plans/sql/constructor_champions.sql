-- Leading constructor of each of the last 20 seasons.
WITH s_constructor_standings AS (
SELECT constructorStandingsId, raceId, constructorId, points, position, NULLIF(positionText, '\N') AS positionText, wins FROM constructor_standings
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
s_constructors AS (
SELECT constructorId, NULLIF(constructorRef, '\N') AS constructorRef, NULLIF(name, '\N') AS name,
       NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM constructors
),
g_constructor_standings AS (
SELECT f.constructorStandingsId, f.points, f.position, f.wins, r.name AS race, r.year, r.date,
       c.name AS constructor
  FROM s_constructor_standings f
  LEFT JOIN s_races r ON f.raceId = r.raceId
  LEFT JOIN s_constructors c ON f.constructorId = c.constructorId
),
span AS (SELECT * FROM g_constructor_standings
          WHERE year BETWEEN (SELECT max(year) FROM g_constructor_standings) - 19 AND (SELECT max(year) FROM g_constructor_standings)),
final AS (SELECT s.* FROM span s WHERE s.date = (SELECT max(date) FROM span s2 WHERE s2.year = s.year))
SELECT DISTINCT year, constructor AS constructorName, points, wins
  FROM final WHERE position = 1
 ORDER BY year DESC, constructorName NULLS FIRST, points, wins
