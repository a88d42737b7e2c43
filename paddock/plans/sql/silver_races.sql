-- Silver form of the races source: missing token as NULL, text read as numbers or dates by column.
SELECT raceId, year, round, circuitId, NULLIF(name, '\N') AS name, date, NULLIF(time, '\N') AS time, NULLIF(url, '\N') AS url,
       CAST(TRY_STRPTIME(NULLIF(fp1_date, '\N'), '%Y-%m-%d') AS DATE) AS fp1_date, NULLIF(fp1_time, '\N') AS fp1_time,
       CAST(TRY_STRPTIME(NULLIF(fp2_date, '\N'), '%Y-%m-%d') AS DATE) AS fp2_date, NULLIF(fp2_time, '\N') AS fp2_time,
       CAST(TRY_STRPTIME(NULLIF(fp3_date, '\N'), '%Y-%m-%d') AS DATE) AS fp3_date, NULLIF(fp3_time, '\N') AS fp3_time,
       CAST(TRY_STRPTIME(NULLIF(quali_date, '\N'), '%Y-%m-%d') AS DATE) AS quali_date, NULLIF(quali_time, '\N') AS quali_time,
       CAST(TRY_STRPTIME(NULLIF(sprint_date, '\N'), '%Y-%m-%d') AS DATE) AS sprint_date, NULLIF(sprint_time, '\N') AS sprint_time
  FROM races
