-- Runs of lap numbers whose median time is above 1.25 times the race's pace.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
field AS (SELECT raceId, lap, median(milliseconds) AS field_ms FROM dl GROUP BY ALL),
pace AS (SELECT raceId, median(field_ms) AS pace FROM field GROUP BY ALL),
slow AS (SELECT raceId, lap, field_ms - pace AS lost, lap - row_number() OVER (PARTITION BY raceId ORDER BY lap) AS run
           FROM field JOIN pace USING (raceId) WHERE field_ms > 1.25 * pace)
SELECT raceId, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, sum(lost) AS lost_ms
  FROM slow GROUP BY raceId, run
