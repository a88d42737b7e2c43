-- Best well-formed M:SS.mmm session time per qualifying row.
WITH q AS (SELECT qualifyId, raceId, driverId, CASE WHEN regexp_matches(q1, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$') THEN CAST(CAST(regexp_extract(q1, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 3) AS BIGINT) AS INTEGER) END AS t1, CASE WHEN regexp_matches(q2, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$') THEN CAST(CAST(regexp_extract(q2, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 3) AS BIGINT) AS INTEGER) END AS t2, CASE WHEN regexp_matches(q3, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$') THEN CAST(CAST(regexp_extract(q3, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '^ *([0-9]+):([0-5][0-9])\.([0-9]{3}) *$', 3) AS BIGINT) AS INTEGER) END AS t3 FROM qualifying),
best AS (SELECT qualifyId, raceId, driverId, least(t1, t2, t3) AS best_ms,
                CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER) AS sessions FROM q)
SELECT * FROM best
