-- Silver circuits without link and short-name columns.
WITH s_circuits AS (
SELECT circuitId, NULLIF(circuitRef, '\N') AS circuitRef, NULLIF(name, '\N') AS name, NULLIF(location, '\N') AS location,
       CASE WHEN lower(trim(NULLIF(country, '\N'), ' ')) IN ('usa', 'united states', 'u.s.', 'u.s.a', 'us', 'united states of america')
            THEN 'USA' ELSE NULLIF(country, '\N') END AS country,
       lat, lng, CAST(trunc(TRY_CAST(NULLIF(CAST(alt AS VARCHAR), '\N') AS DOUBLE)) AS INTEGER) AS alt, NULLIF(url, '\N') AS url
  FROM circuits
)
SELECT circuitId, name, location, country, lat, lng FROM s_circuits
