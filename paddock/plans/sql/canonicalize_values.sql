-- Circuit country raw and cleaned.
SELECT circuitId, country AS raw_country,
       CASE WHEN lower(trim(country, ' ')) IN ('usa', 'united states', 'u.s.', 'u.s.a', 'us', 'united states of america')
            THEN 'USA' ELSE country END AS country
  FROM circuits
