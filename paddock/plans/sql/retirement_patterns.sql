-- Combinations of traits that retirements have in common.
WITH t AS (SELECT f.constructorId AS a, r.circuitId AS b, CAST(ceil(TRY_CAST(TRY_CAST(NULLIF(CAST(f.grid AS VARCHAR), '\N') AS DOUBLE) AS INTEGER) / 5) AS INTEGER) AS c, f.statusId AS d
             FROM results f JOIN races r USING (raceId) WHERE TRY_CAST(NULLIF(CAST(f.position AS VARCHAR), '\N') AS DOUBLE) IS NULL),
n AS (SELECT count(*) AS n FROM t),
g AS (SELECT a, b, c, d, count(*) AS k, (a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT AS size, 4 - (grouping(a) + grouping(b) + grouping(c) + grouping(d)) AS want
        FROM t GROUP BY CUBE (a, b, c, d))
SELECT a AS constructorId, b AS circuitId, c AS grid_zone, d AS statusId, k AS retirements,
       k / (n.n * CASE WHEN g.a IS NULL THEN 1 ELSE (SELECT count(*) FROM t WHERE t.a = g.a) / n.n END * CASE WHEN g.b IS NULL THEN 1 ELSE (SELECT count(*) FROM t WHERE t.b = g.b) / n.n END
            * CASE WHEN g.c IS NULL THEN 1 ELSE (SELECT count(*) FROM t WHERE t.c = g.c) / n.n END * CASE WHEN g.d IS NULL THEN 1 ELSE (SELECT count(*) FROM t WHERE t.d = g.d) / n.n END) AS lift
  FROM g, n WHERE size = want AND size >= 2 AND k >= 3 AND k >= 0.01 * n.n
