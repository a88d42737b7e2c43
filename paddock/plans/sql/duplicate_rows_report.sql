-- Rows and distinct rows per source table.
SELECT 'statuses' AS table_name, (SELECT count(*) FROM statuses) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM statuses)) AS distinct_rows
UNION ALL
SELECT 'circuits' AS table_name, (SELECT count(*) FROM circuits) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows
UNION ALL
SELECT 'constructors' AS table_name, (SELECT count(*) FROM constructors) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS distinct_rows
UNION ALL
SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows
UNION ALL
SELECT 'races' AS table_name, (SELECT count(*) FROM races) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows
UNION ALL
SELECT 'results' AS table_name, (SELECT count(*) FROM results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows
UNION ALL
SELECT 'sprint_results' AS table_name, (SELECT count(*) FROM sprint_results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sprint_results)) AS distinct_rows
UNION ALL
SELECT 'qualifying' AS table_name, (SELECT count(*) FROM qualifying) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS distinct_rows
UNION ALL
SELECT 'lap_times' AS table_name, (SELECT count(*) FROM lap_times) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinct_rows
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT count(*) FROM pit_stops) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows
UNION ALL
SELECT 'driver_standings' AS table_name, (SELECT count(*) FROM driver_standings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_standings)) AS distinct_rows
UNION ALL
SELECT 'constructor_standings' AS table_name, (SELECT count(*) FROM constructor_standings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM constructor_standings)) AS distinct_rows
