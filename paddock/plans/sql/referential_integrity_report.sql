-- Orphan rows per foreign key.
SELECT 'results' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM results
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM results
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows FROM results
UNION ALL
SELECT 'results' AS table_name, 'statusId' AS column_name, count(*) FILTER (WHERE statusId IS NULL OR statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_rows FROM results
UNION ALL
SELECT 'sprint_results' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows FROM sprint_results
UNION ALL
SELECT 'sprint_results' AS table_name, 'statusId' AS column_name, count(*) FILTER (WHERE statusId IS NULL OR statusId NOT IN (SELECT statusId FROM statuses WHERE statusId IS NOT NULL)) AS orphan_rows FROM sprint_results
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows FROM qualifying
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM lap_times
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM pit_stops
UNION ALL
SELECT 'driver_standings' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM driver_standings
UNION ALL
SELECT 'driver_standings' AS table_name, 'driverId' AS column_name, count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS orphan_rows FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, 'raceId' AS column_name, count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS orphan_rows FROM constructor_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, 'constructorId' AS column_name, count(*) FILTER (WHERE constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS orphan_rows FROM constructor_standings
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, count(*) FILTER (WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)) AS orphan_rows FROM races
