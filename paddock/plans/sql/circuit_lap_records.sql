-- Fastest lap ever timed at each circuit.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
placed AS (SELECT r.circuitId, d.raceId, r.year, d.driverId, d.lap, d.milliseconds FROM dl d JOIN races r ON d.raceId = r.raceId)
SELECT * FROM placed p WHERE milliseconds = (SELECT min(milliseconds) FROM placed p2 WHERE p2.circuitId = p.circuitId)
