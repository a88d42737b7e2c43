-- Driver display names.
SELECT driverId, forename || ' ' || surname AS driver FROM drivers
