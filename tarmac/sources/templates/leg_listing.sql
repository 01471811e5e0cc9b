-- Late arrivals at the airport :hub, day by day with the longest delay first.
SELECT
    CAST(AIBT AS DATE) AS arrival_day,
    timestampdiff(MINUTE, SIBT, AIBT) AS minutes_late,
    DepartureAirport AS origin,
    ArrivalRunway AS runway,
    FlightLegUtcId AS leg_key
FROM legs
WHERE ActualArrivalAirport = :hub AND timestampdiff(MINUTE, SIBT, AIBT) >= :min_minutes
ORDER BY arrival_day, minutes_late DESC, leg_key
