-- Every standard trip with the list of all the rules that it breaks, in rule order.
SELECT *, list_filter([
    if(strftime(pickup_datetime, '%Y-%m') != strftime(source_period, '%Y-%m'),
       'PICKUP_FUERA_DEL_PERIODO', NULL),
    if(dropoff_datetime <= pickup_datetime, 'DURACION_NO_POSITIVA', NULL),
    if(seconds > 86400, 'DURACION_MAYOR_24H', NULL),
    if(total_amount < 0, 'TOTAL_NEGATIVO', NULL),
    if(total_amount > 1000, 'TOTAL_ATIPICO', NULL),
    if(trip_distance_miles > 500, 'DISTANCIA_ATIPICA', NULL)
], lambda label: label IS NOT NULL) AS broken
FROM (
    SELECT *, CAST(floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)) AS BIGINT) AS seconds
    FROM $standard_trips
)
