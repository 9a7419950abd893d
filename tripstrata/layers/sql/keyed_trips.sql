-- JSON spells doubles as Spark does, NaN and infinities included, except for very large and very
-- small ones. Those change the digits of a trip_id, but not which rows share one.
SELECT md5(array_to_string([UNPACK(coalesce(
           if(typeof(COLUMNS('^[^_]')) = 'DOUBLE',
              CAST(to_json(COLUMNS('^[^_]')) AS VARCHAR), CAST(COLUMNS('^[^_]') AS VARCHAR)),
           '_null_'))], '|')) AS trip_id,
       *
FROM $bronze_trips
