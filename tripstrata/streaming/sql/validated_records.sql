SELECT if(broken = [], 'accepted', 'quarantine') AS destination,
       * EXCLUDE (trip_id, seconds, broken),
       broken[1] AS rejection_reason
FROM $tested_trips
