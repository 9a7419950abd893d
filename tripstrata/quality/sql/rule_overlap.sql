WITH rules (rule_label, rule_order) AS (
    VALUES ('PICKUP_FUERA_DEL_PERIODO', 1), ('DURACION_NO_POSITIVA', 2), ('DURACION_MAYOR_24H', 3),
           ('TOTAL_NEGATIVO', 4), ('TOTAL_ATIPICO', 5), ('DISTANCIA_ATIPICA', 6)
)
SELECT rule_label,
       rule_order,
       count(broken) AS rows_breaking,
       count(*) FILTER (broken[1] = rule_label) AS rows_first,
       count(*) FILTER (len(broken) = 1) AS rows_only
FROM rules LEFT JOIN (SELECT broken, unnest(broken) AS rule_label FROM $tested_trips) USING (rule_label)
GROUP BY ALL
