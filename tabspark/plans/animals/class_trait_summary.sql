-- Share of animals having each trait, per class.
WITH z AS (SELECT * FROM zoo_animals WHERE class_type IS NOT NULL),
s AS (
    SELECT class_type, 'hair' AS trait, count(*) AS n_animals, avg(hair) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'feathers' AS trait, count(*) AS n_animals, avg(feathers) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'eggs' AS trait, count(*) AS n_animals, avg(eggs) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'milk' AS trait, count(*) AS n_animals, avg(milk) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'airborne' AS trait, count(*) AS n_animals, avg(airborne) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'aquatic' AS trait, count(*) AS n_animals, avg(aquatic) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'predator' AS trait, count(*) AS n_animals, avg(predator) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'toothed' AS trait, count(*) AS n_animals, avg(toothed) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'backbone' AS trait, count(*) AS n_animals, avg(backbone) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'breathes' AS trait, count(*) AS n_animals, avg(breathes) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'venomous' AS trait, count(*) AS n_animals, avg(venomous) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'fins' AS trait, count(*) AS n_animals, avg(fins) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'tail' AS trait, count(*) AS n_animals, avg(tail) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'domestic' AS trait, count(*) AS n_animals, avg(domestic) AS share FROM z GROUP BY class_type
    UNION ALL SELECT class_type, 'catsize' AS trait, count(*) AS n_animals, avg(catsize) AS share FROM z GROUP BY class_type
)
SELECT s.class_type, c.class_type AS class_name, s.trait, s.n_animals, s.share
FROM s LEFT JOIN animal_classes c ON c.class_number = s.class_type
