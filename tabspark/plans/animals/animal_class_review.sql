-- Animals whose class is unknown or less likely than another, by the shares of their traits in every class.
WITH a AS (SELECT row_number() OVER () AS id, * FROM zoo_animals),
long AS (
    UNPIVOT (SELECT id, class_type, hair, feathers, eggs, milk, airborne, aquatic, predator, toothed, backbone, breathes,
                    venomous, fins, legs, tail, domestic, catsize FROM a)
    ON COLUMNS(* EXCLUDE (id, class_type)) INTO NAME trait VALUE v
),
known AS (SELECT class_number AS c, count(*) AS n FROM a JOIN animal_classes ON a.class_type = class_number GROUP BY 1),
k AS (SELECT trait, count(DISTINCT v) AS k FROM long GROUP BY 1),
n AS (SELECT trait, class_type AS c, count(*) AS n FROM long GROUP BY 1, 2),
m AS (SELECT trait, v, class_type AS c, count(*) AS m FROM long GROUP BY 1, 2, 3),
factors AS (
    SELECT long.id, known.c, product((coalesce(m.m, 0) + 1) / (coalesce(n.n, 0) + k.k)) AS f
    FROM long CROSS JOIN known JOIN k USING (trait)
    LEFT JOIN n ON n.trait = long.trait AND n.c = known.c
    LEFT JOIN m ON m.trait = long.trait AND m.c = known.c AND m.v = long.v
    GROUP BY 1, 2
),
scores AS (
    SELECT a.id, known.c, coalesce(f, 1) * known.n / (SELECT sum(n) FROM known) AS score
    FROM a CROSS JOIN known LEFT JOIN factors ON factors.id = a.id AND factors.c = known.c
),
likely AS (
    SELECT id, c, score / sum(score) OVER (PARTITION BY id) AS confidence, score >= max(score) OVER (PARTITION BY id) * (1 - 1e-9) AS best
    FROM scores QUALIFY best
)
SELECT a.animalname, a.class_type, l.c AS likely_class, ac.class_type AS likely_class_name, l.confidence
FROM a JOIN (SELECT * FROM likely QUALIFY row_number() OVER (PARTITION BY id ORDER BY c) = 1) l USING (id)
JOIN animal_classes ac ON ac.class_number = l.c
WHERE a.class_type IS DISTINCT FROM l.c
