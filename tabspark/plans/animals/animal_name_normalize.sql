-- Animal records with names reduced to ASCII letters and digits.
SELECT regexp_replace(animalname, '[^A-Za-z0-9]', '', 'g') AS animalname,
       hair, feathers, eggs, milk, airborne, aquatic, predator, toothed, backbone, breathes,
       venomous, fins, legs, tail, domestic, catsize, class_type
FROM zoo_animals
