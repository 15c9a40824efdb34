"""Animal jobs against SQL, and made-up edge cases of JSON keys and CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabspark.operators import animals as ops
from tabspark.plans import reference_sql
from tabspark.plans.animals import queries as q
from tabspark.sources.files import read_csv, write_csv
from tests.oracle import assert_same

JOBS = [
    "animal_name_normalize",
    "animal_metadata_canonicalize",
    "animal_metadata_key_inventory",
    "animal_profiles",
    "class_trait_summary",
    "animal_class_review",
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, tables_dir, job):
    df = getattr(q, job)(spark, tables_dir)
    assert_same(df, reference_sql("animals", job), tables_dir)


def test_aliases_priority_and_invalid_documents(spark):
    # Made-up metadata documents covering every alias and the broken cases.
    docs = [
        (1, '{"animal_name": "Ant", "habitats": "soil", "habitat": "nest", "status": "ok"}'),
        (2, '{"diet_type": "leaves", "diet": null, "conservation": " rare", "animal_name": "x"}'),
        (3, '{"animal_name": "cut off", "habitat": "de'),
        (4, '[1, 2]'),
        (5, '{}'),
    ]
    df = spark.createDataFrame(docs, "record_id long, doc string")
    got = {r.record_id: r for r in ops.canonicalize(df).collect()}
    assert sorted(got) == [1, 2, 5]
    assert (got[1].habitat_type, got[1].conservation_type) == ("nest", "ok")
    assert (got[2].diet, got[2].conservation_type) == ("leaves", " rare")
    assert got[5].animal_name is None
    assert sorted(r.record_id for r in ops.invalid_documents(df).collect()) == [3, 4]


def test_csv_round_trip_keeps_quotes_padding_and_empties(spark):
    rows = [("a \"quoted\", name", 1), ("  padded  ", 2), ("", 3), (None, 4), ("line\nbreak", 5)]
    df = spark.createDataFrame(rows, "name string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="tabspark-csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, "name string, n int", multiline=True)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_only_whole_json_objects_are_valid(spark):
    docs = {'{"animal_name":"x"}': True, ' {"a":{"b":[1]}} ': True, "{}": True, "{'animal_name':'x'}": False,
            '{"animal_name":"x"} trailing': False, '{"a":1},{"b":2}': False, '{"a":1': False, "[1]": False, "": False}
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert {r.doc: r.ok for r in df.select("doc", ops.is_json_object(df.doc).alias("ok")).collect()} == docs


def test_values_stay_as_written_and_invalid_documents_add_no_keys(spark):
    # Made-up metadata documents whose values a JSON parser would write differently.
    docs = [(1, '{"animal_name": 1.50, "habitat":{"x" : 1,\n "y":[1e2]}, "diet": "a\\u00e9\\n"}'), (2, '{"b":1} trailing'), (3, "{'c':1}"), (4, '{"d":1}{"e":2}'), (None, '{"diet_type":-0.0}')]
    df = spark.createDataFrame(docs, "record_id long, doc string")
    got = sorted(map(tuple, ops.canonicalize(df).collect()), key=str)
    assert got == [(1, "1.50", '{"x" : 1,\n "y":[1e2]}', None, "aé\n"), (None, None, None, None, "-0.0")]
    assert {r.key_name for r in ops.key_inventory(df).collect()} == {"animal_name", "habitat", "diet", "diet_type"}


def test_profile_of_untyped_files(spark, tmp_path):
    # Made-up exports: quoted line breaks, padding and a record that lacks most keys.
    (tmp_path / "a.csv").write_text('name,legs,Note\nOwl,2,\n"owl ",2,"two\nlines"\nOwl,,""\n')
    (tmp_path / "none.csv").write_text("x,y\n")
    (tmp_path / "j").mkdir()
    (tmp_path / "j" / "1.json").write_text('[{"k": 1.0, "K": "", "k": 1.00}, {"k": "1.00", "n": null},\n {}]')
    (tmp_path / "j" / "2.json").write_text('[{"k": {"a": [1]}}]')
    found = q.profile_files(spark, {"a": str(tmp_path / "a.csv"), "none": str(tmp_path / "none.csv")}, {"j": str(tmp_path / "j")})
    assert sorted(map(tuple, found.collect())) == [
        ("a", "Note", 3, 1, 1), ("a", "legs", 3, 2, 1), ("a", "name", 3, 3, 2),
        ("j", "K", 4, 0, 0), ("j", "k", 4, 3, 2), ("j", "n", 4, 0, 0), ("none", "x", 0, 0, 0), ("none", "y", 0, 0, 0)]


def test_class_review_of_odd_animals(spark):
    # Made-up animals: equally likely classes, missing traits, a class without known animals and none known at all.
    rows = [("a", 1, 0, 2), ("b", 1, 0, 1), ("none", None, None, None), ("c", 0, 4, 9), ("d", 1, None, 1), ("e", 1, None, 1), ("f", 1, 4, 3)]
    animals = spark.createDataFrame(rows, "animalname string, hair int, legs int, class_type int")
    classes = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "class_number int, class_type string")
    found = {r.animalname: (r.likely_class, r.likely_class_name, round(r.confidence, 6)) for r in ops.class_review(animals, classes, ["hair", "legs"]).collect()}
    # Known: b, d, e in class 1, a in 2, f in 3. hair has two values and so has legs.
    with_hair, no_legs, four_legs = [3 / 5 * 4 / 5, 1 / 5 * 2 / 3, 1 / 5 * 2 / 3], [2 / 3, 2 / 3, 1 / 3], [1 / 3, 1 / 3, 2 / 3]
    score = lambda *parts: round(max(p := [x * y for x, y in zip(*parts)]) / sum(p), 6)
    assert found == {
        "a": (1, "one", score(with_hair, no_legs)), "f": (1, "one", score(with_hair, four_legs)), "none": (1, "one", 0.6),
        "c": (3, "three", round((2 / 45) / (3 / 25 / 3 + 1 / 45 + 2 / 45), 6))}
    assert ops.class_review(animals.where("class_type = 9"), classes, ["hair", "legs"]).count() == 0
