"""CSV exports as they arrive: headers, missing-value marks, differing columns and absent files."""

from __future__ import annotations

import pytest

from tabspark.plans.seasons import queries as seasons
from tabspark.sources.files import read_exports
from tabspark.sources.tables import SCHEMAS


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


def test_squads_import(spark, tmp_path):
    path = write(tmp_path / "squads.csv", ''' Team,Players_Listed ,YEAR
"A, ""B"" \\ C",23,1998
NA,n/a,NULL
" NA ",22,2002
"\t \u00a0",,2006
"two\r
lines\u2603",20,2010
''')
    rows = sorted(map(tuple, seasons.import_squads(spark, path).collect()), key=str)
    assert rows == sorted([('A, "B" \\ C', 23, 1998), (None, None, None), ("NA", 22, 2002), ("", None, 2006), ("two\r\nlines\u2603", 20, 2010)], key=str)


def test_exports_without_line_breaks_in_fields_are_split(spark, tmp_path):
    path = write(tmp_path / "squads.csv", "team,players_listed,year\n" + "".join(f'"T, {i}",{i},2000\n' for i in range(5000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = (seasons.import_squads(spark, path, multiline=m) for m in (True, False))
        assert split.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect())) == sorted((f"T, {i}", i, 2000) for i in range(5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_equal_headers_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="same name"):
        read_exports(spark, [write(tmp_path / "a.csv", "team, Team\nx,y\n")], SCHEMAS["squad_lists"])


def test_etl_stacks_exports_and_goes_on_without_squads(spark, tmp_path):
    # Made-up matches: the second file lacks a column and corrects the first one's match 1.
    head = "match_id,loaded_at,year,home_team_name,away_team_name,home_team_goals,away_team_goals"
    first = write(tmp_path / "a.csv", f"{head},notes\n1,2020-01-01 00:00:00.000001,2018,A,B,0,0,x\n2,2020-01-01 00:00:00,2018,null,B,5,0,x\n")
    second = write(tmp_path / "b.csv", f"{head}\n1,2020-01-01 00:00:00.000002,2018,A,B,2,1\n")
    registry = write(tmp_path / "r.csv", "team,confederation,appearances\nA,UEFA,3\n")
    out = seasons.run_etl_from_exports(spark, [first, second], registry, str(tmp_path / "none.csv"), str(tmp_path / "out"))
    assert out.columns == seasons.ETL_COLUMNS
    assert sorted(map(tuple, out.collect()), key=str) == [
        (2018, "A", 2, 1, 1, 1, 1, 1.0, None, "UEFA", 3), (2018, "B", 1, 2, 1, -1, 0, 0.0, None, None, None)]
