"""HTML squad-table extraction on made-up pages with known answers."""

from __future__ import annotations

from tabspark.plans.pages import queries as q
from tabspark.sources.html_tables import extract_tables, page_tables

# Made-up page: every case the extractor must handle.
PAGE = """<html><head><script>var t = '<table class="wikitable"><tr><td>x</td></tr></table>';</script></head>
<body>
<table class="wikitable"><tr><td>before any heading</td></tr></table>
<h2><span>Group A</span> <span>[<a href="#">edit</a>]</span></h2>
<!-- <table class="wikitable"><tr></tr></table> -->
<h3>  <span>Alpha  Team</span><span>[edit]</span></h3>
<TABLE CLASS="wikitable sortable"><TR><th>No</th></TR><tr><td>1</td></tr><tr><td>2
  <table class="wikitable-old"><tr><td>inner</td></tr></table></td></tr></TABLE>
<table class="sortable"><tr><td>not counted</td></tr></table>
<table class="big wikitable"><tr><td>a</td></tr>
  <tr><td><table class="wikitable"><tr><td>n1</td></tr><tr><td>n2</td></tr></table></td></tr>
</table>
<h3>Beta</h3>
<table class="wikitable"></table>
<table class="wikitable"><tr><th>only header</th></tr></table>
</body></html>"""


def test_page_tables_cover_the_cases():
    assert page_tables(PAGE) == [
        (1, "Alpha  Team", 3),   # 4 tr (one nested in a non-qualifying table) - 1
        (2, "Alpha  Team", 3),   # 2 own rows + 2 nested rows - 1
        (3, "Alpha  Team", 1),   # nested qualifying table
        (4, "Beta", -1),       # no rows
        (5, "Beta", 0),        # header row only
    ]


def test_heading_pieces_are_stripped_and_joined():
    html = "<h2> Group <b> B </b>[edit] x</h2><table class='wikitable'><tr></tr></table>"
    assert page_tables(html) == [(0, "GroupB x", 0)]


def test_extract_tables_on_spark(spark):
    pages = spark.createDataFrame(
        [(1, 2008, PAGE), (2, None, "<p>no tables</p>"), (3, 1999, "<h3>C</h3><table class='wikitable'><tr/></table>")],
        "page_id long, year int, html string")
    got = sorted(tuple(r) for r in extract_tables(pages).collect())
    assert got == [(1, 2008, 1, "Alpha  Team", 3), (1, 2008, 2, "Alpha  Team", 3), (1, 2008, 3, "Alpha  Team", 1),
                   (1, 2008, 4, "Beta", -1), (1, 2008, 5, "Beta", 0), (3, 1999, 0, "C", 0)]


def test_job_equals_per_page_loop(spark, tables_dir):
    got = sorted(tuple(r) for r in q.squad_table_extract(spark, tables_dir).collect())
    pages = spark.read.parquet(f"{tables_dir}/squad_pages.parquet").toPandas()
    want = sorted((int(p.page_id), None if p.year != p.year or p.year is None else int(p.year), i, h, n)
                  for p in pages.itertuples() for i, h, n in page_tables(p.html))
    assert got == want
    assert len(got) > 0


def test_heading_text_is_stripped_as_a_whole():
    page = '<h2> A < B </h2><table class="wikitable"></table><h2>C<!-- --> D</h2><table class="wikitable"></table>'
    assert page_tables(page) == [(0, "A < B", -1), (1, "CD", -1)]
