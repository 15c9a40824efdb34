"""Squad tables from stored HTML pages.

Each page is parsed once with the standard library's ``html.parser`` inside a
``mapInPandas`` task, so pages are processed where they are stored, batch by
batch, with no shuffle. For every ``table`` whose class attribute has the
wanted token (nested tables included) a row records the nearest ``h2``/``h3``
that starts before it and the number of ``tr`` elements inside it minus one.
Markup inside ``script``/``style`` or comments is text, never tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from tabspark.workers import ship_by_value

HEADINGS = ("h2", "h3")
EDIT_MARK = "[edit]"
TABLE_CLASS = "wikitable"

ROW_SCHEMA = "page_id bigint, year int, table_idx int, heading string, n_rows int"

ship_by_value(__name__)


class _Heading:
    __slots__ = ("pieces",)

    def __init__(self) -> None:
        self.pieces: list[str] = []

    def text(self) -> str:
        return "".join(self.pieces).replace(EDIT_MARK, "")


class _TableScanner(HTMLParser):
    """Collects (heading, tr count) of the qualifying tables of one page, in document order."""

    def __init__(self, css_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.tables: list[list] = []        # [heading or None, tr count]
        self.open_tables: list[list | None] = []
        self.open_headings: list[_Heading] = []
        self.last_heading: _Heading | None = None
        self.text: list[str] = []           # parts of the text since the last tag or comment

    def _qualifies(self, attrs) -> bool:
        for name, value in attrs:
            if name == "class" and value and self.css_class in value.split():
                return True
        return False

    def end_text(self) -> None:
        """Add the text since the last tag or comment to the open headings, as one piece."""
        piece = "".join(self.text).strip()
        self.text.clear()
        if piece:
            for heading in self.open_headings:
                heading.pieces.append(piece)

    def close(self) -> None:
        super().close()
        self.end_text()

    def handle_comment(self, data):
        self.end_text()

    def handle_starttag(self, tag, attrs):
        self.end_text()
        if tag in HEADINGS:
            heading = _Heading()
            self.open_headings.append(heading)
            self.last_heading = heading
        elif tag == "table":
            entry = None
            if self._qualifies(attrs):
                entry = [self.last_heading, 0]
                self.tables.append(entry)
            self.open_tables.append(entry)
        elif tag == "tr":
            for entry in self.open_tables:
                if entry is not None:
                    entry[1] += 1

    def handle_startendtag(self, tag, attrs):
        self.end_text()
        if tag == "table":
            if self._qualifies(attrs):
                self.tables.append([self.last_heading, 0])
        else:
            self.handle_starttag(tag, attrs)
            if tag in HEADINGS:
                self.open_headings.pop()

    def handle_endtag(self, tag):
        self.end_text()
        if tag in HEADINGS and self.open_headings:
            self.open_headings.pop()
        elif tag == "table" and self.open_tables:
            self.open_tables.pop()

    def handle_data(self, data):
        self.text.append(data)


def page_tables(html: str, css_class: str = TABLE_CLASS) -> list[tuple[int, str, int]]:
    """``(table_idx, heading, n_rows)`` of one page; tables without an earlier heading
    are skipped but keep their index."""
    scanner = _TableScanner(css_class)
    scanner.feed(html or "")
    scanner.close()
    return [(idx, heading.text(), count - 1)
            for idx, (heading, count) in enumerate(scanner.tables) if heading is not None]


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Deal pages out by id, stored or arriving ones, as parsing costs far more than moving them."""
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")


def extract_tables(pages: DataFrame, css_class: str = TABLE_CLASS) -> DataFrame:
    """One row per qualifying table of every page: page_id, year, table_idx, heading, n_rows."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"page_id": [], "year": [], "table_idx": [], "heading": [], "n_rows": []}
            for page_id, year, html in zip(batch["page_id"], batch["year"], batch["html"]):
                for idx, heading, n_rows in page_tables(html, css_class):
                    out["page_id"].append(page_id)
                    out["year"].append(None if pd.isna(year) else int(year))
                    out["table_idx"].append(idx)
                    out["heading"].append(heading)
                    out["n_rows"].append(n_rows)
            yield pd.DataFrame({
                "page_id": pd.Series(out["page_id"], dtype="int64"),
                "year": pd.Series(out["year"], dtype="Int32"),
                "table_idx": pd.Series(out["table_idx"], dtype="int32"),
                "heading": pd.Series(out["heading"], dtype="object"),
                "n_rows": pd.Series(out["n_rows"], dtype="int32"),
            })

    return spread_for_parsing(pages.select("page_id", "year", "html")).mapInPandas(scan, ROW_SCHEMA)
