"""Raw indicator web pages to table cells, and cells to indicator observations.

Pages are a column of HTML text. Each task parses its pages with the standard
library's ``html.parser`` and emits the cells of the requested table (by
position on the page) as rows; turning those rows into observations is then
plain column work: CPI pages hold a year-by-month grid, the GDP and prime-rate
pages hold a date column and a value column.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A grid header names a month (Jan, June, Sept, ...); yearly columns such as Dec-Dec do not match.
MONTH_HEADER = r"^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*\.?$"

CELL_SCHEMA = T.StructType([
    T.StructField("page_id", T.StringType()), T.StructField("table_index", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


class _Tables(HTMLParser):
    """Collects the text of every cell of every table, tables numbered in page order.

    A cell ends at its end tag or where the next cell, row or table end begins. A table inside a
    cell has its own cells; the outer cell goes on after it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self.open_tables: list[list[list[str]]] = []
        self.open_cells: list[list[str] | None] = []  # one for each open table

    def _end_cell(self) -> None:
        if self.open_cells and self.open_cells[-1] is not None:
            self.open_tables[-1][-1].append(" ".join("".join(self.open_cells[-1]).split()))
            self.open_cells[-1] = None

    def _end_table(self) -> None:
        self._end_cell()
        self.open_tables.pop()
        self.open_cells.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self.open_tables.append(self.tables[-1])
            self.open_cells.append(None)
        elif tag in ("tr", "td", "th") and self.open_tables:
            self._end_cell()
            if tag == "tr" or not self.open_tables[-1]:
                self.open_tables[-1].append([])
            if tag != "tr":
                self.open_cells[-1] = []

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr"):
            self._end_cell()
        elif tag == "table" and self.open_tables:
            self._end_table()

    def handle_data(self, data):
        if self.open_cells and self.open_cells[-1] is not None:
            self.open_cells[-1].append(data)

    def close(self):
        super().close()
        while self.open_tables:
            self._end_table()


def table_cells(html: str, index: int) -> list[tuple[int, int, str]]:
    """(row, column, text) of the ``index``-th table of a page, 1-based rows and columns."""
    p = _Tables()
    p.feed(html or "")
    p.close()
    if index >= len(p.tables):
        return []
    return [(r + 1, c + 1, text) for r, row in enumerate(p.tables[index]) for c, text in enumerate(row)]


def extract_tables(pages: DataFrame, index_col: str = "table_index") -> DataFrame:
    """Cells of the chosen table of each page; ``pages`` has ``page_id``, ``html`` and the
    table position in ``index_col``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for pid, html, idx in zip(pdf["page_id"], pdf["html"], pdf[index_col]):
                out.extend((str(pid), int(idx), r, c, t) for r, c, t in table_cells(html, int(idx)))
            yield pd.DataFrame(out, columns=CELL_SCHEMA.names)

    return pages.select("page_id", "html", F.col(index_col).cast("int").alias(index_col)).mapInPandas(run, CELL_SCHEMA)


def observations_from_cells(cells: DataFrame, indicator_of_page: DataFrame) -> DataFrame:
    """(indicator, observed, value) text rows from extracted cells.

    Pages of kind ``grid`` hold a year column and month columns named in the header
    row (the first row whose first cell reads ``Year``); pages of kind ``pairs`` hold a
    date and a value per row, headers and junk rows included, to be weeded out by the
    indicator parser.
    """
    c = cells.join(indicator_of_page, "page_id")
    pairs = c.filter(F.col("kind") == "pairs").groupBy("page_id", "indicator", "row_no").agg(
        F.max(F.when(F.col("col_no") == 1, F.col("text"))).alias("observed"),
        F.max(F.when(F.col("col_no") == 2, F.col("text"))).alias("value"),
    )
    grid = c.filter(F.col("kind") == "grid")
    header_row = grid.filter((F.col("col_no") == 1) & (F.lower("text") == "year")).groupBy("page_id").agg(
        F.min("row_no").alias("header_row")
    )
    g = grid.join(header_row, "page_id")
    heads = g.filter(F.col("row_no") == F.col("header_row")).select(
        "page_id", "col_no", F.col("text").alias("month_name")
    )
    years = g.filter((F.col("row_no") > F.col("header_row")) & (F.col("col_no") == 1)).select(
        "page_id", "row_no", F.col("text").alias("year")
    )
    body = g.filter((F.col("row_no") > F.col("header_row")) & (F.col("col_no") > 1)).join(
        heads, ["page_id", "col_no"]
    ).join(years, ["page_id", "row_no"])
    grid_obs = body.select(
        "page_id", "indicator", "row_no",
        F.concat_ws(" ", F.substring("month_name", 1, 3), F.col("year")).alias("observed"),
        F.col("text").alias("value"),
    ).filter(F.lower(F.trim("month_name")).rlike(MONTH_HEADER))
    out = pairs.unionByName(grid_obs)
    return out.filter(F.col("observed").isNotNull() & F.col("value").isNotNull()).select(
        "indicator", "observed", "value"
    )

