"""HTML population pages: the first table with a class token to a table of cells.

Spark has no HTML parser (``xpath`` rejects ordinary HTML such as ``&nbsp;``), so each
page is parsed by a small standard-library parser inside ``mapInPandas``: Arrow
batches of pages in, grid cells with their column's name out. Everything after that
(pivoting to columns, typing) is built-in DataFrame work.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets

CELL_SCHEMA = (
    "fetch_id bigint, row_idx int, col_idx int, is_header boolean, text string, "
    "row_no int, header string, column_name string, body_rows int"
)
CELL_COLUMNS = [field.split()[0] for field in CELL_SCHEMA.split(", ")]
_SPACES = re.compile(r"\s+")

# As browsers do, a cell spans at most this many columns; rows end with the table.
MOST_COLUMNS = 1000


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n > 0 else 1


class _TableParser(HTMLParser):
    """Collects the rows of the first table whose class list holds ``css_class``."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.state = "searching"  # searching -> inside -> done
        self.depth = 0  # table nesting depth inside the chosen table
        self.section = "body"
        self.rows: list[tuple[str, list[dict]]] = []
        self.row: list[dict] | None = None
        self.cell: dict | None = None
        self.skip = 0  # inside <style> or <script>

    def handle_starttag(self, tag, attrs):
        if self.state == "done":
            return
        a = dict(attrs)
        if tag in ("style", "script"):
            self.skip += 1
            return
        if self.state == "searching":
            if tag == "table" and self.css_class in (a.get("class") or "").split():
                self.state, self.depth = "inside", 1
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth > 1:
            if tag == "br" and self.cell is not None:
                self.cell["parts"].append(" ")
            return
        if tag in ("thead", "tbody", "tfoot"):
            self.section = {"thead": "head", "tbody": "body", "tfoot": "foot"}[tag]
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            if self.row is None:
                self.row = []
            self._close_cell()
            self.cell = {
                "th": tag == "th",
                "rowspan": _span(a.get("rowspan", 1)),
                "colspan": min(_span(a.get("colspan", 1)), MOST_COLUMNS),
                "parts": [],
            }
        elif tag == "br" and self.cell is not None:
            self.cell["parts"].append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag == "br" and self.state == "inside" and self.cell is not None:
            self.cell["parts"].append(" ")

    def handle_endtag(self, tag):
        if self.state != "inside":
            if tag in ("style", "script") and self.skip:
                self.skip -= 1
            return
        if tag in ("style", "script"):
            self.skip = max(0, self.skip - 1)
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state = "done"
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = "body"

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None and not self.skip:
            self.cell["parts"].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.cell["text"] = _SPACES.sub(" ", "".join(self.cell.pop("parts"))).strip()
            self.row.append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append((self.section, self.row))
        self.row = None


def column_names(heads: list[dict[int, str]], columns: list[int]) -> dict[int, str]:
    """A name for each column from the header rows' texts, top to bottom.

    Header rows without text don't count. A blank or absent header reads ``Unnamed: i``
    (``Unnamed: i_level_k`` with several header rows), and a repeated name gets ``.1``,
    ``.2`` and so on. Without header rows a column's name is its number.
    """
    heads = [row for row in heads if any(row.values())]
    if not heads:
        return {i: str(i) for i in columns}
    level = (lambda k: f"_level_{k}") if len(heads) > 1 else (lambda k: "")
    names = {i: " ".join(row.get(i) or f"Unnamed: {i}{level(k)}" for k, row in enumerate(heads)) for i in columns}
    used, repeats = set(names.values()), {}
    for i, name in names.items():
        if name in repeats:
            while f"{name}.{repeats[name]}" in used:
                repeats[name] += 1
            names[i] = f"{name}.{repeats[name]}"
            used.add(names[i])
        else:
            repeats[name] = 1
    return names


def table_cells(html: str, css_class: str = presets.TABLE_CLASS) -> list[tuple[int, int, bool, str]]:
    """Grid cells (row_idx, col_idx, is_header, text) of the first table with the class."""
    return table_grid(html, css_class)[1]


def table_grid(html: str, css_class: str = presets.TABLE_CLASS) -> tuple[int, list[tuple[int, int, bool, str]]]:
    """The number of header rows and the grid cells of the first table with the class.

    Rows run header, body, footer. A cell with rowspan or colspan fills every position
    it covers; short rows are not padded. Header rows are the thead rows, or else the
    leading rows made of th cells only.
    """
    parser = _TableParser(css_class)
    parser.feed(html)
    parser.close()
    if parser.state == "searching":
        return 0, []
    if parser.state == "inside":
        parser._close_row()
    head = [r for s, r in parser.rows if s == "head"]
    body = [r for s, r in parser.rows if s == "body"]
    foot = [r for s, r in parser.rows if s == "foot"]
    if head:
        n_header = len(head)
    else:
        n_header = 0
        for r in body:
            if r and all(c["th"] for c in r):
                n_header += 1
            else:
                break
    ordered = head + body + foot
    out = []
    pending: dict[int, dict[int, str]] = {}
    for r_idx, cells in enumerate(ordered):
        is_header = r_idx < n_header
        filled = pending.pop(r_idx, {})
        col = 0
        for cell in cells:
            while col in filled:
                col += 1
            for dc in range(cell["colspan"]):
                filled[col + dc] = cell["text"]
                for below in range(r_idx + 1, min(r_idx + cell["rowspan"], len(ordered))):
                    pending.setdefault(below, {})[col + dc] = cell["text"]
            col += cell["colspan"]
        for c in sorted(filled):
            out.append((r_idx, c, is_header, filled[c]))
    return n_header, out


def _cells_of_batches(batches, css_class: str):
    for pdf in batches:
        rows = []
        for fid, html in zip(pdf["fetch_id"], pdf["html"]):
            if html is None:
                continue
            n_header, cells = table_grid(html, css_class)
            heads = [{} for _ in range(n_header)]
            for r, c, is_header, text in cells:
                if is_header:
                    heads[r][c] = text
            columns = sorted({c for _, c, _, _ in cells})
            names = column_names(heads, columns)
            flat = {c: " ".join(row[c] for row in heads if c in row).strip(" ") for c in columns}
            n_body = len({r for r, _, is_header, _ in cells if not is_header})
            rows += [(fid, *cell, cell[0] - n_header, flat[cell[1]], names[cell[1]], n_body) for cell in cells]
        yield pd.DataFrame(rows, columns=CELL_COLUMNS)


def html_cells(pages: DataFrame, text_col: str = "body_text", css_class: str = presets.TABLE_CLASS) -> DataFrame:
    """Cells of the first ``css_class`` table of every page.

    Input rows carry ``fetch_id`` and the decoded page; pages without such a table give
    no rows. Beside its place and text, a cell has ``row_no`` (its row among body rows,
    negative in header rows), ``header`` (the column's header texts joined by a space),
    ``column_name`` (see ``column_names``) and ``body_rows`` (the table's body rows).
    """
    src = pages.select(F.col("fetch_id").cast("bigint"), F.col(text_col).alias("html"))
    return src.mapInPandas(lambda it: _cells_of_batches(it, css_class), CELL_SCHEMA)


def pivot_columns(cells: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Body cells to one row per (fetch_id, row_no) with a column per mapped header."""
    aggs = [F.max(F.when(F.col("header") == h, F.col("text"))).alias(name) for h, name in mapping.items()]
    return cells.where(~F.col("is_header") & F.col("header").isin(*mapping)).groupBy("fetch_id", "row_no").agg(*aggs)
