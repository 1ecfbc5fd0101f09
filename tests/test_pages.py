"""Cells of web-page tables, on made-up pages."""

from __future__ import annotations

from ledgercast.sources.pages import table_cells


def test_cells_without_end_tags():
    page = "<table><tr><td>a<td>b<tr><th>c</th><td> d  e </table>"
    assert table_cells(page, 0) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "d e")]


def test_cell_around_a_nested_table():
    page = "<table><tr><td>a<table><tr><td>x</td></tr></table>b</td><td>c</td></tr></table>"
    assert table_cells(page, 0) == [(1, 1, "ab"), (1, 2, "c")]
    assert table_cells(page, 1) == [(1, 1, "x")]


def test_unclosed_table_and_missing_table():
    assert table_cells("<table><tr><td>a", 0) == [(1, 1, "a")]
    assert table_cells("<p>none</p>", 0) == []
