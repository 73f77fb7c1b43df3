"""Parse the header and first data row of RFC 4180 CSV text.

Uses regular expressions because `from_csv` needs the column count up front and tolerates stray quotes. The
patterns never backtrack, so even a long error page is processed in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n|\z))*+)'
_ROW_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n)'
_ROW = rf"{_ROW_WITHOUT_QUOTES}|(?!\r?\z){_CELL}(?:,{_CELL})*+"
_LINE_BREAK = r"(?:\r?\n)"


def extract_header_and_first_row(text: Column) -> Column:
    """Return the header and first data row, skipping empty lines; empty if either is missing or has a stray quote."""
    row_pattern = rf"{_LINE_BREAK}*+({_ROW})(?:{_LINE_BREAK}|\r?\z)"
    return F.regexp_extract_all(
        F.regexp_extract(text, rf"\A{row_pattern}{row_pattern}", 0),
        F.lit(rf"\G{row_pattern}"),
        1,
    )


def split_cells(row: Column) -> Column:
    """Split a well-formed row into unquoted cells, normalizing embedded line breaks to LF."""
    raw_cells = F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )
    return F.when(row.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(row, ",")
    )


def get_cell_by_name(reversed_header: Column, row: Column, name: str) -> Column:
    """Return the cell of `row` in the last column called `name`, or null if there is no such column."""
    position_from_end = F.array_position(reversed_header, name).cast("int")
    return F.get(row, F.size(row) - position_from_end)


def _unquote(cell: Column) -> Column:
    return F.regexp_replace(cell, r'\A"|"\z|"(")|\r(?=\n)', "$1")
