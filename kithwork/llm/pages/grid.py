"""Format table cells as aligned plain-text columns."""

import unicodedata
from collections import defaultdict
from typing import NamedTuple

COLUMN_SEPARATOR = " | "
# Wider tables are treated as page layout rather than data, and their cells are emitted unaligned in reading order.
MAX_ALIGNED_WIDTH = 240


class TableCell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


def display_width(line: str) -> int:
    """Return the width in a monospace font, counting wide characters as two columns and combining marks as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def format_table(rows: list[list[TableCell]]) -> list[str]:
    """Format a table as lines of text. Cells are never truncated."""
    positioned_rows = _place(rows)
    column_offsets = _compute_column_offsets(
        [cell for row in positioned_rows for cell in row]
    )
    should_align = max(column_offsets.values()) <= MAX_ALIGNED_WIDTH
    lines = []
    for row in positioned_rows:
        height = max((len(cell.lines) for _, cell in row), default=0)
        if should_align:
            lines += [
                _format_aligned_row(row, line_index, column_offsets)
                for line_index in range(height)
            ]
        elif height == 1:
            lines.append(
                COLUMN_SEPARATOR.join("".join(cell.lines) for _, cell in row).strip(" ")
            )
        else:
            lines += [line for _, cell in row for line in cell.lines]
    return lines


def _place(rows: list[list[TableCell]]) -> list[list[tuple[int, TableCell]]]:
    """Assign each cell its start column, skipping columns occupied by a rowspan from an earlier row."""
    positioned_rows, span_ends = [], {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            cells.append((column, cell))
            span_ends[column] = (row_index + cell.rows, column + cell.columns)
            column += cell.columns
        positioned_rows.append(cells)
    return positioned_rows


def _compute_column_offsets(cells: list[tuple[int, TableCell]]) -> dict[int, int]:
    """Compute each column's start offset, placing it just after the widest cell that ends before it."""
    widths_by_end_column = defaultdict(list)
    for column, cell in cells:
        widths_by_end_column[column + cell.columns].append(
            (column, max(map(display_width, cell.lines), default=0))
        )
    offsets, position = {0: 0}, 0
    for end_column in sorted(widths_by_end_column):
        position = offsets[end_column] = max(
            position,
            *(
                offsets[start_column] + width + len(COLUMN_SEPARATOR)
                for start_column, width in widths_by_end_column[end_column]
            )
        )
    return offsets


def _format_aligned_row(
    row: list[tuple[int, TableCell]], line_index: int, column_offsets: dict[int, int]
) -> str:
    line = ""
    for column, cell in row:
        if column:
            line += COLUMN_SEPARATOR.rjust(column_offsets[column] - display_width(line))
        line += "".join(cell.lines[line_index : line_index + 1])
    return line.rstrip(" ")
