"""Parsing helpers for uploaded meter files: unquoted CSV with a header row."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.layout import FLAT_COLUMNS, hourly_columns

# Patterns for valid cells, applied after trimming spaces.
METER_ID_PATTERN = r"[0-9]{1,18}(\.[0-9]*)?"
CODE_PATTERN = r"[0-9]{1,9}(\.[0-9]*)?"
MEASURE_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan)"


def is_full_match(cell: Column, pattern: str) -> Column:
    """Return whether the entire cell matches the pattern."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def strip_trailing_cr(line: Column | str) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated text on LF."""
    text = F.col(line) if isinstance(line, str) else line
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_cells(line: Column | str) -> Column:
    """Split a line on commas and trim spaces from each cell."""
    return F.transform(F.split(line, ","), lambda cell: F.trim(cell))


def parse_header(header: Column) -> dict[str, Column]:
    """Extract the header metadata needed to parse a file's data rows.

    ``n_cells`` is the number of header cells. ``positions`` holds the 1-based position of each
    meter-day column, and is null unless each appears exactly once, ignoring ASCII case.
    ``extra_columns`` lists the other non-label columns, sorted by name, with their first positions.
    """
    names = split_cells(
        F.translate(header, string.ascii_uppercase, string.ascii_lowercase)
    )
    required = F.split(F.lit(",".join(FLAT_COLUMNS)), ",")

    def find_required_positions(header_names: Column) -> Column:
        positions = F.transform(
            required, lambda name: F.array_position(header_names, name).cast("int")
        )
        n_matched = F.size(
            F.filter(header_names, lambda name: F.array_contains(required, name))
        )
        return F.when(
            ~F.array_contains(positions, 0) & (n_matched == len(FLAT_COLUMNS)),
            positions,
        )

    def find_extra_columns(header_names: Column) -> Column:
        def with_position(name: Column) -> Column:
            return F.struct(
                name.alias("name"), F.array_position(header_names, name).alias("at")
            )

        ignored = F.concat(required, F.lit(["", *hourly_columns("tload")]))
        return F.transform(
            F.sort_array(F.array_except(header_names, ignored)), with_position
        )

    # Passing the names as a lambda argument splits the header once instead of once per column.
    return {
        "n_cells": F.size(names),
        "positions": F.transform(F.array(names), find_required_positions)[0],
        "extra_columns": F.transform(F.array(names), find_extra_columns)[0],
    }
