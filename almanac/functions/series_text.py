"""Parsing of series CSV files: the header ``DATE,<series id>``, followed by lines like ``2021-03-01,412.5``.

Files are UTF-8, with an optional byte-order mark and LF or CRLF line endings. Fields are not trimmed or
unquoted. An empty value or a single '.' marks a missing value for that month.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.functions.arrays import bind_once

DATE_LENGTH = len("yyyy-MM-dd")
MONTH_LENGTH = len("yyyy-MM")

# Valid Gregorian calendar dates from year 1 onward.
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE = rf"(?:(?!0000)\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})|{_LEAP_DAY})"
# Numbers that fit in decimal(18,4) without rounding.
_NUMBER = r"-?\d{1,14}(?:\.\d{1,4})?"


@dataclass(frozen=True)
class CsvLayout:
    """A source's two column names and its null tokens. All are matched exactly."""

    date_column: str = "DATE"
    value_column: str | None = None
    """If set, a header that names a different series is invalid."""
    null_tokens: Sequence[str] = ("", ".")

    @property
    def header_pattern(self) -> str:
        series_id = (
            "[^,]*?" if self.value_column is None else re.escape(self.value_column)
        )
        return rf"\A\uFEFF?{re.escape(self.date_column)},({series_id})\r?\z"

    @property
    def value_pattern(self) -> str:
        return "(?:" + "|".join([_NUMBER, *map(re.escape, self.null_tokens)]) + ")"


_OBSERVATION_LINE_PATTERN = rf"\n(({_DATE}),{CsvLayout().value_pattern})\r?(?=\n|\z)"


def decode_utf8(content: Column | str = "content") -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    data = F.col(content) if isinstance(content, str) else content
    return F.try_validate_utf8(data.cast("string"))


def header_series_id(text: Column | str, layout: CsvLayout = CsvLayout()) -> Column:
    """Extract the series id from the header, or null if the file doesn't start with a valid header."""
    return F.nullif(
        F.regexp_extract(F.substring_index(text, "\n", 1), layout.header_pattern, 1),
        F.lit(""),
    )


def split_lines(text: Column | str) -> Column:
    """Split the text into lines without line endings. The last element is always empty."""
    return F.split(
        F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def count_data_lines(text: Column | str) -> Column:
    """Count the non-empty lines after the header, including malformed ones."""
    return F.regexp_count(text, F.lit(r"\n(?!\r?(?:\n|\z))"))


def is_observation(line: Column, layout: CsvLayout = CsvLayout()) -> Column:
    """Check whether the line consists of a valid date, a comma and a number or null token."""
    return line.rlike(rf"\A{_DATE},{layout.value_pattern}\z")


def observation_date(line: Column) -> Column:
    """Parse the date of a line that passes ``is_observation``."""
    return F.substring(line, 1, DATE_LENGTH).try_cast("date")


def observation_value(line: Column) -> Column:
    """Parse the value of a line that passes ``is_observation``, or return null if it is missing."""
    return F.substring_index(line, ",", -1).try_cast("decimal(18,4)")


def has_value(line: Column, layout: CsvLayout = CsvLayout()) -> Column:
    """Check whether a line that passes ``is_observation`` has a value. Null tokens can be numeric, e.g. -999."""
    return ~F.substr(line, F.lit(DATE_LENGTH + 2)).isin(list(layout.null_tokens))


def has_observation(text: Column) -> Column:
    """Check whether the file has at least one well-formed data line."""
    return text.rlike(_OBSERVATION_LINE_PATTERN)


def observation_lines(text: Column | str) -> Column:
    """Extract the file's well-formed data lines, in order."""
    return F.regexp_extract_all(text, F.lit(_OBSERVATION_LINE_PATTERN), 1)


def observed_dates(text: Column | str) -> Column:
    """Extract the distinct dates of the file's well-formed data lines, as strings."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(_OBSERVATION_LINE_PATTERN), 2)
    )


def last_line_per_date(lines: Column) -> Column:
    """Deduplicate ``observation_lines`` by date, keeping the last line for each date."""
    dates = F.transform(lines, lambda line: F.substring(line, 1, DATE_LENGTH))
    indexed_lines = F.transform(
        lines,
        lambda line, index: F.struct(
            F.substring(line, 1, DATE_LENGTH).alias("day"), index, line.alias("line")
        ),
    )

    def keep_last_per_date(sorted_lines: Column) -> Column:
        return F.filter(
            sorted_lines,
            lambda entry, index: ~entry["day"].eqNullSafe(
                F.get(sorted_lines, index + 1)["day"]
            ),
        )

    deduplicated = bind_once(F.sort_array(indexed_lines), keep_last_per_date)["line"]
    return F.when(
        F.array_size(F.array_distinct(dates)) < F.array_size(lines), deduplicated
    ).otherwise(lines)
