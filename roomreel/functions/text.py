"""Text normalization and formatting for matching and export."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_replace, replace, trim, when

# Matches any character outside the ranges allowed by XML 1.0.
_FORBIDDEN_IN_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def sanitize_xml_text(text: Column | str) -> Column:
    """Replace characters that are invalid in XML with the Unicode replacement character."""
    return regexp_replace(text, _FORBIDDEN_IN_XML, "\N{REPLACEMENT CHARACTER}")


def escape_xml_name(name: str) -> str:
    """Convert `name` to an XML element name using SQL/XML escaping, e.g. `a b` becomes `a_x0020_b`."""
    return (
        re.sub(r"^[\W\d]|[^\w.-]", lambda match: f"_x{ord(match[0]):04X}_", name) or "_"
    )


def format_float(number: Column) -> Column:
    """Format a float like Python, using scientific notation only for magnitudes below 1e-4 or at least 1e16."""
    text = number.cast("string")
    magnitude = F.abs(number)
    fixed_point = regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*\z", "$1"
    )
    scientific = regexp_replace(
        regexp_replace(text, r"(?:\.0)?E", "e"), r"e(?=\d)", "e+"
    )
    return (
        when(magnitude >= float("inf"), replace(lower(text), lit("inity")))
        .when(~text.contains("E"), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(regexp_replace(scientific, r"(?<=e-)(?=\d\z)", "0"))
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, trim it and collapse repeated spaces. Accents and other whitespace are preserved."""
    return trim(regexp_replace(lower(name), " {2,}", " "))
