"""Text helpers: CSV-style field splitting, cuisine lists and name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field ends at the next comma outside double quotes; a quote that is never
# closed holds everything up to the end of the line.
_CSV_FIELD = r'(?:[^",]++|"[^"]*+(?:"|\z))*+'


def strip_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def split_quoted_csv(line: Column) -> Column:
    """Split a line at commas outside double quotes and unwrap quoted fields.

    A field wrapped in double quotes loses the outer quotes and a doubled quote
    inside it becomes one quote.  An unquoted field keeps its exact text, and so
    does the rest of a line behind a quote that is never closed.
    """
    # With a comma in front every field has one, so an empty first field is found as well.
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), F.lit(1))
    return F.transform(
        parts,
        lambda p: F.when(
            p.startswith('"') & p.endswith('"') & (F.length(p) >= 2),
            F.regexp_replace(F.substring(p, 2, F.length(p) - 2), '""', '"'),
        ).otherwise(p),
    )


def file_name_text(name: Column) -> Column:
    """A file name as listed, from the URL-encoded name that file metadata holds (a literal ``+`` is kept)."""
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def cuisine_list(c: Column | str) -> Column:
    """Comma-separated cuisines as trimmed, lower-cased, non-empty pieces."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(col, ",", -1), lambda p: F.lower(trim_ws(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))


def cuisine_set(c: Column | str) -> Column:
    """Distinct cuisines of a list, sorted, so equal sets compare equal."""
    return F.array_sort(F.array_distinct(cuisine_list(c)))


def name_key(c: Column | str) -> Column:
    """Name trimmed, inner white-space runs made one space, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(trim_ws(col), r"(?U)\s+", " "))
