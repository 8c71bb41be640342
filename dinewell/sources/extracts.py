"""Dated tab-separated extracts, read the way the staging table reads them.

A line splits at every tab; quotes have no meaning; field i is listing column
i; missing fields are NULL, extra fields are ignored, ``\\N`` is NULL and a bad
number is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewell import schemas
from dinewell.functions.numbers import is_strict_number, parse_typed
from dinewell.functions.text import strip_cr

_NULL_TEXT = "\\N"


def extract_fields(line: Column) -> Column:
    """The tab-separated fields of a line after dropping a trailing CR."""
    return F.split(strip_cr(line), "\t", -1)


def typed_fields(values: Column) -> list[Column]:
    """Typed listing columns from an array of text values, by position."""
    return [
        parse_typed(F.get(values, i), type_name).alias(column)
        for i, (column, _, type_name) in enumerate(schemas.LISTING_FIELDS)
    ]


def fields_to_listing(fields: Column) -> list[Column]:
    """Typed listing columns from an array of unquoted fields, by position."""
    return typed_fields(F.transform(fields, lambda raw: F.when(raw != F.lit(_NULL_TEXT), raw)))


def parse_extract_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Extract lines ``(…, line)`` to typed listing rows, one per line."""
    keep = list(keep if keep is not None else ["extract_file", "line_no"])
    with_fields = lines.select(*keep, extract_fields(F.col("line")).alias("_fields"))
    return with_fields.select(*keep, *fields_to_listing(F.col("_fields")))


# A quoted field ends at the next quote without a backslash before it and may
# hold tabs and newlines; any other field ends at the next tab.
_QUOTED = r'"[^"]*+(?:(?<=\\)"[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^\t]*+)'


def fits_quoted_listing(line: Column) -> Column:
    """Whether a line has exactly one field per listing column when quotes are honoured."""
    return strip_cr(line).rlike(rf"\A{_FIELD}(?:\t{_FIELD}){{{len(schemas.LISTING_FIELDS) - 1}}}\z")


def quoted_fields(line: Column) -> Column:
    """The values of a line that :func:`fits_quoted_listing`.

    Outer quotes go and an escaped quote becomes a quote.  An unquoted field
    that is empty or ``\\N`` is NULL.
    """
    # With a tab in front every field has one, so an empty first field is found as well.
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), strip_cr(line)), F.lit(rf"\t({_FIELD})"), F.lit(1))
    return F.transform(
        fields,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('\\"'), F.lit('"')))
        .when((f != F.lit("")) & (f != F.lit(_NULL_TEXT)), f),
    )


def extract_problem(line: Column) -> Column:
    """Why the staging table would read a line wrongly, or NULL.

    ``field_count`` when a line does not have exactly 20 fields, else
    ``bad_number`` when a numeric field is neither empty, ``\\N`` nor a signed
    decimal that fits its type.
    """
    fields = extract_fields(line)
    bad_numbers = []
    for i, (_, _, type_name) in enumerate(schemas.LISTING_FIELDS):
        if type_name == "string":
            continue
        raw = F.get(fields, i)
        ok = (raw == F.lit("")) | (raw == F.lit(_NULL_TEXT)) | is_strict_number(raw, type_name)
        bad_numbers.append(~ok)
    any_bad = bad_numbers[0]
    for b in bad_numbers[1:]:
        any_bad = any_bad | b
    return (
        F.when(F.size(fields) != len(schemas.LISTING_FIELDS), F.lit("field_count"))
        .when(any_bad, F.lit("bad_number"))
    )


def read_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Extract text files under ``path`` as ``(extract_file, line_no, line)``.

    ``extract_file`` is the full path of the file the line came from, so the
    date in a ``listings_<date>`` folder name stays available.  Line numbers are
    not known to the text reader and are NULL.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("extract_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
