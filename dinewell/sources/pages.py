"""Landed search pages: parsing, validity and listing elements.

A landed line is a row ``(source_file, line_no, landed_at, body)``.  The body
is one JSON value: a page object or an array of pages.  It is parsed once with
an explicit schema (no inference) whose leaves are all text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinewell import schemas
from dinewell.functions.numbers import parse_typed
from dinewell.functions.text import file_name_text


def _is_one_value(body: Column) -> Column:
    """Whether a text is one complete JSON value.

    Spark's parser stops after the first value and ignores what follows.  Put
    into an array, two values are two elements; put into an object, trailing
    brackets or text make it malformed.  Both checks pass over the value without
    building it.
    """
    one_element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return one_element & F.json_object_keys(F.concat(F.lit('{"value":'), body, F.lit("}"))).isNotNull()


def parse_pages(landed: DataFrame) -> DataFrame:
    """Add ``pages`` (array of page structs, NULL when invalid) and ``is_valid``.

    A body is valid when it parses as an object or an array of objects and
    nothing follows the value.
    """
    parsed = landed.withColumn("_parsed", F.from_json("body", schemas.PAGES))
    valid = (
        F.col("_parsed").isNotNull()
        & F.forall("_parsed", lambda page: page.isNotNull())
        & _is_one_value(F.col("body"))
    )
    return (
        parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
        .withColumn("pages", F.when(F.col("is_valid"), F.col("_parsed")))
        .drop("_parsed")
    )


def elements_of_pages(pages: Column) -> Column:
    """All listing elements of all pages of a line, in order."""
    no_elements = F.array().cast(T.ArrayType(schemas.LISTING_ELEMENT, True))
    return F.flatten(F.transform(pages, lambda p: F.coalesce(p["restaurants"], no_elements)))


def explode_elements(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per listing element; a missing, NULL or empty array adds none."""
    return parsed.select(*keep, F.explode(elements_of_pages(F.col("pages"))).alias("element"))


def typed_listing_columns(element: Column) -> list[Column]:
    """The 20 typed listing columns of an exploded element."""
    out = []
    for column, path, type_name in schemas.LISTING_FIELDS:
        leaf = element["restaurant"]
        for part in path.split("."):
            leaf = leaf[part]
        out.append(parse_typed(leaf, type_name).alias(column))
    return out


def flatten_landed(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed lines to one typed listing row per element, keeping ``keep`` columns."""
    keep = list(keep or [])
    elements = explode_elements(parse_pages(landed), keep)
    return elements.select(*keep, *typed_listing_columns(F.col("element")))


def _inferred_restaurants(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read with schema inference, then cast ``restaurants`` to the page schema.

    Inference costs an extra pass over the files, and a leaf that no file
    holds is absent from the inferred schema; the cast through JSON text turns
    the inferred layout into the explicit one, absent leaves becoming NULL.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if multi_line:
        reader = reader.option("multiLine", "true")
    raw = reader.json(path)
    restaurants_type = schemas.PAGE["restaurants"].dataType
    if "restaurants" in raw.columns:
        restaurants = F.from_json(F.to_json(F.col("restaurants")), restaurants_type)
    else:
        restaurants = F.lit(None).cast(restaurants_type)
    return raw.select(F.col("_metadata"), restaurants.alias("restaurants"))


def read_page_files(spark: SparkSession, path: str, multi_line: bool = False, infer: bool = False) -> DataFrame:
    """Landed JSON page files read directly, by default with the explicit page schema.

    One row per page with ``source_file``, ``landed_at`` (file modification
    time) and ``restaurants``.  Each line is one page unless ``multi_line`` is
    set for pretty-printed files (then each file is one JSON value, read by one
    task).  A line holding an array of pages gives one row per page.  With
    ``infer`` the schema is inferred from the files first.
    """
    if infer:
        pages = _inferred_restaurants(spark, path, multi_line)
        return pages.select(
            file_name_text(F.col("_metadata.file_name")).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            "restaurants",
        )
    reader = spark.read.schema(schemas.PAGE).option("mode", "PERMISSIVE")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.json(path).select(
        file_name_text(F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "restaurants",
    )


def flatten_page_files(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pages read by :func:`read_page_files` to typed listing rows."""
    keep = list(keep if keep is not None else ["source_file"])
    elements = pages.select(*keep, F.explode("restaurants").alias("element"))
    return elements.select(*keep, *typed_listing_columns(F.col("element")))


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files in a folder as landed lines.

    ``source_file`` is the file name, ``landed_at`` its modification time.  The
    text reader splits files across tasks, so ``line_no`` is not known here and
    is NULL.
    """
    return spark.read.text(path).select(
        file_name_text(F.col("_metadata.file_name")).alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


# Numeric leaves whose JSON type drifts between files, read as VARIANT so the
# type of each value survives parsing: (short name, path under restaurant).
DRIFT_LEAVES: list[tuple[str, str]] = [
    ("res_id", "R.res_id"),
    ("country_id", "location.country_id"),
    ("average_cost_for_two", "average_cost_for_two"),
    ("aggregate_rating", "user_rating.aggregate_rating"),
    ("votes", "user_rating.votes"),
]


def _variant_kind(leaf: Column) -> Column:
    kind = F.schema_of_variant(leaf)
    return (
        F.when(leaf.isNull(), F.lit("missing"))
        .when(kind == F.lit("STRING"), F.lit("string"))
        .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), F.lit("number"))
        .otherwise(F.lit("missing"))
    )


def drift_elements(landed: DataFrame) -> DataFrame:
    """One row per listing element of valid lines with the JSON kind of each drift leaf.

    ``kind_<leaf>`` is ``number``, ``string`` or ``missing`` (absent, JSON null
    or under a missing parent).
    """
    from dinewell.schemas import nested_struct

    restaurant = nested_struct([p for _, p in DRIFT_LEAVES], T.VariantType())
    element = T.StructType([T.StructField("restaurant", restaurant, True)])
    page = T.StructType([T.StructField("restaurants", T.ArrayType(element, True), True)])
    no_elements = F.array().cast(T.ArrayType(element, True))
    valid = parse_pages(landed).where(F.col("is_valid"))
    pages = F.from_json(F.col("body"), T.ArrayType(page, True))
    exploded = valid.select(
        "source_file",
        F.explode(F.flatten(F.transform(pages, lambda p: F.coalesce(p["restaurants"], no_elements)))).alias("e"),
    )
    cols = []
    for name, path in DRIFT_LEAVES:
        leaf = F.col("e")["restaurant"]
        for part in path.split("."):
            leaf = leaf[part]
        cols.append(_variant_kind(leaf).alias(f"kind_{name}"))
    return exploded.select("source_file", *cols)
