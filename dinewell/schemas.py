"""Column layouts shared by every job.

The listing field table is the single source of truth: the JSON page schema
and the typed table schema are derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 listing fields in table order:
# (table column, JSON path under restaurants[].restaurant, table type)
LISTING_FIELDS: list[tuple[str, str, str]] = [
    ("res_id", "R.res_id", "bigint"),
    ("name", "name", "string"),
    ("country_id", "location.country_id", "int"),
    ("city", "location.city", "string"),
    ("address", "location.address", "string"),
    ("locality", "location.locality", "string"),
    ("locality_verbose", "location.locality_verbose", "string"),
    ("longitude", "location.longitude", "string"),
    ("latitude", "location.latitude", "string"),
    ("cuisines", "cuisines", "string"),
    ("average_cost_for_two", "average_cost_for_two", "int"),
    ("currency", "currency", "string"),
    ("has_table_booking", "has_table_booking", "int"),
    ("has_online_delivery", "has_online_delivery", "int"),
    ("is_delivering_now", "is_delivering_now", "int"),
    ("switch_to_order_menu", "switch_to_order_menu", "int"),
    ("price_range", "price_range", "int"),
    ("aggregate_rating", "user_rating.aggregate_rating", "double"),
    ("rating_text", "user_rating.rating_text", "string"),
    ("votes", "user_rating.votes", "bigint"),
]

LISTING_COLUMNS: list[str] = [f[0] for f in LISTING_FIELDS]
NUMERIC_COLUMNS: list[str] = [f[0] for f in LISTING_FIELDS if f[2] != "string"]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


def nested_struct(paths: list[str], leaf: T.DataType) -> T.StructType:
    """Build a nested struct whose leaves are the given dotted paths."""
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = None

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, leaf if v is None else build(v), True) for k, v in node.items()]
        )

    return build(tree)


# Every leaf is read as text: a leaf may be a JSON number in one file and a
# quoted string in the next, and a typed leaf would turn "4.5" into NULL.
RESTAURANT = nested_struct([f[1] for f in LISTING_FIELDS], T.StringType())
LISTING_ELEMENT = T.StructType([T.StructField("restaurant", RESTAURANT, True)])
PAGE = T.StructType(
    [
        T.StructField("total", T.StringType(), True),
        T.StructField("offset", T.StringType(), True),
        T.StructField("count", T.StringType(), True),
        T.StructField("restaurants", T.ArrayType(LISTING_ELEMENT, True), True),
    ]
)
# A body may hold one page or a JSON array of pages; from_json wraps a single
# object into a one-element array under this schema.
PAGES = T.ArrayType(PAGE, True)

LISTING = T.StructType(
    [T.StructField(c, spark_type(t), True) for c, _, t in LISTING_FIELDS]
)
LISTING_WITH_FILEDATE = T.StructType(LISTING.fields + [T.StructField("filedate", T.StringType(), True)])

# The landed-line layout: one row per line of a landed JSON file.
LANDED_LINE = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

EXTRACT_LINE = T.StructType(
    [
        T.StructField("extract_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

COUNTRY = T.StructType(
    [
        T.StructField("country_code", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

RUN_LOG_COLUMNS: list[str] = ["job_id", "job_step", "command", "start_time", "end_time", "status"]
RUN_LOG = T.StructType([T.StructField(c, T.StringType(), True) for c in RUN_LOG_COLUMNS])
# The stored run log also keeps where a record came from; both are NULL for records of the warehouse's own steps.
STORED_RUN_LOG = T.StructType(
    [T.StructField("log_file", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True), *RUN_LOG.fields]
)

ALERT = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("detail", T.StringType(), True),
    ]
)
