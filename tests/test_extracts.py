"""Reading extract lines the way a plain tab-delimited staging table does."""

# Restaurant names, places, ids, log lines and JSON bodies below are made up for the tests.

from pyspark.sql import functions as F

from dinewell.sources.extracts import extract_problem, parse_extract_lines

GOOD = "\t".join(
    ["101", "Blue Door", "1", "Northport", "12 Mill Road", "Old Town", "Old Town, Northport", "77.2100", "28.6100",
     "Cafe", "800", "$", "1", "0", "0", "0", "2", "4.3", "Good", "215"]
)


def frame(spark, lines):
    return spark.createDataFrame([("listings_2023-05-01", i, l) for i, l in enumerate(lines)], "extract_file string, line_no bigint, line string")


def test_good_line(spark):
    r = parse_extract_lines(frame(spark, [GOOD + "\r"])).collect()[0]
    assert r.res_id == 101 and r.votes == 215 and r.aggregate_rating == 4.3 and r.longitude == "77.2100"


def test_short_long_and_null_fields(spark):
    fields = GOOD.split("\t")
    short = "\t".join(fields[:19])
    long = GOOD + "\textra"
    nulls = "\t".join(["\\N" if i in (1, 10) else f for i, f in enumerate(fields)])
    rows = parse_extract_lines(frame(spark, [short, long, nulls, ""])).orderBy("line_no").collect()
    assert rows[0].votes is None and rows[0].rating_text == "Good"
    assert rows[1].votes == 215
    assert rows[2].name is None and rows[2].average_cost_for_two is None
    assert rows[3].res_id is None and rows[3].name is None


def test_bad_numbers_become_null(spark):
    fields = GOOD.split("\t")
    variants = {"x": None, "4,5": None, " 4": 4, "NaN": None, "-": None, "3000000000": None, "": None}
    lines = []
    for text in variants:
        f = list(fields)
        f[16] = text  # price_range
        lines.append("\t".join(f))
    got = [r.price_range for r in parse_extract_lines(frame(spark, lines)).orderBy("line_no").collect()]
    assert got == list(variants.values())
    f = list(fields)
    f[17] = "NaN"
    rating = parse_extract_lines(frame(spark, ["\t".join(f)])).collect()[0].aggregate_rating
    assert rating != rating  # NaN is a valid double


def test_quotes_have_no_meaning(spark):
    fields = GOOD.split("\t")
    fields[1] = '"Happy'
    line = "\t".join(fields[:2] + ['Garden"'] + fields[2:])
    r = parse_extract_lines(frame(spark, [line])).collect()[0]
    assert r.name == '"Happy' and r.country_id is None and r.city == "1"


def test_problems(spark):
    fields = GOOD.split("\t")
    bad_number = list(fields)
    bad_number[17] = "NaN"
    lines = [GOOD, "", "\t".join(fields[:19]), "\t".join(bad_number), GOOD.replace("\t1\t0\t0\t0\t2", "\t\\N\t0\t0\t0\t2")]
    df = frame(spark, lines).select("line_no", extract_problem(F.col("line")).alias("p")).orderBy("line_no")
    assert [r.p for r in df.collect()] == [None, "field_count", "field_count", "bad_number", None]
