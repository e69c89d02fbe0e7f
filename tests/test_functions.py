"""Column functions: classification, parsing, proper case, regions, formats."""

import datetime

from recallkit.functions import (
    classify_text,
    format_date,
    map_region,
    parse_date,
    proper_case,
)

REASON_CASES = [
    ("May contain Listeria", "Precaution"),
    ("Undeclared egg in mayonnaise", "Precaution"),
    ("Milk was not pasteurized", "Unprepared"),
    ("Glass in strawberry jam", "Unprepared"),
    ("Tested positive for SALMONELLA", "Microbe"),
    ("Plastic in broccoli", "Microbe"),
    ("Linked to hep", "Microbe"),
    ("Undeclared peanuts", "Mislabelled"),
    ("Elevated lead content", "Mislabelled"),
    ("Metal fragments found", "Contaminant"),
    ("Caution advised", "Other"),
    ("Hepatitis A outbreak", "Other"),
    (None, None),
]


def test_classify_text_rule_order(spark):
    df = spark.createDataFrame(REASON_CASES, "text string, expected string")
    got = df.select("expected", classify_text("text").alias("got")).collect()
    for row in got:
        assert row.got == row.expected


def test_parse_date_strict(spark):
    df = spark.createDataFrame(
        [("20200229",), ("20130230",), ("",), ("00000000",), ("2013023",), ("20231399",), (None,)], "s string"
    )
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [datetime.date(2020, 2, 29), None, None, None, None, None, None]


def test_format_date(spark):
    df = spark.createDataFrame([(datetime.date(2013, 1, 5),), (None,)], "d date")
    got = [r.t for r in df.select(format_date("d").alias("t")).collect()]
    assert got == ["05JAN2013", None]


def test_proper_case(spark):
    df = spark.createDataFrame(
        [("FDA Mandated",), ("N/A",), ("e-mail (x.y)",), ("VOLUNTARY: FIRM INITIATED",), ("a\tb",), (None,)], "s string"
    )
    got = [r.p for r in df.select(proper_case("s").alias("p")).collect()]
    assert got == ["Fda Mandated", "N/A", "E-Mail (X.Y)", "Voluntary: Firm Initiated", "A\tB", None]


def test_map_region(spark):
    df = spark.createDataFrame([("NC",), ("PR",), ("DC",), ("nc",), (" NC",), ("ON",), (None,)], "s string")
    got = [r.r for r in df.select(map_region("s").alias("r")).collect()]
    assert got == ["Southeast", "Islands & Remote Areas", "International", "International", "International", "International", None]
