"""Odd input that must neither stop a job nor pass unnoticed. All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from herald.functions.text import is_blank
from herald.functions.timefmt import rfc3339_nano_z, rfc3339_seconds_z
from herald.sources.tables import check_types

FIELDS = [("name", "string"), ("id", "int"), ("note", "nullable_string")]


def test_exported_times_do_not_depend_on_the_session_zone(spark):
    skipped = dt.datetime(2024, 3, 10, 2, 30, 0, 120000)  # an hour that New York's clocks leave out
    df = spark.createDataFrame([(skipped,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = tuple(df.select(rfc3339_seconds_z(F.col("t")), rfc3339_nano_z(F.col("t"))).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ("2024-03-10T02:30:00Z", "2024-03-10T02:30:00.12Z")


@pytest.mark.parametrize("text,blank", [("", True), (" \t\n", True), ("\u00a0\u3000", True), ("\u00a0a", False), (None, None)])
def test_blank_knows_unicode_spaces(spark, text, blank):
    assert spark.createDataFrame([(text,)], "t string").select(is_blank(F.col("t"))).first()[0] is blank


@pytest.mark.parametrize("columns", [["cast(1 as int) id", "'x' phone"], ["1L id"]])
def test_other_types_and_missing_columns_fail(spark, out_dir, columns):
    schema = spark.createDataFrame([], "id bigint, phone string").schema
    spark.range(1).selectExpr(*columns).write.parquet(out_dir + "/t")
    with pytest.raises(TypeError):
        check_types(spark, [out_dir + "/t"], schema)
