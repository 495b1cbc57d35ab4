"""Operators on small hand-made rows, including NULLs, repeats and awkward names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from panelkit.operators import clean, columns, reshape
from panelkit.vocabulary import PLACEHOLDERS


def test_suffix_keeps_key_and_tags_measures(spark):
    df = spark.createDataFrame([("A", "1")], "Country string, `Current US$` string")
    out = columns.suffix_columns(df, "_Military", keep=["Country"])
    assert out.columns == ["Country", "Current US$_Military"]
    assert rows_of(out) == [("A", "1")]


def test_sanitize_removes_dots_and_rejects_collisions(spark):
    df = spark.createDataFrame([("x", "y")], "`Share of Govt. spending` string, `a.b` string")
    assert columns.sanitize_column_names(df).columns == ["Share of Govt spending", "ab"]
    clash = spark.createDataFrame([("x", "y")], "`a.b` string, ab string")
    with pytest.raises(ValueError):
        columns.sanitize_column_names(clash)


def test_rename_and_drop_ignore_absent_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert columns.rename_columns(df, {"a": "x", "zz": "q"}).columns == ["x", "b"]
    assert columns.drop_columns(df, ["b", "zz"]).columns == ["a"]


def test_conform_schema_matches_by_name_and_fails_on_missing(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1.5, "k")], "v float, k string")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    assert rows_of(columns.conform_schema(df, schema)) == [("k", 1.5)]
    missing = T.StructType([T.StructField("nope", T.StringType())])
    with pytest.raises(ValueError):
        columns.conform_schema(df, missing)


def test_cast_accepts_numbers_only(spark):
    texts = [" 1.5e-05 ", "0.0", "-3E2", "xxx", "...", " ..", None, "1.5d", "Infinity", ""]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in columns.cast_measures(df, ["v"]).collect()]
    assert got == [1.5e-05, 0.0, -300.0, None, None, None, None, None, None, None]


def test_strict_cast_fails_on_text(spark):
    df = spark.createDataFrame([("1",), ("xxx",)], "v string")
    with pytest.raises(Exception):
        columns.cast_measures(df, ["v"], strict=True).collect()


def test_placeholders_are_exact_and_nulls_drop_rows(spark):
    rows = [
        ("A", "..", "5"),
        ("B", "...", "5"),
        ("C", "0", "5"),
        ("D", "1", "5"),
        ("E", "2", "5"),
        ("F", " ...", "0.0"),
        ("G", None, "5"),
        ("1", "2", "5"),
    ]
    df = spark.createDataFrame(rows, "Country string, V1 string, V2 string")
    kept = sorted(r[0] for r in rows_of(clean.drop_placeholder_rows(df, PLACEHOLDERS)))
    assert kept == ["E", "F"]


def test_map_aliases_is_one_pass_and_keeps_nulls(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), (None,), ("A",)], "name string")
    rules = spark.createDataFrame([("A", "B"), ("B", "C"), ("Z", "Y")], "variant string, canonical string")
    got = sorted(rows_of(clean.map_aliases(df, "name", rules)), key=str)
    assert got == sorted([("B",), ("C",), ("C",), (None,), ("B",)], key=str)


def test_exclusion_drops_listed_and_null_keys_only(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("a", 4)], "k string, v int")
    ex = spark.createDataFrame([("A",), ("A",), ("Q",)], "entity string")
    assert sorted(rows_of(clean.exclude_entities(df, "k", ex))) == [("B", 2), ("a", 4)]


def test_standardize_names_maps_then_excludes(spark):
    # names and rules made up for the test
    names = spark.createDataFrame([("Russian Federation",), ("Slovak Republic",), ("Taiwan",), (None,)], "n string")
    rules = spark.createDataFrame(
        [("Russian Federation", "Russia"), ("Slovak Republic", "Slovakia")], "variant string, canonical string"
    )
    ex = spark.createDataFrame([("Taiwan",)], "entity string")
    got = sorted(rows_of(clean.standardize_names(names, "n", rules, ex)))
    assert got == [("Russian Federation", "Russia"), ("Slovak Republic", "Slovakia")]


def test_left_join_keeps_left_only_and_multiplies_repeats(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "Country string, Value1 long")
    right = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "z"), ("D", "w")], "Country string, Value2 string")
    got = sorted(rows_of(reshape.left_enrich(left, right, "Country")), key=str)
    assert got == sorted([("A", 1, "x"), ("B", 2, "y"), ("B", 2, "z"), ("C", 3, None)], key=str)


def test_pivot_takes_first_non_null_in_order_and_keeps_key_only_rows(spark):
    rows = [
        (2, 1, "A", "GDP", "20"),
        (1, 5, "A", "GDP", None),
        (1, 9, "A", "GDP", "10"),
        (0, 1, "A", "Population", ".."),
        (0, 2, "A", None, None),
        (0, 3, "Footer text", None, None),
        (0, 4, None, "GDP", "99"),
        (0, 5, "A", "GDP  misspelt", "7"),
    ]
    df = spark.createDataFrame(rows, "e long, l int, name string, series string, v string")
    out = reshape.pivot_series(df, "name", "series", "v", {"GDP": "gdp", "Population": "pop"}, ["e", "l"])
    assert sorted(rows_of(out), key=str) == sorted(
        [("A", "10", ".."), ("Footer text", None, None)], key=str
    )


def test_lookup_is_exact(spark):
    df = spark.createDataFrame([("Türkiye",), ("Turkiye",), ("türkiye",), ("Türkiye ",)], "country string")
    assert rows_of(clean.lookup_entity(df, "country", "Türkiye")) == [("Türkiye",)]
    assert rows_of(clean.lookup_entity(df, "country", "nowhere")) == []


def test_drop_incomplete_rows_keeps_empty_text(spark):
    df = spark.createDataFrame([("A", ""), ("B", None), (None, "1")], "key string, measure string")
    assert rows_of(clean.drop_incomplete_rows(df, ["key", "measure"])) == [("A", "")]


def test_hot_key_pivot_has_partial_aggregation(spark):
    rows = [(i, 1, "Hot", "GDP", str(i)) for i in range(200)] + [(1, 2, "Cold", "GDP", "1")]
    df = spark.createDataFrame(rows, "e long, l int, name string, series string, v string").repartition(8)
    out = reshape.pivot_series(df, "name", "series", "v", {"GDP": "gdp"}, ["e", "l"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate") >= 2  # partial before the shuffle, final after
    assert sorted(rows_of(out)) == [("Cold", "1"), ("Hot", "0")]
    assert out.where(F.col("name") == "Hot").count() == 1
