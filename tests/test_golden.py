"""Hand-worked cases of the indicator rules, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from areastat.functions.values import (numeric_code_between, parse_number, parse_separated_number,
                                       pct, rate_percent, relative_change, split_part, year_to_date)
from areastat.operators import districts as D
from areastat.operators.joins import full_join_null_safe, self_join_all_columns
from areastat.operators.lags import change, positional_lag, prior
from areastat.operators.reshape import resample_annual, strict_pivot, sum_all, union_by_name

def _series(spark, years_values, unit="a"):
    schema = StructType([StructField("unit", StringType()), StructField("year", IntegerType()),
                         StructField("x", DoubleType())])
    return spark.createDataFrame([(unit, y, v) for y, v in years_values], schema)


def _by_year(df, col):
    return {r["year"]: r[col] for r in df.collect()}


def test_yoy_change(spark):
    df = _series(spark, [(2016, 100.0), (2017, 110.0), (2018, 99.0)])
    out = _by_year(df.withColumn("c", change("x", ["unit"], "year", 1)), "c")
    assert out == {2016: None, 2017: 10.0, 2018: -10.0}


def test_nine_year_change(spark):
    df = _series(spark, [(2000 + i, 100.0 + 2 * i) for i in range(11)])
    out = _by_year(df.withColumn("c", change("x", ["unit"], "year", 9)), "c")
    assert all(out[y] is None for y in range(2000, 2009))
    assert out[2009] == pytest.approx(18.0) and out[2010] == pytest.approx(17.65)


def test_four_year_change_and_absolute_change(spark):
    from areastat.operators.lags import absolute_change

    df = _series(spark, list(zip(range(2014, 2019), [200.0, 210.0, 220.0, 230.0, 250.0])))
    df = df.withColumns({"c": change("x", ["unit"], "year", 4),
                         "a": absolute_change("x", ["unit"], "year", 1)})
    c, a = _by_year(df, "c"), _by_year(df, "a")
    assert [c[y] for y in range(2014, 2018)] == [None] * 4 and c[2018] == pytest.approx(25.0)
    assert a[2018] == 20


def test_rates_and_district_ratio_of_sums(spark):
    rows = [("S", "d", "a", 2020, 10.0, 100.0), ("S", "d", "b", 2020, 30.0, 900.0)]
    df = spark.createDataFrame(rows, "state string, district string, fips string, year int, n double, d double")
    out = df.select("fips", rate_percent("n", "d").alias("r"), D.district_rate("n", "d").alias("dr")).collect()
    got = {r["fips"]: (r["r"], r["dr"]) for r in out}
    assert got["a"][0] == pytest.approx(10.0) and got["b"][0] == pytest.approx(3.33)
    assert got["a"][1] == pytest.approx(4.0) and got["b"][1] == pytest.approx(4.0)


def test_one_missing_member_nulls_the_sum(spark):
    rows = [("S", "d", "a", 2020, 1.0), ("S", "d", "b", 2020, None), ("S", "d", "c", 2020, 3.0)]
    df = spark.createDataFrame(rows, "state string, district string, fips string, year int, x double")
    assert {r["s"] for r in df.select(D.district_sum("x").alias("s")).collect()} == {None}
    assert df.select(sum_all([F.lit(1.0), F.col("x")]).alias("t")).filter("t is null").count() == 1


def test_mean_of_medians_rounds_half_even(spark):
    rows = [("S", "d", "a", 2020, 40000.0), ("S", "d", "b", 2020, 40001.0),
            ("S", "d", "a", 2021, 40001.0), ("S", "d", "b", 2021, 40002.0)]
    df = spark.createDataFrame(rows, "state string, district string, fips string, year int, x double")
    out = {r["year"]: r["m"] for r in df.select("year", D.district_mean("x").alias("m")).collect()}
    assert out == {2020: 40000.0, 2021: 40002.0}


def test_change_of_rounded_rates(spark):
    rows = [("u", 2020, 1.0, 30.0), ("u", 2021, 1.0, 15.0)]
    df = spark.createDataFrame(rows, "unit string, year int, n double, d double")
    df = df.withColumn("r", rate_percent("n", "d")).withColumn("c", change("r", ["unit"], "year", 1))
    got = {r["year"]: (r["r"], r["c"]) for r in df.collect()}
    assert got[2020][0] == pytest.approx(3.33) and got[2021][0] == pytest.approx(6.67)
    assert got[2021][1] == pytest.approx(100.3)


def test_district_change_ignores_row_order(spark):
    # Rows of two counties arrive interleaved: A16, A17, B16, B17, A18, B18.
    order = [("a", 2016), ("a", 2017), ("b", 2016), ("b", 2017), ("a", 2018), ("b", 2018)]
    value = {2016: 100.0, 2017: 110.0, 2018: 121.0}
    rows = [("S", "d", f, y, value[y]) for f, y in order]
    df = spark.createDataFrame(rows, "state string, district string, fips string, year int, v double")
    df = D.by_district(df).withColumn("c", D.district_change("v", 1))
    for fips in ("a", "b"):
        got = {r["year"]: r["c"] for r in df.filter(F.col("fips") == fips).collect()}
        assert got[2016] is None
        assert got[2017] == pytest.approx(10.0) and got[2018] == pytest.approx(10.0)


def test_calendar_and_positional_lag(spark):
    df = _series(spark, [(2016, 1.0), (2017, 2.0), (2019, 4.0)])
    df = df.withColumns({"cal": prior("x", ["unit"], "year", 1),
                         "pos": positional_lag("x", ["unit"], "year", 1)})
    got = {r["year"]: (r["cal"], r["pos"]) for r in df.collect()}
    assert got[2019] == (None, 2.0)
    assert got[2017] == (1.0, 1.0)


def test_calendar_and_positional_lag_agree_without_gaps(spark):
    df = _series(spark, [(2000 + i, float(i * i)) for i in range(15)])
    df = df.withColumns({"cal": prior("x", ["unit"], "year", 4),
                         "pos": positional_lag("x", ["unit"], "year", 4)})
    assert df.filter(~F.col("cal").eqNullSafe(F.col("pos"))).count() == 0


def test_full_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1.0), ("a", 2.0)], "k string, x double")
    right = spark.createDataFrame([(None, 3.0), ("a", 4.0)], "k string, y double")
    out = full_join_null_safe(left, right, ["k"]).collect()
    assert len(out) == 2
    assert {(r["k"], r["x"], r["y"]) for r in out} == {(None, 1.0, 3.0), ("a", 2.0, 4.0)}


def test_self_join_squares_repeats(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("b", None, None), ("b", None, None), ("b", None, None), ("c", 2, 7)]
    df = spark.createDataFrame(rows, "area_fips string, year int, annual_avg_emplvl bigint")
    out = self_join_all_columns(df)
    counts = {(r[0], r[1]): r["count"] for r in out.groupBy("area_fips", "year").count().collect()}
    assert counts == {("a", 1): 4, ("b", None): 9, ("c", 2): 1}
    # Brute force: the same join written as a join.
    a, b = df.alias("a"), df.alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in df.columns]
    assert a.join(b, cond[0] & cond[1] & cond[2]).count() == out.count()


def test_numeric_code_range(spark):
    codes = ["21000", "21001", "21239", "21999", "US000", "C1010", " 21005", "2100A"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    kept = [r["c"] for r in df.filter(numeric_code_between("c", 21001, 21239)).collect()]
    assert sorted(kept) == [" 21005", "21001", "21239"]


def test_schooling_share(spark):
    counts = [30.0, 20.0, 10.0, 100.0, 60.0, 40.0, 50.0, 30.0]
    hsg = sum_all([F.lit(v) for v in counts])
    row = spark.range(1).select(hsg.alias("h"), F.lit(400.0).alias("a")).select(
        "h", rate_percent("h", "a").alias("r")).first()
    assert row["h"] == 340.0 and row["r"] == pytest.approx(85.0)


def test_division_by_zero_gives_null(spark):
    row = spark.range(1).select(relative_change(F.lit(5.0), F.lit(0.0)).alias("c"),
                                rate_percent(F.lit(0.0), F.lit(0.0)).alias("r")).first()
    assert row["c"] is None and row["r"] is None


def test_name_split_keeps_the_leading_space(spark):
    # Made-up area names for the test.
    df = spark.createDataFrame([("Alder County, Westland",), ("Nocomma",)], "name string")
    out = df.select(F.regexp_replace(F.substring_index("name", ",", 1), " County", "").alias("c"),
                    split_part("name", ",", 1).alias("s")).collect()
    assert (out[0]["c"], out[0]["s"]) == ("Alder", " Westland")
    assert (out[1]["c"], out[1]["s"]) == ("Nocomma", None)


def test_resample_needs_enough_months(spark):
    rows = [("s", "2020-01-01", 3.0), ("s", "2020-02-01", 4.0), ("s", "2020-03-01", 8.0)]
    df = spark.createDataFrame(rows, "series_id string, d string, value double").select(
        "series_id", F.to_date("d").alias("date"), "value")
    assert resample_annual(df, 3).first()["annual_mean"] == pytest.approx(5.0)
    assert resample_annual(df, 12).first()["annual_mean"] is None


def test_strict_pivot_refuses_two_rows_in_a_cell(spark):
    rows = [("g", 2020, "UNEMP", "s1", 1.0), ("g", 2020, "UNEMP", "s2", 2.0)]
    df = spark.createDataFrame(rows, "g string, year int, m string, sid string, v double")
    with pytest.raises(Exception, match="two different rows"):
        strict_pivot(df, ["g", "year"], "m", "v", ["UNEMP"], check_col="sid").collect()
    same = spark.createDataFrame([rows[0], rows[0]], df.schema)
    assert strict_pivot(same, ["g", "year"], "m", "v", ["UNEMP"], check_col="sid").first()["UNEMP"] == 1.0


def test_county_without_district_keeps_its_row(spark):
    from areastat.operators.geography import county_dimension

    # Made-up county and district names for the test.
    codes = spark.createDataFrame([("21001 ", "Alder", "QA"), ("21003", "Ashby ", "QA")],
                                  "fips string, name string, state string")
    members = spark.createDataFrame([("QA", "Alder ", "Lake")], "state string, name string, district string")
    dim = {r["fips"]: r["district"] for r in county_dimension(codes, members).collect()}
    assert dim == {"21001": "Lake", "21003": None}
    rows = [("QA", None, "21003", 2020, 5.0)]
    df = spark.createDataFrame(rows, "state string, district string, fips string, year int, x double")
    assert df.select(D.district_sum("x").alias("s")).first()["s"] is None


def test_two_districts_for_one_county_fail(spark):
    from areastat.operators.geography import county_dimension

    codes = spark.createDataFrame([("21001", "Alder", "QA")], "fips string, name string, state string")
    members = spark.createDataFrame([("QA", "Alder", "Lake"), ("QA", "Alder ", "River")],
                                    "state string, name string, district string")
    with pytest.raises(Exception, match="two districts"):
        county_dimension(codes, members).collect()


def test_value_parsing(spark):
    texts = ["412", " 4.1 ", ".", "", None, "1e5", "NaN", "-3", "+.5", "12a"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["n"] for r in df.select(parse_number("v").alias("n")).collect()]
    assert got == [412.0, 4.1, None, None, None, None, None, -3.0, 0.5, None]
    gdp = spark.createDataFrame([("1,109,228",), ("(D)",), ("(NA)",)], "v string")
    assert [r["n"] for r in gdp.select(parse_separated_number("v").alias("n")).collect()] == [1109228.0, None, None]


def test_percent_rounds_half_even_after_four_digits(spark):
    row = spark.range(1).select(pct(F.lit(0.12345)).alias("a"), pct(F.lit(-0.0)).alias("z"),
                                year_to_date(F.lit(" 2017")).alias("d")).first()
    assert row["a"] == pytest.approx(12.34) and str(row["z"]) == "0.0"
    assert str(row["d"]) == "2017-01-01"


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "year int, area_fips string")
    b = spark.createDataFrame([("y", 5)], "area_fips string, annual_avg_emplvl bigint")
    out = union_by_name([a, b])
    assert out.count() == 2
    assert set(out.columns) == {"year", "area_fips", "annual_avg_emplvl"}


def test_path_template_fills_each_placeholder_once(spark):
    from areastat.functions.values import fill_template

    df = spark.createDataFrame([(2017, "a", "10"), (2018, "a", None)], "y int, q string, i string")
    tpl = "qcew/YEAR/QTR/industry/INDUSTRY.csv"
    got = [r["p"] for r in df.select(fill_template(tpl, YEAR=F.col("y"), QTR=F.col("q"),
                                                   INDUSTRY=F.col("i")).alias("p")).collect()]
    assert got == ["qcew/2017/a/industry/10.csv", None]
    # Only the first occurrence of a placeholder is filled; a value is not scanned again.
    once = spark.createDataFrame([("YEAR",)], "v string").select(
        fill_template("YEAR-YEAR", YEAR=F.col("v")).alias("p")).first()["p"]
    assert once == "YEAR-YEAR"


def test_area_types(spark):
    from areastat.functions.values import area_type

    codes = ["US000", "21000", "C1010", "21001", "ABCDE"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    assert [r["t"] for r in df.select(area_type("c").alias("t")).collect()] == \
        ["nation", "state", "metro", "county", "county"]
    assert [r["t"] for r in df.select(area_type("c", other="other").alias("t")).collect()] == \
        ["nation", "state", "metro", "county", "other"]
