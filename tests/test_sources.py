"""Saved-response readers: write the tables in each raw layout and read them back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from areastat.plans.inputs import named_series_values
from areastat.sources import files
from areastat.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_employment_csv_reads_by_header(spark, small_dir, scratch):
    e = Tables(spark, small_dir).employment_counts.filter(F.col("year") >= 2020)
    paths = []
    for year in (2020, 2021):
        path = os.path.join(scratch, f"qcew/{year}/a/industry/10.csv")
        # Columns in another order than the table, to show reading is by name.
        e.filter(F.col("year") == year).select(*reversed(e.columns)).write.option("header", True).csv(path)
        paths.append(path)
    back = files.read_employment_csv(spark, paths)
    norm = [F.trim("area_fips"), "own_code", "year", "annual_avg_emplvl", "total_annual_wages",
            F.when(F.trim("disclosure_code") == "", None).otherwise(F.trim("disclosure_code"))]
    assert _same(back.select(*norm), e.filter(F.col("year") <= 2021).select(*norm))


def test_bea_responses_round_trip(spark, small_dir, scratch):
    g = Tables(spark, small_dir).gdp_regional
    doc = g.agg(F.collect_list(F.struct(*g.columns)).alias("Data")).select(
        F.to_json(F.struct(F.struct(F.struct("Data").alias("Results")).alias("BEAAPI"))).alias("value"))
    path = os.path.join(scratch, "bea/regional")
    doc.write.text(path)
    assert _same(files.read_bea_responses(spark, path), g)
    n = Tables(spark, small_dir).gdp_national
    ndoc = n.agg(F.collect_list(F.struct(*n.columns)).alias("Data")).select(
        F.to_json(F.struct(F.struct(F.struct("Data").alias("Results")).alias("BEAAPI"))).alias("value"))
    npath = os.path.join(scratch, "bea/national")
    ndoc.write.text(npath)
    assert _same(files.read_bea_responses(spark, npath, national=True), n)


def test_tab_and_whitespace_files(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    codes = t.county_codes
    tab = os.path.join(scratch, "county_codes.tsv")
    codes.write.option("header", True).option("sep", "\t").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(tab)
    back = files.read_tab_file(spark, tab)
    assert _same(back, codes.select(*[F.trim(c).alias(c) for c in codes.columns]))
    ab = t.county_abbrevs
    lines = ab.select(F.concat_ws(" ", F.concat(F.lit('"'), F.trim("name"), F.lit('"')), "abbreviation", "state")
                      .alias("value"))
    header = spark.createDataFrame([("name abbreviation state",)], "value string")
    ws = os.path.join(scratch, "abbrevs.txt")
    header.unionByName(lines).coalesce(1).write.text(ws)
    back = files.read_whitespace_file(spark, ws)
    assert _same(back, ab.select(F.trim("name").alias("name"), "abbreviation", "state"))


def test_named_series_in_a_range_of_years(spark, small_dir):
    t = Tables(spark, small_dir)
    some = [r["series_id"] for r in t.series_catalog.filter("frequency = 'A'").limit(3).collect()]
    got = named_series_values(t, some, since_year=2010, until_year=2015)
    years = {r["year"] for r in got.collect()}
    assert years and min(years) >= 2010 and max(years) <= 2015
