"""Suggestions for misspelt county names against comparing all pairs."""

from __future__ import annotations

import unicodedata

from areastat.plans.geography import county_name_suggestions


def edits(a: str, b: str) -> int:
    a, b = (unicodedata.normalize("NFC", x).lower() for x in (a, b))
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_comparing_all_pairs(spark, scratch):
    # Made-up counties and lists with planted typing errors.
    codes = [("1", "Ada", "KY"), ("2", " Adair ", "KY"), ("3", "Doña Ana", "NM"), ("4", "Ada", "NM"), ("5", "St. Clair", "KY")]
    members = [("KY", "Ada ", "x"), ("KY", "Adar", "x"), ("KY", "ST CLAIR", "x"), ("NM", "Doña Ana", "x"), ("NM", "Zzzzzz", "x"), ("TX", "Ada", "x")]
    abbrevs = [("Adaïr", "AD", "KY"), ("Ada", "AA", "NM"), ("Adaïr", "AE", "KY")]
    spark.createDataFrame(codes, "fips string, name string, state string").write.parquet(f"{scratch}/county_codes.parquet")
    spark.createDataFrame(members, "state string, name string, district string").write.parquet(f"{scratch}/district_members.parquet")
    spark.createDataFrame(abbrevs, "name string, abbreviation string, state string").write.parquet(f"{scratch}/county_abbrevs.parquet")
    names = {("district_members", s, n.strip()) for s, n, _ in members} | {("county_abbrevs", s, n.strip()) for n, _, s in abbrevs}
    known = {(s, n.strip()) for _, n, s in codes}
    want = set()
    for source, state, name in names:
        if (state, name) not in known:
            near = {(f, n.strip(), edits(name, n.strip())) for f, n, s in codes if s == state and edits(name, n.strip()) <= 2}
            want |= {(source, state, name, *x) for x in near or {(None, None, None)}}
    found = [tuple(r) for r in county_name_suggestions(spark, scratch).collect()]
    assert len(found) == len(want) and set(found) == want
    assert ("district_members", "NM", "Doña Ana", "3", "Doña Ana", 0) in want
