"""The ratings name check on hand-made rows: case, spacing and composed versus
decomposed accents never cause a row; a different name or an unknown team does.

The team names and ratings are made up for the test.
"""

from __future__ import annotations

import unicodedata

from tipoff import schemas
from tipoff.plans.reports import rating_name_mismatches

TEAMS = [
    (1, "M", "North State", 2000, 2023),
    (2, "M", "Caf\u00e9 Tech", 2000, 2023),
    (3, "W", "St. Mary", 2000, 2023),
    (4, "W", "Lake  Forest", 2000, 2023),
]
RATINGS = [
    (2020, 1, "  north   STATE ", 1.0),          # case and spaces only
    (2020, 2, "cafe\u0301 tech", 2.0),         # decomposed accent, same name
    (2020, 3, "St Mary", 3.0),                    # a missing dot: differs
    (2020, 4, "lake\tforest", None),              # a tab is white space
    (2020, 9, "Nowhere", 4.0),                    # unknown team
    (2021, 9, "Nowhere", 4.0),
    (2021, 2, "CAF\u00c9 TECH", 2.5),           # upper-case accented letter
]


def _norm(s: str) -> str:
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


def test_rating_name_mismatches(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(TEAMS, schemas.INPUTS["teams"]).write.parquet(f"{root}/teams.parquet")
    spark.createDataFrame(RATINGS, schemas.INPUTS["ratings"]).write.parquet(f"{root}/ratings.parquet")
    got = {(r["season"], r["team_id"]): (r["rating_name"], r["directory_name"], r["reason"])
           for r in rating_name_mismatches(spark, root).collect()}
    names = {t[0]: t[2] for t in TEAMS}
    want = {}
    for season, team, name, _ in RATINGS:
        if team not in names:
            want[(season, team)] = (name, None, "unknown_team")
        elif _norm(name) != _norm(names[team]):
            want[(season, team)] = (name, names[team], "name_differs")
    assert got == want
    assert set(got) == {(2020, 3), (2020, 9), (2021, 9)}
