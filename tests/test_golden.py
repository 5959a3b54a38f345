"""A small hand-made social graph (made up for the test) with known answers."""

import os

import pytest
from pyspark.sql import functions as F

from kinship.plans import ages, pairs, reports
from kinship.sources.lines import text_lines
from tests.conftest import LINE_SCHEMA, line_rows, write_tables

AS_OF = "2024-02-29"
FRIENDS = ["0\t1,2,3", "1\t0,3,7", "2\t0,3,7", "3\t2,1,0,10,25", "5\t", "6", "7\t25,1,2",
           "10\t3", "25\t3,7,99"]
PROFILES = [
    "0,Ann,x,0 Oak St,x,x,00501,x,x,x,01/15/1980",
    "1,Bo,x,1 Oak St,x,x,10001,x,x,x,03/01/1990",
    "2,Ann,x,2 Oak St,x,x,10002,x,x,x,12/31/1999",
    "3,Cy,x,3 Oak St,x,x,10003,x,x,x,7/4/1970",
    "5,Di,x,5 Oak St,x,x,10005,x,x,x,02/29/2000",
    "6,Di,x,6 Oak St,x,x,10006,x,x,x,01/01/2030",
    "7,Bo,x,7 Oak St,x,x,10007,x,x,x,02/30/1971",
    "10,Ed,x,10 Oak St,x,x,10010,x,x,x,unknown",
    "25,Flo,x,25 Oak St,x,x,10025,x,x,x,06/15/1960",
]
REQUESTS = [(0, "3", "7"), (1, "7", "3"), (2, "3", "25"), (3, "3", "5"), (4, "3", "404"),
            (5, None, "3"), (6, "3", "7")]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    import datetime as dt
    return write_tables(
        spark, folder,
        friend_lists=(line_rows(FRIENDS), LINE_SCHEMA),
        profile_lines=(line_rows(PROFILES), LINE_SCHEMA),
        pair_requests=([(i, a, b, dt.datetime(2024, 1, 2)) for i, a, b in REQUESTS],
                       "request_id bigint, user_a string, user_b string, requested_at timestamp"),
    )


def test_user_ages(spark, base):
    got = {r["user_id"]: r["age"] for r in ages.user_ages(spark, base, AS_OF).collect()}
    assert got == {"0": 44, "1": 34, "2": 24, "3": 53, "5": 24, "6": -6, "7": 52, "10": 0, "25": 63}


def test_top_users_by_friend_age(spark, base):
    rows = ages.top_users_by_friend_age(spark, base, AS_OF).orderBy("rank").collect()
    got = [(r["rank"], r["user_id"], r["address"], round(r["avg_age"], 5)) for r in rows]
    assert got == [(1, "10", "10 Oak St", 53.0), (2, "25", "25 Oak St", 52.5),
                   (3, "2", "2 Oak St", 49.66667), (4, "1", "1 Oak St", 49.66667),
                   (5, "7", "7 Oak St", 40.33333), (6, "0", "0 Oak St", 37.0),
                   (7, "3", "3 Oak St", 33.0)]
    top3 = ages.top_users_by_friend_age(spark, base, AS_OF, k=3)
    assert sorted(r["user_id"] for r in top3.collect()) == ["10", "2", "25"]


def test_written_text_uses_float_precision(spark, base, tmp_path):
    out = str(tmp_path / "top")
    ages.save_top_users_by_friend_age(spark, base, out, AS_OF)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert "2\t2 Oak St\t49.666668" in lines and "7\t7 Oak St\t40.333332" in lines
    with pytest.raises(Exception):
        ages.save_top_users_by_friend_age(spark, base, out, AS_OF)


def test_top_first_names(spark, base):
    rows = ages.top_first_names_by_age(spark, base, AS_OF).orderBy("rank").collect()
    assert [(r["key"], r["score"]) for r in rows] == [
        ("Flo", 63.0), ("Cy", 53.0), ("Bo", 43.0), ("Ann", 34.0), ("Di", 9.0), ("Ed", 0.0)]


def test_pairs(spark, base):
    m = {(r["user_a"], r["user_b"]): r["mutual"]
         for r in pairs.mutual_friends_for_requests(spark, base).collect()}
    assert m == {("3", "7"): ["2", "1", "25"], ("7", "3"): ["25", "1", "2"], ("3", "25"): []}
    c = {(r["user_a"], r["user_b"]): r for r in pairs.combined_friends_for_requests(spark, base).collect()}
    assert c[("3", "7")]["combined"] == ["2", "1", "0", "10", "25", "25", "1", "2"]
    assert c[("3", "7")]["n_combined"] == 8
    k = {(r["user_a"], r["user_b"]): r["kept"] for r in pairs.changed_neighbours(spark, base).collect()}
    assert k[("3", "7")] == ["1", "0", "10", "25", "1", "2"]
    z = pairs.pair_mutual_friend_zips(spark, base).where(
        (F.col("user_a") == "3") & (F.col("user_b") == "7")).orderBy("pos").collect()
    assert [(r["friend_id"], r["zip"]) for r in z] == [("2", "10002"), ("1", "10001"), ("25", "10025")]


def test_two_user_reports(spark, base):
    rep = {r["key"]: r["value"] for r in pairs.mutual_friends_report(spark, base, "3", "7").collect()}
    assert rep == {"3": "2,1,0,10,25", "7": "25,1,2", "3 7": "[2, 1, 25]"}
    same = pairs.mutual_friends_report(spark, base, "3", "3").collect()
    assert len(same) == 2
    missing = {r["key"] for r in pairs.mutual_friends_report(spark, base, "3", "5").collect()}
    assert missing == {"3"}
    comb = pairs.pair_combined_friends_report(spark, base, "3", "7").collect()
    assert [(r["key"], r["value"]) for r in comb] == [("3 7", "[2, 1, 0, 10, 25, 25, 1, 2]")]


def test_users_with_friends_and_zips(spark, base, tmp_path):
    out = str(tmp_path / "users")
    reports.save_users_with_friends(spark, base, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines == ["0\t1", "1\t1", "10\t1", "2\t1", "25\t1", "3\t1", "7\t1"]
    out2 = str(tmp_path / "zips")
    reports.save_zip_directory(spark, base, out2)
    zl = [r["value"] for r in spark.read.text(out2).collect()]
    assert len(zl) == 9 and zl[0] == "0\t00501"


def test_text_files_as_source(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "part-0.txt").write_text("\n".join(FRIENDS) + "\n")
    (folder / "part-1.txt").write_text("8\t1,1,2\n\n9\t2, 1\n")
    df = text_lines(spark, str(folder), landed_at="2024-01-01 00:00:00")
    rows = sorted((os.path.basename(r["source_file"]), r["line_no"], r["line"]) for r in df.collect())
    assert rows[:3] == [("part-0.txt", 1, "0\t1,2,3"), ("part-0.txt", 2, "1\t0,3,7"),
                        ("part-0.txt", 3, "2\t0,3,7")]
    assert ("part-1.txt", 2, "") in rows and ("part-1.txt", 3, "9\t2, 1") in rows
    assert df.select("line_id").distinct().count() == len(rows)


def test_command_line(spark, base, tmp_path):
    from kinship.cli import main

    out = str(tmp_path / "mutual")
    main(["mutual_friends_report", "--input", base, "--output", out, "--a", "3", "--b", "7"])
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == sorted(["3\t2,1,0,10,25", "7\t25,1,2", "3 7\t[2, 1, 25]"])
    with pytest.raises(Exception):
        main(["mutual_friends_report", "--input", base, "--output", out, "--a", "3", "--b", "7"])
