import datetime as dt

from pyspark.sql import functions as F

from kinship.functions.dates import age_on, birth_date_is_valid, lenient_birth_date
from kinship.sources.lines import parse_friend_lines, parse_profile_lines, parse_score_lines
from tests.conftest import LINE_SCHEMA, line_rows

TAB = "\t"


def friend_case(spark, text):
    df = spark.createDataFrame(line_rows([text]), LINE_SCHEMA)
    row = parse_friend_lines(df).first()
    return row["user_id"], row["friends"], row["n_fields"]


def test_friend_line_edge_cases(spark):
    cases = {
        f"8{TAB}1,1,2": ("8", ["1", "1", "2"], 2),
        f"9{TAB}2, 1": ("9", ["2", " 1"], 2),
        f"11{TAB} ": ("11", [], 2),
        f"12{TAB}1,2{TAB}x": ("12", ["1", "2"], 3),
        f"13{TAB}1,2{TAB}": ("13", ["1", "2"], 2),
        f"14{TAB}1,,2,,": ("14", ["1", "", "2"], 2),
        f"15{TAB},": ("15", [], 2),
        f" 3{TAB}1": (" 3", ["1"], 2),
        f"{TAB}1,2": ("", ["1", "2"], 2),
        "": ("", [], 1),
        "6": ("6", [], 1),
        f"5{TAB}": ("5", [], 1),
        f"7{TAB}1,2\r": ("7", ["1", "2"], 2),
    }
    for text, expected in cases.items():
        assert friend_case(spark, text) == expected, repr(text)


def test_profile_fields_and_shift(spark):
    lines = ["1,Ann,x,12 Oak St, Apt 4,Town,CA,90210,US,ann,a@x,01/02/1990",
             "2,Bo,x,3 Elm,Town,NY,00501",
             "",
             "3,Cy,x,4 Elm,Town,TX,12345,US,cy,c@x,03/04/1980\r"]
    df = spark.createDataFrame(line_rows(lines), LINE_SCHEMA)
    rows = {r["line_id"]: r for r in parse_profile_lines(df).collect()}
    assert rows[0]["zip"] == "CA" and rows[0]["n_fields"] == 12
    assert rows[1]["zip"] == "00501" and rows[1]["birth_raw"] is None and rows[1]["n_fields"] == 7
    assert rows[2]["user_id"] == "" and rows[2]["field_1"] is None and rows[2]["n_fields"] == 1
    assert rows[3]["birth_raw"] == "03/04/1980\r"


def test_score_lines(spark):
    lines = ["1\t41.5", "  2514 \t 39.0563  ", "k 5.0", "x\tNaN", "y\tabc", "z\t4.5E1",
             "w\tInfinity", "v\t-", "", "05\t33.8664\r", "u\t1.0\textra"]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(lines)],
                               "line_id bigint, source_file string, line string")
    got = {r["line_id"]: (r["key"], r["score"]) for r in parse_score_lines(df).collect()}
    assert got[0] == ("1", 41.5)
    assert got[1] == ("2514", 39.0563)
    assert got[2] == ("k 5.0", None)
    assert got[3][0] == "x" and got[3][1] != got[3][1]
    assert got[4] == ("y", None)
    assert got[5] == ("z", 45.0)
    assert got[6] == ("w", float("inf"))
    assert got[7] == ("v", None)
    assert got[8] == ("", None)
    assert got[9] == ("05", 33.8664)
    assert got[10] == ("u", 1.0)


def test_lenient_birth_dates_and_ages(spark):
    cases = [
        ("03/01/1990", dt.date(1990, 3, 1), 34, 33),
        ("03/01/1992", dt.date(1992, 3, 1), 31, 30),
        ("7/4/1970", dt.date(1970, 7, 4), 53, 52),
        ("02/30/1971", dt.date(1971, 3, 2), 52, 51),
        ("13/01/1990", dt.date(1991, 1, 1), 33, 32),
        ("00/00/1990", dt.date(1989, 11, 30), 34, 33),
        (" 1/5/1990x", dt.date(1990, 1, 5), 34, 33),
        ("1/5/90", dt.date(90, 1, 5), 1934, 1933),
        ("01/01/2030", dt.date(2030, 1, 1), -6, -7),
        ("1990-01-05", None, 0, 0),
        ("unknown", None, 0, 0),
        ("", None, 0, 0),
        (None, None, 0, 0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    out = df.select(
        lenient_birth_date("raw").alias("d"), birth_date_is_valid("raw").alias("ok"),
        age_on(lenient_birth_date("raw"), F.lit("2024-02-29").cast("date")).alias("a1"),
        age_on(lenient_birth_date("raw"), F.lit("2023-03-01").cast("date")).alias("a2"),
    ).collect()
    for (raw, date, a1, a2), row in zip(cases, out):
        assert row["d"] == date, raw
        assert row["ok"] == (date is not None), raw
        assert (row["a1"], row["a2"]) == (a1, a2), raw
