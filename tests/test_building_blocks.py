
from kinship.operators import lists as L
from kinship.sources.lines import parse_friend_lines, parse_profile_lines
from tests.conftest import LINE_SCHEMA, line_rows


def test_line_filters_and_lookups(spark):
    raw = spark.createDataFrame(line_rows(["1\t2,3", "2\t", "3\t1\tx", "4", "5\t1"]), LINE_SCHEMA)
    adj = parse_friend_lines(raw)
    assert sorted(r["user_id"] for r in L.with_friend_list(adj).collect()) == ["1", "3", "5"]
    assert sorted(r["user_id"] for r in L.well_formed(adj).collect()) == ["1", "5"]
    assert [r["user_id"] for r in L.lists_of(adj, ["5"]).collect()] == ["5"]
    ids = spark.createDataFrame([("1",), ("1",), ("9",)], "user_id string")
    assert [r["user_id"] for r in L.lists_of(adj, ids).collect()] == ["1"]
    users = L.distinct_users(L.with_friend_list(adj))
    assert sorted(tuple(r) for r in users.collect()) == [("1", 1), ("3", 1), ("5", 1)]


def test_profile_positions_and_details(spark):
    raw = spark.createDataFrame(line_rows([" 7 ,Ann,x, 1 Oak ,x,CA,00501"]), LINE_SCHEMA)
    custom = parse_profile_lines(raw, positions={"user_id": 0, "zip": 6, "city": 4})
    assert custom.first()["city"] == "x" and custom.first()["zip"] == "00501"
    prof = parse_profile_lines(raw)
    assert L.user_zips(prof).first()["zip"] == "00501"
    d = L.user_details(prof, "address").first()
    assert (d["user_id"], d["address"]) == ("7", "1 Oak")


def test_tagged_union(spark):
    a = spark.createDataFrame([("k", "1")], "key string, value string")
    b = spark.createDataFrame([("k", "2")], "key string, value string")
    rows = sorted(tuple(r) for r in L.tagged_union({"F1": a, "F2": b}).collect())
    assert rows == [("k", "1", "F1"), ("k", "2", "F2")]
