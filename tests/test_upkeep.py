"""Jobs that keep tables current, import text and compare runs, against plain Python on small made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from kinship import cli
from kinship.plans import ages, common, erasure, events, friendships, graph, lines as line_jobs, pairs, reports
from kinship.sources.lines import text_lines
from tests.conftest import EVENT_SCHEMA, LINE_SCHEMA, PAIR_SCHEMA, line_rows, write_tables

START = dt.datetime(2024, 1, 1)


def moment(days):
    return START + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def tables():
    rng, ids = random.Random(3), [str(i) for i in range(14)]
    lines = [row for batch in range(3) for row in line_rows(
        [f"{u}\t{','.join(rng.choices(ids, k=rng.randrange(6)))}" for u in ids[:11] if rng.random() < 0.8] + ["", "x\ta\tb"],
        f"file-{batch}", moment(7 * batch), 100 * batch)]
    feed = [(i, rng.choice(ids), rng.choice([*ids, None]), rng.choice(["add", " ADD", "remove", "block", None]),
             moment(rng.choice([rng.randrange(30), 7])), moment(40), "web") for i in range(400)]
    return lines, feed + feed[:50]


@pytest.fixture(scope="module")
def base(spark, tables, tmp_path_factory):
    lines, feed = tables
    profiles = [f"{i},N{i % 3},x,{i} Oak St,x,x,0{i}000,x,x,x,{'unknown' if i == 4 else f'01/0{i % 9 + 1}/19{70 + i}'}"
                for i in range(2, 13)]
    return write_tables(spark, str(tmp_path_factory.mktemp("upkeep")), friend_lists=(lines, LINE_SCHEMA),
                        profile_lines=(line_rows(profiles), LINE_SCHEMA), friend_events=(feed, EVENT_SCHEMA),
                        score_lines=([(0, "s", "3\t44.5"), (1, "s", "99\t1.0"), (2, "s", "03\t2")],
                                     "line_id bigint, source_file string, line string"),
                        pair_requests=([(0, "3", "5", START), (1, "5", " 3", START), (2, "5", "6", START), (3, None, "7", START)],
                                       PAIR_SCHEMA))


def current_lists(lines):
    """{user: (friends, landed_at)} by the latest line with two fields."""
    found = {}
    for _, source, number, landed, text in sorted(lines, key=lambda r: (r[3], r[1], r[2])):
        fields = text.rstrip("\t").split("\t")
        if len(fields) == 2:
            found[fields[0]] = [f for f in fields[1].split(",")], landed
    return found


def up_to_date(lines, feed):
    current, out = current_lists(lines), {}
    for user, (friends, _) in current.items():
        out.update({(user, f): ("list", None) for f in friends if f != user})
    for _, user, friend, action, at, *_ in sorted(feed, key=lambda e: (e[4], e[0])):
        action = (action or "").strip().lower()
        if friend and friend != user and action in ("add", "remove") and (user not in current or at > current[user][1]):
            out[user, friend] = ("feed", at) if action == "add" else None
    return {(*pair, *how) for pair, how in out.items() if how}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_friendships_up_to_date(spark, base, tables):
    got = friendships.friendships_up_to_date(spark, base).collect()
    assert {tuple(r) for r in got} == up_to_date(*tables) and len(got) == len(up_to_date(*tables))


def test_store_takes_deliveries_in_any_order_and_again(spark, tables, base, tmp_path):
    lines, events_, store = common.friend_lines(spark, base), common.friend_events(spark, base), str(tmp_path / "store")
    friendships.add_deliveries(store, 0, lines.where("line_id >= 100"), events_.where("event_id % 2 = 0"))
    friendships.add_deliveries(store, 1, lines.where("line_id < 200"), events_.where("event_id % 3 > 0"))
    friendships.add_deliveries(store, 2, events=events_)
    want = up_to_date(*tables)
    assert {tuple(r) for r in friendships.stored_friendships(spark, store).collect()} == want
    friendships.add_deliveries(store, 2, events=events_)
    friendships.add_deliveries(store, 3, lines, events_)
    assert {tuple(r) for r in friendships.stored_friendships(spark, store).collect()} == want


def test_erased_users_are_gone(spark, base, tmp_path):
    out, ids = str(tmp_path / "clean"), ["3", "5"]
    found = {(r.source_table, r.row_id): (r.change, r.line) for r in erasure.erase_users(spark, base, ids).collect()}
    assert found["score_lines", 0] == ("removed", None) and ("score_lines", 2) not in found
    assert {k for t, k in found if t == "pair_requests"} == {0, 1, 2}
    erasure.save_without_users(spark, base, out, ids)
    assert erasure.erase_users(spark, out, ids).count() == 0
    assert common.friend_events(spark, out).schema == common.friend_events(spark, base).schema
    after = {r.line_id: r.line for r in common.friend_lines(spark, out).collect()}
    for r in common.friend_lines(spark, base).collect():
        user, _, friends = r.line.partition("\t")
        want = None if user in ids else user + ("\t" + ",".join(f for f in friends.split(",") if f not in ids) if "\t" in r.line else "")
        assert after.get(r.line_id) == want


def test_erasure_keeps_all_other_text(spark):
    lines = ["a\t3, b ,, 3 ,03\tx=3\t", " 3\tb", "a\t3", "a", "3", "a\tb\r", "a\t\t3"]
    table = spark.createDataFrame(line_rows(lines), LINE_SCHEMA)
    got = [r.line for r in erasure.cleaned("friend_lists", table, ["3"]).orderBy("line_id").collect()]
    assert got == ["a\t b ,,03\tx=3\t", "a\t", "a", "a\tb\r", "a\t\t3"]


def test_retention_has_rows_for_empty_weeks(spark, tmp_folder):
    feed = [(i, user, None, None, moment(day), moment(day), None)
            for i, (user, day) in enumerate([("a", 0), ("b", 6.9), ("a", 7), ("c", 21), ("a", 21.5), ("a", 21.5)])]
    write_tables(spark, tmp_folder, friend_events=(feed, EVENT_SCHEMA))
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 22)
    assert rows_of(events.weekly_retention(spark, tmp_folder)) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5), (last, 0, 1, 1, 1.0)]


def test_overview_has_one_row_per_user(spark, base, tables):
    lines, feed = tables
    current = current_lists(lines)
    friends = {u: {f for f in own if f != u} for u, (own, _) in current.items()}
    got = {r.user_id: r for r in reports.user_overview(spark, base, "2024-02-29").collect()}
    assert set(got) == set(current) | {str(i) for i in range(2, 13)}
    for user, r in got.items():
        own = {e[0]: e[4] for e in feed if e[1] == user}
        assert r.n_friends == (len(friends[user]) if user in friends else None)
        assert r.n_listers == sum(user in f for f in friends.values())
        assert (r.n_events, r.last_event) == (len(own), max(own.values(), default=None))
    assert got["4"].age is None and got["2"].age == 52 and got["2"].first_name == "N2"


def test_commands_read_text_folders_and_earlier_results(spark, base, tmp_path):
    folders = {"friends": common.friend_lines(spark, base), "users": common.profile_lines(spark, base)}
    for name, lines in folders.items():
        lines.orderBy("landed_at", "source_file", "line_no").select("line").coalesce(1).write.text(str(tmp_path / name))
    given = ["--friends", str(tmp_path / "friends"), "--users", str(tmp_path / "users"), "--as-of", "2024-02-29"]
    cli.main(["average_friend_age", *given, "--output", str(tmp_path / "ages")])
    cli.main(["friend_zips_report", *given, "--output", str(tmp_path / "zips"), "--a", "3", "--b", "5"])
    got = ages.friend_age_changes(spark, base, "2024-02-29", str(tmp_path / "ages"))
    assert {r.status for r in got.collect()} == {"same"}
    want = [f"{r.friend_id}\t{r.zip}" for r in pairs.friend_zips_report(spark, base, "3", "5").orderBy("pos").collect()]
    assert [r.value for r in spark.read.text(str(tmp_path / "zips")).collect()] == want and want
    status = {r.key: r.status for r in ages.friend_age_changes(spark, base, "2024-02-29").collect()}
    assert status["99"] == status["03"] == "gone" and status.pop("3") == "changed"
    assert {s for key, s in status.items() if key not in ("99", "03")} == {"new"}


def test_details_match_trimmed_keys(spark, tmp_folder):
    """Of profiles whose ids only differ in spaces the latest counts; repeated keys keep their rows, unknown ones go."""
    early = line_rows(["7,Old,x,1 Elm St", " 7,Ann , x, 2 Elm St ", "8,Bo,x,3 Elm St", "", "9"])
    late = line_rows(["8 ,Cy,x,4 Elm St"], "file-b", moment(7), 50)
    scores = [(i, "s", line) for i, line in enumerate(["7\t1.5", " 7 \t2", "7\tabc", "8\t3", "404\t4", "9\t5", ""])]
    write_tables(spark, tmp_folder, profile_lines=(early + late, LINE_SCHEMA),
                 score_lines=(scores, "line_id bigint, source_file string, line string"))
    assert rows_of(ages.top_user_details(spark, tmp_folder)) == [
        (0, "7", 1.5, "Ann", "2 Elm St"), (1, "7", 2.0, "Ann", "2 Elm St"), (3, "8", 3.0, "Cy", "4 Elm St"), (5, "9", 5.0, None, None)]


def test_text_comes_back_byte_for_byte_however_files_are_split(spark, tmp_path):
    text = "a\tb\r\n\n  x  y\r z\n" + "".join(f"{i}\t{'q' * (i % 90)}\n" for i in range(3000)) + "last"
    (tmp_path / "one.txt").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = text_lines(spark, str(tmp_path)).orderBy("line_no").collect()
            assert [r.line for r in rows] == text.split("\n") and [r.line_no for r in rows] == list(range(1, len(rows) + 1))
            assert len({r.line_id for r in rows}) == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_explained_recommendations_name_all_mutual_friends(spark, base, tables):
    friends = {u: {f for f in own if f != u} for u, (own, _) in current_lists(tables[0]).items()}
    want = set()
    for user, own in friends.items():
        via = defaultdict(list)
        for x in own:
            for c in friends.get(x, ()):
                if c != user and c not in own:
                    via[c].append(x)
        best = sorted(via, key=lambda c: (-len(via[c]), c))[:3]
        want |= {(user, i + 1, c, len(via[c]), tuple(sorted(via[c]))) for i, c in enumerate(best)}
    got = graph.friend_recommendations_explained(spark, base, 3).collect()
    assert {(*r[:4], tuple(r.via)) for r in got} == want and len(got) == len(want)


def communities(links):
    """Labels by plain Python: most common among own and linked, ties to few links, then the smallest id."""
    def order(label):
        return len(links[label]), label

    history = [{u: u for u in links}]
    while len(history) < 2 or history[-1] not in history[-3:-1]:
        now = history[-1]
        votes = {u: Counter([now[u], *(now[v] for v in links[u])]) for u in links}
        history.append({u: min(votes[u], key=lambda label: (-votes[u][label], order(label))) for u in links})
    return {u: min(history[-1][u], history[-2][u], key=order) for u in links}


def test_event_store_takes_events_in_any_order_and_again(spark, base, tmp_path):
    feed, store = common.friend_events(spark, base), str(tmp_path / "store")
    want = rows_of(events.friendship_state_from_events(spark, base))
    events.add_events(store, 0, feed.where("event_id % 2 = 0"))
    assert rows_of(events.stored_friendship_state(spark, store)) != want
    events.add_events(store, 1, feed.where("event_id % 3 > 0"))
    events.add_events(store, 2, feed)
    events.add_events(store, 2, feed)
    assert rows_of(events.stored_friendship_state(spark, store)) == want


@pytest.mark.parametrize("name,check", [("friend_lists", line_jobs.friend_line_status), ("profile_lines", line_jobs.profile_line_status)])
def test_checked_lines_are_parted(spark, base, tmp_path, name, check):
    lines, table, bad = common.load_table(spark, base, name), str(tmp_path / f"{name}.parquet"), str(tmp_path / "bad")
    line_jobs.save_checked_lines(check(lines), table, bad)
    usable, rest = common.load_table(spark, str(tmp_path), name), spark.read.parquet(bad)
    assert rest.count() and rest.where("status = 'ok'").count() == 0
    assert usable.columns == lines.columns and check(usable).where("status != 'ok'").count() == 0
    columns = ["line_id", "source_file", "line_no", "line"]
    assert rows_of(usable.select(columns).union(rest.select(columns))) == rows_of(lines.select(columns))
