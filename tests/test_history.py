"""Histories, audits, reminders, search and outreach against plain Python, on made-up and sample tables."""

import datetime as dt
import os
import random
import re
import unicodedata
from collections import defaultdict

import pytest

from kinship.operators.coverage import widest_reach
from kinship.plans import ages, common, history, reports
from tests.conftest import EVENT_SCHEMA, LINE_SCHEMA, SNAPSHOT_SCHEMA, line_rows, write_tables

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def base(request, spark, data_dir, tmp_path_factory):
    if request.param != "made up":
        return os.path.join(data_dir, request.param)
    rng, ids = random.Random(5), [str(i) for i in range(9)]

    def day(limit):
        return START + dt.timedelta(days=rng.randrange(-2, limit))

    snapshots = [(10 * k + i, START + dt.timedelta(days=7 * k), rng.choice(ids), rng.choice([None, [*rng.choices(ids, k=4), None]]))
                 for k in range(4) for i in range(9)]
    feed = [(i, rng.choice(ids), rng.choice([*ids, None]), rng.choice(["add", " ADD", "remove", "block", None]), day(30), START, None)
            for i in range(300)]
    profiles = [f"{rng.choice(ids)},{rng.choice(['José-Ana ', 'Zoë', 'LI', '', 'İpek'])},{rng.choice(['Ng', 'de  la Cruz', 'ANA'])},"
                f"{rng.choice('ab')} St,x,NY,{rng.choice(['1', ''])},x,x,x,{rng.choice(['2/29/1980', '3/1/1990', '12/31/2030', 'n/a'])}"
                for _ in range(60)] + ["", ",,,", "7"]
    lines = [row for k in range(4) for row in line_rows(profiles[k::4], f"f{k % 3}", START + dt.timedelta(days=k // 2), 100 * k)]
    lists = line_rows([f"{i}\t{','.join(rng.choices(ids, k=5))}" for i in ids[2:]])
    return write_tables(spark, str(tmp_path_factory.mktemp("history")), friend_snapshots=(snapshots, SNAPSHOT_SCHEMA),
                        friend_events=(feed * 2, EVENT_SCHEMA), profile_lines=(lines, LINE_SCHEMA), friend_lists=(lists, LINE_SCHEMA))


@pytest.fixture(scope="module")
def snapshots(spark, base):
    """{moment: pairs}, oldest first."""
    found = defaultdict(set)
    for row in common.friend_snapshots(spark, base).collect():
        found[row.taken_at] |= {(row.user_id, f) for f in row.friends or [] if f not in (None, row.user_id)}
    return dict(sorted(found.items()))


@pytest.fixture(scope="module")
def changes(spark, base):
    """(event_time, event_id, pair, added) of the valid events in order."""
    rows = common.friend_events(spark, base).collect()
    return sorted({(r.event_time, r.event_id, (r.user_id, r.friend_id), action == "add") for r in rows
                   if (action := (r.action or "").strip().lower()) in ("add", "remove") and r.friend_id not in (None, r.user_id)})


@pytest.fixture(scope="module")
def friends(spark, base):
    return {r.user_id: set(r.nbrs) for r in common.neighbours(spark, base).collect()}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(str, rows)))
    return rows


def test_feed_errors(spark, base, snapshots, changes):
    want, moments = set(), list(snapshots)
    for before, now in zip(moments, moments[1:]):
        expected = set(snapshots[before])
        for at, _, pair, added in changes:
            if before < at <= now:
                (expected.add if added else expected.discard)(pair)
        want |= {(now, *p, "expected_only") for p in expected - snapshots[now]}
        want |= {(now, *p, "snapshot_only") for p in snapshots[now] - expected}
    assert set(rows_of(history.audit_change_feed(spark, base))) == want and want


def plain_periods(snapshots, changes):
    points = defaultdict(dict)
    for at, _, pair, added in changes:
        if not snapshots or at > min(snapshots):
            points[pair][at] = added
    for pair in set(points).union(*snapshots.values()):
        points[pair].update({at: pair in held for at, held in snapshots.items()})
    out = set()
    for pair, states in points.items():
        since = None
        for at in sorted(states):
            if states[at] and since is None:
                since = at
            elif not states[at] and since is not None:
                out.add((*pair, since, at))
                since = None
        if since is not None:
            out.add((*pair, since, None))
    return out


def test_friendship_periods(spark, base, snapshots, changes):
    assert set(rows_of(history.friendship_history(spark, base))) == plain_periods(snapshots, changes)


def test_friendships_without_snapshots_start_with_the_feed(spark, tmp_folder):
    feed = [(i, "a", "b", action, START + dt.timedelta(days=i), START, None) for i, action in enumerate(["remove", "add", "add", "remove"])]
    write_tables(spark, tmp_folder, friend_events=(feed, EVENT_SCHEMA))
    assert rows_of(history.friendship_history(spark, tmp_folder)) == [
        ("a", "b", START + dt.timedelta(days=1), START + dt.timedelta(days=3))]


def test_profile_versions(spark, base, tmp_path):
    lines = common.profile_lines(spark, base)
    last = defaultdict(dict)
    for r in sorted(lines.collect(), key=lambda r: (r.source_file, r.line_no)):
        if r.line:
            fields = r.line.rstrip(",").split(",") if r.line.rstrip(",") else []
            fields += [None] * (11 - len(fields))
            last[fields[0]][r.landed_at] = tuple(fields[i] for i in (1, 3, 5, 6, 10))
    want = set()
    for user, versions in last.items():
        starts, before = [], None
        for at in sorted(versions):
            if versions[at] != before:
                starts.append(at)
            before = versions[at]
        want |= {(user, at, end, *versions[at]) for at, end in zip(starts, [*starts[1:], None])}
    assert set(rows_of(history.profile_history(spark, base))) == want
    store = str(tmp_path / "store")
    history.add_profile_lines(store, 0, lines.where("line_id % 3 = 0"))
    history.add_profile_lines(store, 1, lines.where("line_id % 3 > 0"))
    history.add_profile_lines(store, 2, lines.where("line_id % 2 = 0"))
    assert set(rows_of(history.stored_profile_history(spark, store))) == want


def test_recommendations_against_later_additions(spark, base, snapshots, changes):
    want, moments = defaultdict(lambda: [0, 0]), list(snapshots)
    for before, now in zip(moments, moments[1:]):
        listed = defaultdict(set)
        for user, friend in snapshots[before]:
            listed[user].add(friend)
        added = {pair for at, _, pair, add in changes if add and before < at <= now}
        for user, own in list(listed.items()):
            mutual = defaultdict(int)
            for friend in own:
                for candidate in listed.get(friend, ()):
                    mutual[candidate] += candidate not in own and candidate != user
            best = sorted((-n, candidate.encode()) for candidate, n in mutual.items() if n)[:3]
            for rank, (_, candidate) in enumerate(best, 1):
                want[before, rank][0] += 1
                want[before, rank][1] += (user, candidate.decode()) in added
    got = rows_of(history.recommendation_backtest(spark, base, n=3))
    assert set(got) == {(*key, offered, taken, taken / offered) for key, (offered, taken) in want.items()} and got


@pytest.mark.parametrize("as_of,days", [("2024-02-26", 7), ("2023-02-26", 4), ("2023-12-30", 365)])
def test_birthdays(spark, base, friends, as_of, days):
    start, want = dt.date.fromisoformat(as_of), set()
    names = {r.user_id: r.field_1 for r in common.current_profiles(spark, base).collect()}
    born = {r.user_id: r.birth_date for r in ages.user_ages(spark, base).where("valid").collect()}
    for day in (start + dt.timedelta(days=i) for i in range(days)):
        leap = (day + dt.timedelta(days=-1)).day == 29
        dates = {(day.month, day.day)} | ({(2, 29)} if (day.month, day.day) == (3, 1) and not leap else set())
        due = {u for u, b in born.items() if (b.month, b.day) in dates and day.year > b.year}
        want |= {(user, f, names[f], day, day.year - born[f].year) for user, own in friends.items() for f in own & due}
    assert set(rows_of(ages.birthday_reminders(spark, base, as_of, days))) == want


def test_nobody_has_two_birthdays(spark, base):
    with pytest.raises(ValueError):
        ages.birthday_reminders(spark, base, days=366)


def test_people_search(spark, base, friends):
    last, index = {}, defaultdict(set)
    for r in sorted(common.profile_lines(spark, base).collect(), key=lambda r: (r.landed_at, r.source_file, r.line_no)):
        if r.line:
            fields = r.line.split(",")
            last[fields[0]] = fields[1:3]
    for user, names in last.items():
        for name in names:
            plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
            for word in re.findall(r"[^\W_]+", plain.lower()):
                index[word].add(user)
    known = {u: sum(u in own for own in friends.values()) for u in last}
    want = {(term, len(users), tuple(sorted(users, key=lambda u: (-known[u], u.encode())))) for term, users in index.items()}
    got = reports.people_search_index(spark, base).collect()
    assert {(r.term, r.n_users, tuple(r.user_ids)) for r in got} == want and len(got) == len(want)


def plain_seeds(friends, candidates, k):
    audience = defaultdict(set)
    for user, own in friends.items():
        for friend in own & candidates:
            audience[friend].add(user)
    reached, out = set(), []
    while len(out) < k and audience:
        best = min(audience, key=lambda u: (-len(audience[u] - reached), u.encode()))
        if not (new := audience[best] - reached):
            break
        reached |= new
        out.append((len(out) + 1, best, len(audience[best]), len(new), len(reached)))
    return out


def test_seeds_end_when_nobody_is_left(spark):
    friends = {"a": {"x", "y"}, "b": {"x"}, "c": {"y", "z"}, "d": {"q"}, "e": set()}
    nbrs = spark.createDataFrame([(u, sorted(own)) for u, own in friends.items()], "user_id string, nbrs array<string>")
    some = spark.createDataFrame([("x",), ("y",), ("z",), ("z",)], "user_id string")
    assert rows_of(widest_reach(nbrs, some, 9)) == plain_seeds(friends, {"x", "y", "z"}, 9) == [(1, "x", 2, 2, 2), (2, "y", 2, 1, 3)]
