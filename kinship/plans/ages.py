"""Jobs about ages: users' own ages, friends' ages, rankings by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.dates import age_on, as_of_date, lenient_birth_date
from kinship.functions.text import java_trim
from kinship.operators import ages as ages_op
from kinship.operators.skew import lookup_join
from kinship.operators.topk import top_k, top_k_per_group
from kinship.plans import common
from kinship.sources.lines import parse_score_lines, text_lines
from kinship.sources.sinks import float_text, key_value_line, write_lines


def user_ages(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, birth_date, age, valid for every current profile."""
    return common.profile_ages(spark, base, as_of)


def _contributions(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return ages_op.friend_age_contributions(
        common.current_lists(spark, base), common.profile_ages(spark, base, as_of))


def average_friend_age(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, n_counted, avg_age: mean age of each user's listed friends with profiles."""
    return ages_op.average_friend_age(_contributions(spark, base, as_of))


def birthday_reminders(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    """user_id, friend_id, first_name, birthday, turning for friends' birthdays in the ``days`` days from ``as_of``.

    Those born on 29 February have their birthday on 1 March in other years.
    Profiles are narrowed to these days before they meet the friend lists.
    """
    if not 1 <= days <= 365:
        raise ValueError("days must be from 1 to 365, so that nobody has two birthdays")
    start, born = as_of_date(as_of), F.col("birth_date")

    def in_year(year):
        return F.date_add(F.make_date(year, F.month(born), F.lit(1)), F.dayofmonth(born) - 1)

    soonest = F.when(in_year(F.year(start)) >= start, in_year(F.year(start))).otherwise(in_year(F.year(start) + 1))
    celebrated = (common.current_profiles(spark, base)
                  .select(F.col("user_id").alias("friend_id"), F.col("field_1").alias("first_name"),
                          lenient_birth_date("birth_raw").alias("birth_date"))
                  .withColumn("birthday", soonest).withColumn("turning", F.year("birthday") - F.year(born))
                  .where((F.col("birthday") < F.date_add(start, days)) & (F.col("turning") >= 1)))
    return lookup_join(common.edges(spark, base), celebrated, "friend_id").select(
        "user_id", "friend_id", "first_name", "birthday", "turning")


def average_age_by_first_name(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """key, n_users, score: mean age per value of profile field 1."""
    profiles = common.current_profiles(spark, base)
    age = age_on(lenient_birth_date("birth_raw"), as_of_date(as_of))
    return ages_op.average_age_by(profiles.select("field_1", age.alias("age")), "field_1")


def top_first_names_by_age(spark: SparkSession, base: str, as_of=None, k: int = 20) -> DataFrame:
    """rank, key, score: the k first names whose carriers are oldest on average."""
    scores = average_age_by_first_name(spark, base, as_of)
    best = top_k(scores, [F.desc("score"), F.desc("key")], k)
    return best.select("rank", "key", "score")


def top_users_by_friend_age(spark: SparkSession, base: str, as_of=None, k: int = 20) -> DataFrame:
    """rank, user_id, address, avg_age: the k users whose friends are oldest on average.

    The cut to k happens before the address lookup, so a ranked user without
    a profile leaves a gap instead of being replaced.
    """
    scores = average_friend_age(spark, base, as_of)
    best = top_k(scores, [F.desc("avg_age"), F.desc("user_id")], k)
    addresses = common.current_profiles(spark, base).select(
        "user_id", java_trim("address").alias("address"))
    return best.join(addresses, "user_id").select("rank", "user_id", "address", "avg_age")


def save_top_users_by_friend_age(spark: SparkSession, base: str, out: str, as_of=None,
                                 k: int = 20) -> None:
    """Write ``user_id<TAB>address<TAB>avg_age`` lines, avg_age as a 32-bit float."""
    top = top_users_by_friend_age(spark, base, as_of, k)
    line = key_value_line("user_id", "address", float_text("avg_age"))
    write_lines(top, line, out, order_by=[F.col("rank")])


def save_top_first_names_by_age(spark: SparkSession, base: str, out: str, as_of=None,
                                k: int = 20) -> None:
    """Write ``key<TAB>score`` lines in rank order, score as a 32-bit float."""
    top = top_first_names_by_age(spark, base, as_of, k)
    write_lines(top, key_value_line("key", float_text("score")), out, order_by=[F.col("rank")])


def top_user_details(spark: SparkSession, base: str) -> DataFrame:
    """line_id, key, score, field_1, address for score lines whose key names a profile.

    Profiles are matched on the trimmed user id; when trimmed ids collide
    the latest line wins.
    """
    from kinship.operators.latest import DELIVERY_ORDER, latest_per_key
    from kinship.sources.lines import parse_profile_lines

    scores = parse_score_lines(common.score_lines(spark, base)).where(F.col("score").isNotNull())
    prof = parse_profile_lines(common.profile_lines(spark, base).where(F.col("line") != ""),
                               keep=DELIVERY_ORDER)
    # Latest line per exact id first (the current profile), then per trimmed id.
    current = latest_per_key(prof, ["user_id"], ["field_1", "address", *DELIVERY_ORDER])
    trimmed = current.withColumn("key", java_trim("user_id"))
    details = latest_per_key(trimmed, ["key"], ["field_1", "address"])
    details = details.select("key", java_trim("field_1").alias("field_1"),
                             java_trim("address").alias("address"))
    return scores.join(details, "key").select("line_id", "key", "score", "field_1", "address")


def save_top_user_details(spark: SparkSession, base: str, out: str) -> None:
    """Write ``key<TAB>field_1<TAB>address<TAB>score`` lines."""
    d = top_user_details(spark, base)
    write_lines(d, key_value_line("key", "field_1", "address", float_text("score")), out)


def save_average_friend_age(spark: SparkSession, base: str, out: str, as_of=None) -> None:
    """Write ``user_id<TAB>average`` lines, the average as a 32-bit float."""
    write_lines(average_friend_age(spark, base, as_of), key_value_line("user_id", float_text("avg_age")), out)


def friend_age_changes(spark: SparkSession, base: str, as_of=None, earlier: str | None = None) -> DataFrame:
    """key, old_score, new_score, status: average friend ages now against an earlier run.

    ``earlier`` is a folder of ``key<TAB>average`` text lines, such as
    ``save_average_friend_age`` writes; without it, the ``score_lines`` table
    holds the earlier result.  Status is new, gone, same (as 32-bit floats) or changed.
    """
    lines = text_lines(spark, earlier) if earlier else common.score_lines(spark, base)
    old = (parse_score_lines(lines).where("score is not null").groupBy("key")
           .agg(F.max_by("score", "line_id").alias("old_score")))
    new = average_friend_age(spark, base, as_of).select(F.col("user_id").alias("key"), F.col("avg_age").alias("new_score"))
    status = (F.when(F.col("old_score").isNull(), "new").when(F.col("new_score").isNull(), "gone")
              .when(F.col("old_score").cast("float") == F.col("new_score").cast("float"), "same").otherwise("changed"))
    return old.join(new, "key", "full").select("key", "old_score", "new_score", status.alias("status"))


def oldest_friend(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, friend_id, age: each user's oldest listed friend with a readable birth date."""
    c = _contributions(spark, base, as_of).where("valid")
    # Greatest age, ties by smallest id: min over (-age, friend_id).
    best = c.groupBy("user_id").agg(
        F.min(F.struct((-F.col("age")).alias("neg_age"), F.col("friend_id"))).alias("_b"))
    return best.select("user_id", F.col("_b.friend_id").alias("friend_id"),
                       (-F.col("_b.neg_age")).cast("int").alias("age"))


def top_users_by_friend_age_per_state(spark: SparkSession, base: str, as_of=None,
                                      n: int = 5) -> DataFrame:
    """state, rank, user_id, avg_age: top n users per state by their friends' mean age."""
    scores = average_friend_age(spark, base, as_of)
    states = common.current_profiles(spark, base).select(
        "user_id", java_trim("state").alias("state")).where(
        F.col("state").isNotNull() & (F.col("state") != ""))
    ranked = top_k_per_group(scores.join(states, "user_id"), ["state"],
                             [F.desc("avg_age"), F.desc("user_id")], n)
    return ranked.select("state", "rank", "user_id", "avg_age")


def friend_age_gap(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, n_pairs, mean_gap: mean absolute age difference to friends."""
    ages = common.profile_ages(spark, base, as_of).where("valid").select("user_id", "age")
    e = common.edges(spark, base)
    mine = ages.withColumnRenamed("age", "age_u")
    theirs = ages.select(F.col("user_id").alias("friend_id"), F.col("age").alias("age_f"))
    pairs = lookup_join(e.join(mine, "user_id"), theirs, "friend_id")
    return pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(F.col("age_u") - F.col("age_f"))).alias("mean_gap"))


def birth_date_quality(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """outcome, n_users over current profiles: valid, future, invalid or missing."""
    from kinship.functions.dates import birth_date_is_valid, lenient_birth_date

    raw = F.col("birth_raw")
    outcome = (F.when(raw.isNull(), "missing")
               .when(~birth_date_is_valid(raw), "invalid")
               .when(lenient_birth_date(raw) > as_of_date(as_of), "future")
               .otherwise("valid"))
    prof = common.current_profiles(spark, base)
    return prof.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_users"))


def approx_friend_age_median(spark: SparkSession, base: str, as_of=None,
                             accuracy: int = 10000) -> DataFrame:
    """user_id, n_counted, median_est: approximate median of friends' ages.

    ``percentile_approx`` keeps a bounded quantile summary per user and
    merges summaries across tasks, so a user with a huge list never has its
    ages collected in one place.
    """
    c = _contributions(spark, base, as_of)
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_counted"),
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_est"))


def age_imputation(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, labelled, predicted_age: ages predicted from linked users' ages."""
    from kinship.operators import lists as L
    from kinship.operators.learn import impute_ages

    ages = common.profile_ages(spark, base, as_of).select("user_id", "age", "valid")
    links = L.undirected_links(common.edges(spark, base))
    return impute_ages(ages, links)


# Exact results as DuckDB statements, with as_of = today.
USER_AGES_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT user_id, birth_date, age, valid FROM ua""")

AVERAGE_FRIEND_AGE_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body="""
, contrib AS (SELECT c.user_id, a.age FROM (SELECT user_id, unnest(friends) AS friend_id FROM cl) c
              JOIN ua a ON a.user_id = c.friend_id)
SELECT user_id, CAST(count(*) AS INTEGER) AS n_counted, avg(age) AS avg_age FROM contrib GROUP BY user_id""")

AVERAGE_AGE_BY_FIRST_NAME_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT p.field_1 AS key, count(*) AS n_users, avg(a.age) AS score
FROM cp p JOIN ua a USING (user_id) WHERE p.field_1 IS NOT NULL GROUP BY p.field_1""")

TOP_FIRST_NAMES_BY_AGE_SQL = common.with_ctes(common.PROFILES_SQL, body="""
, s AS (SELECT p.field_1 AS key, avg(a.age) AS score
        FROM cp p JOIN ua a USING (user_id) WHERE p.field_1 IS NOT NULL GROUP BY p.field_1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, key DESC) AS INTEGER) AS rank, key, score
FROM s ORDER BY score DESC, key DESC LIMIT 20""")

TOP_USERS_BY_FRIEND_AGE_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body=r"""
, contrib AS (SELECT c.user_id, a.age FROM (SELECT user_id, unnest(friends) AS friend_id FROM cl) c
              JOIN ua a ON a.user_id = c.friend_id)
, s AS (SELECT user_id, avg(age) AS avg_age FROM contrib GROUP BY user_id)
, best AS (SELECT CAST(row_number() OVER (ORDER BY avg_age DESC, user_id DESC) AS INTEGER) AS rank,
                  user_id, avg_age FROM s ORDER BY avg_age DESC, user_id DESC LIMIT 20)
SELECT b.rank, b.user_id,
       regexp_replace(p.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS address, b.avg_age
FROM best b JOIN cp p USING (user_id)""")

OLDEST_FRIEND_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body="""
, contrib AS (SELECT c.user_id, c.friend_id, a.age FROM (SELECT user_id, unnest(friends) AS friend_id FROM cl) c
              JOIN ua a ON a.user_id = c.friend_id WHERE a.valid)
SELECT user_id, arg_min(friend_id, (-age, friend_id)) AS friend_id, CAST(max(age) AS INTEGER) AS age
FROM contrib GROUP BY user_id""")

FRIEND_AGE_GAP_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body="""
SELECT e.user_id, count(*) AS n_pairs, avg(abs(au.age - af.age)) AS mean_gap
FROM e JOIN ua au ON au.user_id = e.user_id AND au.valid
       JOIN ua af ON af.user_id = e.friend_id AND af.valid
GROUP BY e.user_id""")

BIRTH_DATE_QUALITY_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT CASE WHEN p.birth_raw IS NULL THEN 'missing' WHEN NOT a.valid THEN 'invalid'
            WHEN a.birth_date > current_date THEN 'future' ELSE 'valid' END AS outcome,
       count(*) AS n_users
FROM cp p JOIN ua a USING (user_id) GROUP BY 1""")

TOP_USER_DETAILS_SQL = common.with_ctes(common.PROFILES_SQL, body=r"""
, cpl AS (SELECT p.*, l.landed_at, l.source_file, l.line_no FROM cp p JOIN profile_lines l USING (line_id))
, d AS (SELECT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
               arg_max(field_1, (landed_at, source_file, line_no)) AS field_1,
               arg_max(address, (landed_at, source_file, line_no)) AS address
        FROM cpl GROUP BY 1)
, t AS (SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tl FROM score_lines)
, f AS (SELECT line_id, CASE WHEN tl = '' THEN [''] WHEN regexp_replace(tl, '\t+$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(tl, '\t+$', ''), chr(9)) END AS f FROM t)
, k AS (SELECT line_id, coalesce(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS key,
               regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM f)
, sc AS (SELECT line_id, key,
                CASE WHEN s IN ('NaN', 'Infinity', '-Infinity') THEN CAST(s AS DOUBLE)
                     WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
                END AS score FROM k)
SELECT sc.line_id, sc.key, sc.score,
       regexp_replace(d.field_1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field_1,
       regexp_replace(d.address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS address
FROM sc JOIN d USING (key) WHERE sc.score IS NOT NULL""")

TOP_USERS_BY_FRIEND_AGE_PER_STATE_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body=r"""
, contrib AS (SELECT c.user_id, a.age FROM (SELECT user_id, unnest(friends) AS friend_id FROM cl) c
              JOIN ua a ON a.user_id = c.friend_id)
, s AS (SELECT user_id, avg(age) AS avg_age FROM contrib GROUP BY user_id)
, st AS (SELECT user_id, regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state FROM cp)
, r AS (SELECT st.state, s.user_id, s.avg_age,
               CAST(row_number() OVER (PARTITION BY st.state ORDER BY s.avg_age DESC, s.user_id DESC) AS INTEGER) AS rank
        FROM s JOIN st USING (user_id) WHERE st.state IS NOT NULL AND st.state <> '')
SELECT state, rank, user_id, avg_age FROM r WHERE rank <= 5""")
