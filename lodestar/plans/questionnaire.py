"""Questionnaire jobs: validating new users' answers, their ratings and the questions to ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.answers import DIGITS_ANY_SCRIPT, DIGITS_ASCII
from lodestar.functions.hashing import md5_digest
from lodestar.operators import answers as an
from lodestar.operators import ratings as rt
from lodestar.session import job_dir
from lodestar.sources.sinks import write_quarantine
from lodestar.sources.tables import read_table

QUESTIONS_PER_USER = 40
POOL_SIZE = 200


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_answers")


def validate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer with its integer value, ``accepted`` flag and reject reason.

    Rejected answers are also written, with their reason, to a quarantine table.
    """
    v = an.validate_answers(_answers(spark, data_dir))
    write_quarantine(an.rejected_answers(v), f"{job_dir(spark, 'validate_answers', data_dir)}/rejected")
    return v


# Answer text with every decimal digit of any script mapped to ASCII.
_ASCII_ANSWER_SQL = f"translate(answer, '{DIGITS_ANY_SCRIPT}', '{DIGITS_ASCII}')"

VALIDATE_ANSWERS_SQL = f"""
WITH n AS (SELECT *, {_ASCII_ANSWER_SQL} AS t FROM rating_answers),
j AS (
  SELECT *, CASE WHEN answer IS NULL THEN 'missing'
                 WHEN NOT regexp_full_match(t, '[+-]?[0-9]+') THEN 'not_integer'
                 WHEN NOT regexp_full_match(t, '[+]?0*[0-5]|-0+') THEN 'out_of_range' END AS reason
  FROM n
)
SELECT user_id, item_id, answer, answered_at,
       CASE WHEN reason IS NULL THEN TRY_CAST(t AS INTEGER) END AS value,
       reason IS NULL AS accepted, reason
FROM j
"""

# Current accepted answer per (user, movie) as a DOUBLE rating.
NEW_USER_RATINGS_SQL = f"""
SELECT user_id, item_id, CAST(arg_max(value, answered_at) AS DOUBLE) AS rating
FROM ({VALIDATE_ANSWERS_SQL}) WHERE accepted GROUP BY user_id, item_id
"""


def answer_quality_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new user: answers, accepted, reject reasons and distinct accepted movies."""
    return an.answer_quality_by_user(_answers(spark, data_dir))


ANSWER_QUALITY_BY_USER_SQL = f"""
SELECT user_id, count(*) AS answers, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE reason = 'missing') AS missing,
       count(*) FILTER (WHERE reason = 'not_integer') AS not_integer,
       count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
       count(DISTINCT item_id) FILTER (WHERE accepted) AS movies
FROM ({VALIDATE_ANSWERS_SQL}) GROUP BY user_id
"""


def liked_ratings_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users' current accepted answers at or above their own mean."""
    return an.liked_new_user_ratings(_answers(spark, data_dir))


LIKED_RATINGS_INCLUSIVE_SQL = f"""
WITH r AS ({NEW_USER_RATINGS_SQL}),
m AS (SELECT user_id, avg(rating) AS mean FROM r GROUP BY user_id)
SELECT r.user_id, r.item_id, r.rating, m.mean FROM r JOIN m USING (user_id) WHERE r.rating >= m.mean
"""


def append_new_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored non-NULL ratings stacked with new users' current accepted answers."""
    return an.append_new_user_ratings(read_table(spark, data_dir, "movie_ratings"), _answers(spark, data_dir))


APPEND_NEW_USER_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, 'stored' AS source FROM movie_ratings WHERE rating IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, 'new' AS source FROM ({NEW_USER_RATINGS_SQL})
"""


def questionnaire(pool: DataFrame, users: DataFrame, seed: int = 18, per_user: int = QUESTIONS_PER_USER) -> DataFrame:
    """For each user, ``per_user`` pool items ordered by the seeded MD5 of (user, item).

    The caller bounds the pool (here the ``POOL_SIZE`` most rated items): its ids are
    collected once and attached to every user as one array literal, each user's
    draw is a sort of that small array, and titles come back through a broadcast
    join with the pool — no shuffle of users and no user-by-item join.
    """
    bounded = pool.select("item_id", "title")
    ids = sorted(r[0] for r in bounded.select("item_id").collect())
    id_array = F.lit(ids).cast("array<int>") if ids else F.array().cast("array<int>")
    drawn = users.select("user_id").distinct().select(
        "user_id",
        F.slice(
            F.array_sort(
                F.transform(
                    id_array,
                    lambda i: F.struct(md5_digest(seed, F.col("user_id"), i).alias("h"), i.alias("item_id")),
                )
            ),
            1,
            per_user,
        ).alias("q"),
    )
    picks = drawn.select("user_id", F.posexplode("q").alias("pos", "p")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("p.item_id").alias("item_id")
    )
    return picks.join(F.broadcast(bounded), "item_id", "inner").select("user_id", "position", "item_id", "title")


def questionnaire_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 movies per new user, drawn reproducibly from the 200 most rated catalog movies."""
    top = rt.most_rated_items(read_table(spark, data_dir, "movie_ratings"), POOL_SIZE)
    pool = top.join(read_table(spark, data_dir, "movie_catalog").select("item_id", "title"), "item_id", "inner")
    return questionnaire(pool, _answers(spark, data_dir))


QUESTIONNAIRE_ITEMS_SQL = """
WITH top AS (SELECT item_id FROM (SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id)
             ORDER BY n DESC, item_id LIMIT 200),
pool AS (SELECT c.item_id, c.title FROM top JOIN movie_catalog c USING (item_id)),
users AS (SELECT DISTINCT user_id FROM rating_answers)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, title FROM (
  SELECT u.user_id, p.item_id, p.title,
         row_number() OVER (PARTITION BY u.user_id ORDER BY md5(concat_ws(':', '18', u.user_id, p.item_id))) AS position
  FROM users u CROSS JOIN pool p
) WHERE position <= 40
"""
