"""Reference SQL (DuckDB dialect) for the movie-rating analyses, used by the
tests to check the Spark plans on the same input tables, registered as
views named ``ratings``, ``movies``, ``users`` and ``occupations``.

Means are rounded half up through a decimal cast, so an exact tie such as
2.675 rounds up although its double is slightly below it.
"""

# Shared definitions: valid ratings, one listing per movie and per user,
# genre tags, age in whole years.
_VALID = r"""
valid AS (
  SELECT user_id, movie_id, CAST(rt AS DOUBLE) AS rating, ts, source_file
  FROM (SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS rt FROM ratings)
  WHERE regexp_full_match(rt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
)"""

_MDIM = r"""
mdim AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1
),
mgen AS (
  SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, regexp_replace(unnest(string_split(genres, '|')), '^\s+|\s+$', '', 'g') AS g
    FROM mdim WHERE genres IS NOT NULL)
  WHERE g <> ''
)"""

_UDIM = r"""
udim AS (
  SELECT user_id, gender, age, occupation_id, zip,
         CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age_years
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                                          occupation_id DESC NULLS LAST, zip DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1
)"""

_YEAR = ("CASE WHEN ts BETWEEN -62135596800 AND 253402300799 "
         "THEN lpad(CAST(year(make_timestamp(ts * 1000000)) AS VARCHAR), 4, '0') "
         "ELSE 'Unknown' END")

_AGE_GROUP = """CASE WHEN age_years IS NULL THEN 'Unknown'
       WHEN age_years < 18 THEN 'Under 18' WHEN age_years <= 24 THEN '18-24'
       WHEN age_years <= 34 THEN '25-34' WHEN age_years <= 44 THEN '35-44'
       WHEN age_years <= 49 THEN '45-49' WHEN age_years <= 55 THEN '50-55'
       ELSE '56+' END"""


def _r2(expr: str, scale: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


def _movie_stats(scale: int, rank_expr: str) -> str:
    return f"""
WITH {_VALID}, {_MDIM},
per AS (SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM valid GROUP BY movie_id),
stats AS (SELECT movie_id, {_r2('mean', scale)} AS avg_rating, n, mean FROM per),
best AS (SELECT movie_id FROM stats WHERE n >= 5 ORDER BY {rank_expr} DESC, movie_id LIMIT 1)
SELECT s.movie_id, coalesce(m.title, 'Unknown') AS title, s.avg_rating, s.n AS n_ratings,
       s.movie_id IN (SELECT movie_id FROM best) AS is_top
FROM stats s LEFT JOIN mdim m USING (movie_id)
"""


MOVIE_AVG_BEST_JOB = _movie_stats(1, "mean")
MOVIE_STATS_REPORT_JOB = _movie_stats(2, "avg_rating")

GENRE_AVG_JOB = f"""
WITH {_VALID}, {_MDIM}
SELECT g.genre, {_r2('avg(v.rating)')} AS avg_rating, count(*) AS n_ratings
FROM valid v JOIN mgen g USING (movie_id)
GROUP BY g.genre
"""

_GENRE_OR_UNKNOWN = f"""
vg AS (
  SELECT v.*, coalesce(g.genre, 'Unknown') AS genre
  FROM valid v LEFT JOIN mgen g USING (movie_id)
)"""

GENRE_STATS_REPORT_JOB = f"""
WITH {_VALID}, {_MDIM}, {_GENRE_OR_UNKNOWN}
SELECT genre, {_r2('avg(rating)')} AS avg_rating, count(*) AS n_ratings
FROM vg GROUP BY genre
"""

MOVIE_GENDER_WIDE_JOB = f"""
WITH {_VALID}, {_MDIM}, {_UDIM}
SELECT v.movie_id, coalesce(any_value(m.title), 'Unknown') AS title,
       coalesce({_r2("avg(CASE WHEN u.gender = 'M' THEN v.rating END)")}, 0.0) AS male_avg,
       coalesce({_r2("avg(CASE WHEN u.gender = 'F' THEN v.rating END)")}, 0.0) AS female_avg
FROM valid v LEFT JOIN udim u USING (user_id) LEFT JOIN mdim m USING (movie_id)
GROUP BY v.movie_id
"""

MOVIE_GENDER_REPORT_JOB = f"""
WITH {_VALID}, {_MDIM}, {_UDIM}
SELECT v.movie_id, coalesce(any_value(m.title), 'Unknown') AS title,
       CASE WHEN u.user_id IS NULL THEN 'U' ELSE u.gender END AS gender,
       {_r2('avg(v.rating)')} AS avg_rating, count(*) AS n_ratings
FROM valid v LEFT JOIN udim u USING (user_id) LEFT JOIN mdim m USING (movie_id)
GROUP BY v.movie_id, 3
"""

MOVIE_AGE_GROUP_REPORT_JOB = f"""
WITH {_VALID}, {_MDIM}, {_UDIM}
SELECT v.movie_id, coalesce(any_value(m.title), 'Unknown') AS title,
       {_AGE_GROUP} AS age_group,
       {_r2('avg(v.rating)')} AS avg_rating, count(*) AS n_ratings
FROM valid v LEFT JOIN udim u USING (user_id) LEFT JOIN mdim m USING (movie_id)
GROUP BY v.movie_id, 3
"""

MOVIE_AGE_PIVOT = f"""
WITH {_VALID}, {_MDIM}, {_UDIM}
SELECT v.movie_id, coalesce(any_value(m.title), 'Unknown') AS title,
       {_r2('avg(CASE WHEN age_years >= 0 AND age_years < 18 THEN v.rating END)')} AS avg_0_18,
       {_r2('avg(CASE WHEN age_years >= 18 AND age_years < 35 THEN v.rating END)')} AS avg_18_35,
       {_r2('avg(CASE WHEN age_years >= 35 AND age_years < 50 THEN v.rating END)')} AS avg_35_50,
       {_r2('avg(CASE WHEN age_years >= 50 THEN v.rating END)')} AS avg_50_plus
FROM valid v LEFT JOIN udim u USING (user_id) LEFT JOIN mdim m USING (movie_id)
GROUP BY v.movie_id
"""

_OCC = f"""
vo AS (
  SELECT v.*, coalesce(o.occupation, 'Other/Unknown') AS occupation
  FROM valid v LEFT JOIN udim u USING (user_id)
  LEFT JOIN occupations o ON o.occupation_id = u.occupation_id
)"""

OCCUPATION_REPORT_JOB = f"""
WITH {_VALID}, {_UDIM}, {_OCC}
SELECT occupation, {_r2('avg(rating)')} AS avg_rating, count(*) AS n_ratings
FROM vo GROUP BY occupation
"""

YEARLY_REPORT_JOB = f"""
WITH {_VALID}
SELECT {_YEAR} AS year, {_r2('avg(rating)')} AS avg_rating, count(*) AS n_ratings
FROM valid GROUP BY 1
"""

GENRE_YEAR_STATS = f"""
WITH {_VALID}, {_MDIM}, {_GENRE_OR_UNKNOWN}
SELECT genre, {_YEAR} AS year, {_r2('avg(rating)')} AS avg_rating, count(*) AS n_ratings
FROM vg GROUP BY 1, 2
"""

OCCUPATION_GENRE_STATS = f"""
WITH {_VALID}, {_MDIM}, {_UDIM}, {_OCC},
vog AS (SELECT vo.*, coalesce(g.genre, 'Unknown') AS genre FROM vo LEFT JOIN mgen g USING (movie_id))
SELECT occupation, genre, {_r2('avg(rating)')} AS avg_rating, count(*) AS n_ratings
FROM vog GROUP BY 1, 2
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_VALID}, {_MDIM},
per AS (SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM valid GROUP BY movie_id HAVING count(*) >= 5),
ranked AS (
  SELECT g.genre, p.movie_id, m.title, p.mean, p.n,
         row_number() OVER (PARTITION BY g.genre ORDER BY p.mean DESC, p.movie_id) AS rnk
  FROM per p JOIN mgen g USING (movie_id) JOIN mdim m USING (movie_id)
)
SELECT genre, CAST(rnk AS INTEGER) AS rank, movie_id, title, {_r2('mean')} AS avg_rating,
       n AS n_ratings
FROM ranked WHERE rnk <= 10
"""

USER_RATING_ACTIVITY = f"""
WITH {_VALID}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       {_r2('avg(rating)')} AS avg_rating,
       min(CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000) END) AS first_at,
       max(CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000) END) AS last_at
FROM valid GROUP BY user_id
"""

MOVIE_DIMENSION_DEDUP = rf"""
WITH {_MDIM}
SELECT movie_id, title, genres,
       CASE WHEN genres IS NULL THEN [] ELSE
         list_filter(tags, lambda t, i: t <> '' AND list_position(tags, t) = i) END AS genre_tags
FROM (SELECT *, list_transform(string_split(genres, '|'),
                               lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')) AS tags
      FROM mdim)
"""

USER_DIMENSION_DEDUP = f"""
WITH {_UDIM}
SELECT user_id, gender, age, occupation_id, zip, age_years, {_AGE_GROUP} AS age_group FROM udim
"""

RATING_REJECTS = r"""
SELECT user_id, movie_id, rating, ts, source_file,
       CASE WHEN rating IS NULL OR regexp_replace(rating, '^\s+|\s+$', '', 'g') = '' THEN 'missing'
            ELSE 'not_a_number' END AS reason
FROM ratings
WHERE rating IS NULL OR NOT regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                                              '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
"""

RATINGS_INGEST = f"""
WITH {_VALID}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(ts * 1000000) END AS rated_at,
       source_file
FROM valid
"""

RATINGS_QUALITY_REPORT = r"""
WITH d AS (
  SELECT user_id, movie_id, rating, ts, source_file, count(*) AS copies
  FROM ratings GROUP BY ALL
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                     '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN copies ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                     '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 0 ELSE copies END) AS BIGINT) AS n_rejected,
       CAST(sum(CASE WHEN ts IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_null_ts,
       CAST(sum(CASE WHEN ts IS NOT NULL AND ts NOT BETWEEN -62135596800 AND 253402300799
                     THEN copies ELSE 0 END) AS BIGINT) AS n_bad_ts,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeats
FROM d GROUP BY source_file
"""

TOP_RATED_MOVIE = f"""
WITH {_VALID}, {_MDIM},
per AS (SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM valid GROUP BY movie_id)
SELECT p.movie_id, coalesce(m.title, 'Unknown') AS title, {_r2('p.mean')} AS avg_rating,
       p.n AS n_ratings
FROM per p LEFT JOIN mdim m USING (movie_id)
WHERE p.n >= 5 ORDER BY p.mean DESC, p.movie_id LIMIT 1
"""

RATING_REJECTS_BY_REASON = f"""
WITH rejects AS ({RATING_REJECTS})
SELECT source_file, reason, count(*) AS n_rejected FROM rejects GROUP BY 1, 2
"""

MOVIE_RATING_TREND = f"""
WITH {_VALID}, {_MDIM}
SELECT v.movie_id, coalesce(any_value(m.title), 'Unknown') AS title,
       strftime(make_timestamp(v.ts * 1000000), '%Y-%m') AS month,
       {_r2('avg(v.rating)')} AS avg_rating, count(*) AS n_ratings
FROM valid v LEFT JOIN mdim m USING (movie_id)
WHERE v.ts BETWEEN -62135596800 AND 253402300799
GROUP BY v.movie_id, 3
"""

BY_QUERY = {
    "rating_rejects_by_reason": RATING_REJECTS_BY_REASON,
    "movie_rating_trend": MOVIE_RATING_TREND,
    "top_rated_movie": TOP_RATED_MOVIE,
    "movie_avg_best_job": MOVIE_AVG_BEST_JOB,
    "movie_stats_report_job": MOVIE_STATS_REPORT_JOB,
    "genre_avg_job": GENRE_AVG_JOB,
    "genre_stats_report_job": GENRE_STATS_REPORT_JOB,
    "movie_gender_wide_job": MOVIE_GENDER_WIDE_JOB,
    "movie_gender_report_job": MOVIE_GENDER_REPORT_JOB,
    "movie_age_group_report_job": MOVIE_AGE_GROUP_REPORT_JOB,
    "movie_age_pivot": MOVIE_AGE_PIVOT,
    "occupation_report_job": OCCUPATION_REPORT_JOB,
    "yearly_report_job": YEARLY_REPORT_JOB,
    "genre_year_stats": GENRE_YEAR_STATS,
    "occupation_genre_stats": OCCUPATION_GENRE_STATS,
    "top_movies_per_genre": TOP_MOVIES_PER_GENRE,
    "user_rating_activity": USER_RATING_ACTIVITY,
    "movie_dimension_dedup": MOVIE_DIMENSION_DEDUP,
    "user_dimension_dedup": USER_DIMENSION_DEDUP,
    "rating_rejects": RATING_REJECTS,
    "ratings_ingest": RATINGS_INGEST,
    "ratings_quality_report": RATINGS_QUALITY_REPORT,
}
