"""Reference SQL (DuckDB dialect) for the hotel-review analyses, used by the
tests on the ``hotel_reviews`` and ``stopwords`` tables registered as
views."""

_ROWS = "rows AS (SELECT * FROM hotel_reviews WHERE id <> 'id')"

_STOP = r"""stop AS (
  SELECT DISTINCT lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
  FROM stopwords
  WHERE lower(regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> ''
)"""

# Token occurrences of the raw (lower-cased) review text.
_TOKENS = """tokens AS (
  SELECT * FROM (
    SELECT category, aspect, sentiment,
           unnest(string_split_regex(lower(review), '[ ",()*]+')) AS word
    FROM rows WHERE review IS NOT NULL)
  WHERE word <> ''
)"""

# Token occurrences of the cleaned review text: white-space pieces that are
# not stop words, split into tokens.
_CLEAN_TOKENS = r"""pieces AS (
  SELECT * FROM (
    SELECT category, aspect, sentiment,
           unnest(string_split_regex(lower(review), '[ \t\n\v\f\r]+')) AS piece
    FROM rows WHERE review IS NOT NULL)
  WHERE piece <> '' AND piece NOT IN (SELECT word FROM stop)
),
ctokens AS (
  SELECT * FROM (
    SELECT category, aspect, sentiment, unnest(string_split_regex(piece, '[ ",()*]+')) AS word
    FROM pieces)
  WHERE word <> ''
)"""

STOPWORD_LIST = f"WITH {_STOP} SELECT word FROM stop"

WORD_FREQUENCIES = f"""
WITH {_ROWS}, {_TOKENS}
SELECT word, count(*) AS freq FROM tokens GROUP BY word
"""

REVIEW_STATS_JOB = f"""
WITH {_ROWS}, {_TOKENS},
top AS (SELECT word, count(*) AS n FROM tokens GROUP BY word ORDER BY n DESC, word LIMIT 5)
SELECT 'top_words' AS output, word AS label, n FROM top
UNION ALL SELECT 'category', category, count(*) FROM rows GROUP BY category
UNION ALL SELECT 'aspect', aspect, count(*) FROM rows GROUP BY aspect
"""

ASPECT_CATEGORY_SENTIMENT_COUNTS = f"""
WITH {_ROWS}
SELECT aspect, category, sentiment, count(*) AS n_reviews FROM rows GROUP BY ALL
"""

TOP_ASPECT_BY_SENTIMENT_JOB = f"""
WITH {_ROWS},
c AS (SELECT sentiment, aspect, count(*) AS n FROM rows
      WHERE sentiment IN ('negative', 'positive') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, aspect ASC NULLS LAST) AS k
      FROM c)
SELECT sentiment, aspect, n AS n_reviews FROM r WHERE k = 1
"""

SENTIMENT_TOP_WORDS_JOB = f"""
WITH {_ROWS}, {_STOP}, {_CLEAN_TOKENS},
c AS (SELECT sentiment, category, word, count(*) AS freq FROM ctokens
      WHERE sentiment IN ('positive', 'negative') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment, category ORDER BY freq DESC, word) AS k
      FROM c)
SELECT sentiment, category, CAST(k AS INTEGER) AS rank, word, freq FROM r WHERE k <= 5
"""

CATEGORY_TOP_WORDS_JOB = f"""
WITH {_ROWS}, {_STOP}, {_CLEAN_TOKENS},
c AS (SELECT category, word, count(*) AS freq FROM ctokens GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY freq DESC, word) AS k FROM c)
SELECT category, CAST(k AS INTEGER) AS rank, word, freq FROM r WHERE k <= 5
"""

CATEGORY_WORD_BAGS = f"""
WITH {_ROWS}, {_STOP}, {_CLEAN_TOKENS},
c AS (SELECT category, word, count(*) AS freq FROM ctokens GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY freq DESC, word) AS k FROM c)
SELECT category,
       '{{' || string_agg('(' || word || ',' || CAST(freq AS VARCHAR) || ')', ',' ORDER BY k) || '}}'
         AS top_words
FROM r WHERE k <= 5 GROUP BY category
"""

REVIEW_CLEAN_JOB = rf"""
WITH {_ROWS}, {_STOP}
SELECT id,
       CASE WHEN review IS NULL THEN NULL ELSE
         array_to_string([p FOR p IN string_split_regex(lower(review), '[ \t\n\v\f\r]+')
                          IF p <> '' AND NOT list_contains(s.words, p)], ' ')
       END AS clean_review,
       aspect, category, sentiment
FROM rows, (SELECT coalesce(list(word), []) AS words FROM stop) AS s
"""

TOP_WORDS = f"""
WITH {_ROWS}, {_TOKENS}
SELECT word, count(*) AS freq FROM tokens GROUP BY word ORDER BY freq DESC, word LIMIT 5
"""

REVIEWS_BY_CATEGORY = f"WITH {_ROWS} SELECT category, count(*) AS n_reviews FROM rows GROUP BY 1"
REVIEWS_BY_ASPECT = f"WITH {_ROWS} SELECT aspect, count(*) AS n_reviews FROM rows GROUP BY 1"


def _top_aspect(sentiment: str) -> str:
    return f"""
WITH {_ROWS}
SELECT aspect, count(*) AS n_reviews FROM rows WHERE sentiment = '{sentiment}'
GROUP BY aspect ORDER BY n_reviews DESC, aspect ASC NULLS LAST LIMIT 1
"""


TOP_NEGATIVE_ASPECT = _top_aspect("negative")
TOP_POSITIVE_ASPECT = _top_aspect("positive")

SENTIMENT_WORD_SCORES = f"""
WITH {_ROWS}, r AS (SELECT row_number() OVER () AS n, * FROM rows WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')),
s AS (SELECT count(*) FILTER (sentiment = 'positive') AS p, count(*) FILTER (sentiment = 'negative') AS n FROM r),
w AS (SELECT DISTINCT n, sentiment, unnest(string_split_regex(lower(review), '[ ",()*]+')) AS word FROM r),
c AS (SELECT word, count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'negative') AS n_negative
      FROM w WHERE word <> '' GROUP BY word)
SELECT c.*, ((n_positive + 1) / (s.p + 2)) / ((n_negative + 1) / (s.n + 2)) AS ratio FROM c, s
"""

BY_QUERY = {
    "sentiment_word_scores": SENTIMENT_WORD_SCORES,
    "top_words": TOP_WORDS,
    "reviews_by_category": REVIEWS_BY_CATEGORY,
    "reviews_by_aspect": REVIEWS_BY_ASPECT,
    "top_negative_aspect": TOP_NEGATIVE_ASPECT,
    "top_positive_aspect": TOP_POSITIVE_ASPECT,
    "stopword_list": STOPWORD_LIST,
    "word_frequencies": WORD_FREQUENCIES,
    "review_stats_job": REVIEW_STATS_JOB,
    "aspect_category_sentiment_counts": ASPECT_CATEGORY_SENTIMENT_COUNTS,
    "top_aspect_by_sentiment_job": TOP_ASPECT_BY_SENTIMENT_JOB,
    "sentiment_top_words_job": SENTIMENT_TOP_WORDS_JOB,
    "category_top_words_job": CATEGORY_TOP_WORDS_JOB,
    "category_word_bags": CATEGORY_WORD_BAGS,
    "review_clean_job": REVIEW_CLEAN_JOB,
}
