"""Reference DuckDB SQL for the word jobs, over the same tables. Tests compare each job's output with its query."""

_BAD_HYPHEN = "regexp_matches(word, '^-|-$|--')"

_WORD_CTES = f"""
lines AS (SELECT *, if(lang = 'en', 'English', 'Finnish') AS language FROM article_lines WHERE lang IN ('en', 'fi')),
tokens AS (
    SELECT article_id, line_no, token_no::int AS token_no, language, token,
           if(lang = 'en', regexp_replace(token, '[^A-Za-z-]', '', 'g'),
                           regexp_replace(token, '[^A-Za-zåäöÅÄÖ-]', '', 'g')) AS kept,
           lower(kept) AS word,
           CASE WHEN word = '' THEN 'nothing_left'
                WHEN {_BAD_HYPHEN} THEN 'bad_hyphen'
                WHEN lang = 'fi' AND word LIKE '%wiki%' THEN 'prohibited'
                WHEN length(word) = 1 AND NOT (lang = 'en' AND word IN ('a', 'i')) THEN 'one_letter'
                WHEN kept <> token THEN 'repaired' ELSE 'intact' END AS outcome
    FROM (
        SELECT * EXCLUDE (line_text), unnest(string_split(line_text, ' ')) AS token,
               generate_subscripts(string_split(line_text, ' '), 1) AS token_no
        FROM lines
    )
),
words AS (SELECT *, length(word)::int AS word_length FROM tokens WHERE outcome IN ('intact', 'repaired')),
counts AS (SELECT language, word, count(*) AS word_count, word_length FROM words GROUP BY ALL),
strict_counts AS (
    SELECT language, word, count(*) AS word_count, word_length FROM words WHERE outcome = 'intact' GROUP BY ALL
)"""


def _top_words_sql(counts_table: str, condition: str, limit: int) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY word_count DESC, word))::int AS place, word, word_count
FROM {counts_table}
WHERE {condition}
QUALIFY place <= {limit}"""


def _longest_frequent_word_sql(counts_table: str) -> str:
    return f"""
SELECT word, word_length, sum(word_count)::bigint AS word_count
FROM {counts_table} c
GROUP BY ALL
HAVING sum(c.word_count) >= 150
ORDER BY word_length DESC, word
LIMIT 1"""


def _average_word_length_sql(counts_table: str) -> str:
    return f"""
SELECT language, sum(word_count)::bigint AS total_words, sum(word_count * word_length)::bigint AS total_letters,
       ((200 * total_letters + total_words) // (2 * total_words)) / 100 AS average_word_length
FROM {counts_table}
GROUP BY language"""


_ENGLISH_FILTER = "language = 'English'"
_FINNISH_FIVE_LETTER_FILTER = "language = 'Finnish' AND word_length = 5"


def _word_report_sql(counts_table: str) -> str:
    return f"""
WITH {_WORD_CTES}
SELECT 'top_words' AS question, 'English' AS language, *, NULL::double AS average_length
FROM ({_top_words_sql(counts_table, _ENGLISH_FILTER, 10)})
UNION ALL
SELECT 'top_five_letter_words', 'Finnish', *, NULL FROM ({_top_words_sql(counts_table, _FINNISH_FIVE_LETTER_FILTER, 5)})
UNION ALL
SELECT 'longest_frequent_word', 'both', 1, word, word_count, NULL FROM ({_longest_frequent_word_sql(counts_table)})
UNION ALL
SELECT 'average_word_length', language, 1, NULL, total_words, average_word_length FROM ({_average_word_length_sql(counts_table)})
"""


CLEAN_WORDS = (
    f"WITH {_WORD_CTES} SELECT article_id, line_no, token_no, language, word FROM words"
)
WORD_COUNTS = f"WITH {_WORD_CTES} SELECT * FROM counts"
WORD_COUNTS_STRICT = f"WITH {_WORD_CTES} SELECT * FROM strict_counts"
TOP_ENGLISH_WORDS = f"WITH {_WORD_CTES} {_top_words_sql('counts', _ENGLISH_FILTER, 10)}"
TOP_FINNISH_FIVE_LETTER_WORDS = (
    f"WITH {_WORD_CTES} {_top_words_sql('counts', _FINNISH_FIVE_LETTER_FILTER, 5)}"
)
LONGEST_FREQUENT_WORD = f"WITH {_WORD_CTES} {_longest_frequent_word_sql('counts')}"
AVERAGE_WORD_LENGTH = f"WITH {_WORD_CTES} {_average_word_length_sql('counts')}"
WORD_REPORT = _word_report_sql("counts")
WORD_REPORT_STRICT = _word_report_sql("strict_counts")

WORD_COUNTS_BY_RULES = f"""
WITH tokens AS (
    SELECT lang, token, count(*) AS tokens
    FROM (SELECT lang, unnest(string_split(line_text, ' ')) AS token FROM article_lines)
    GROUP BY ALL
),
cleaned AS (
    SELECT *, lower(translate(token, translate(token, '-' || letters || upper(letters), ''), '')) AS word
    FROM tokens JOIN language_rules USING (lang)
)
SELECT lang, word, language_name AS language, sum(tokens)::bigint AS word_count, length(word)::int AS word_length
FROM cleaned
WHERE word <> '' AND NOT {_BAD_HYPHEN}
  AND (length(word) > 1 OR list_contains(one_letter_words, word))
  AND (coalesce(prohibited_text, '') = '' OR NOT contains(word, prohibited_text))
GROUP BY ALL
"""

CORPUS_TOTALS = f"""
WITH {_WORD_CTES},
figures AS (
    SELECT language, 'lenient' AS cleaning, sum(word_count) AS total, count(*) AS different FROM counts GROUP BY ALL
    UNION ALL
    SELECT language, 'strict', sum(word_count), count(*) FROM strict_counts GROUP BY ALL
)
SELECT language, cleaning, line_count, coalesce(total, 0)::bigint AS total_words,
       coalesce(different, 0) AS distinct_words
FROM (SELECT language, count(*) AS line_count, unnest(['lenient', 'strict']) AS cleaning FROM lines GROUP BY language)
LEFT JOIN figures USING (language, cleaning)
"""

TOKEN_OUTCOMES = f"""
WITH {_WORD_CTES}
SELECT language, outcome, sum(n)::bigint AS tokens, count(*) AS distinct_tokens,
       first(token ORDER BY n DESC, token) AS top_token
FROM (SELECT language, outcome, token, count(*) AS n FROM tokens WHERE token <> '' GROUP BY ALL)
GROUP BY ALL
"""

ARTICLE_WORD_STATS = f"""
WITH {_WORD_CTES}
SELECT language, article_id, line_count, count(word) AS total_words, count(DISTINCT word) AS distinct_words,
       avg(word_length) AS average_word_length, first(word ORDER BY word_length DESC, word) AS longest_word
FROM (SELECT language, article_id, count(*) AS line_count FROM lines GROUP BY ALL)
LEFT JOIN words USING (language, article_id)
GROUP BY ALL
"""

TOP_WORDS_PER_LENGTH = f"""
WITH {_WORD_CTES}
SELECT language, word_length, (row_number() OVER (class ORDER BY word_count DESC, word))::int AS place, word,
       word_count, (sum(word_count) OVER class)::bigint AS length_total
FROM counts
WINDOW class AS (PARTITION BY language, word_length)
QUALIFY place <= 5
"""

SHARED_VOCABULARY = f"""
WITH {_WORD_CTES},
shares AS (SELECT *, word_count / sum(word_count) OVER (PARTITION BY language) AS share FROM counts)
SELECT word, e.word_count AS english_count, f.word_count AS finnish_count,
       e.word_count + f.word_count AS word_count, e.share / f.share AS rate_ratio
FROM shares e JOIN shares f USING (word)
WHERE e.language = 'English' AND f.language = 'Finnish'
"""

VOCABULARY_COVERAGE = f"""
WITH {_WORD_CTES}
SELECT language, word, word_count, row_number() OVER ranking AS place,
       sum(word_count) OVER ranking / sum(word_count) OVER (PARTITION BY language) AS covered_share
FROM counts
WINDOW ranking AS (PARTITION BY language ORDER BY word_count DESC, word)
"""

ARTICLE_KEYWORDS = f"""
WITH {_WORD_CTES},
spread AS (
    SELECT language, article_id, word, count(*) AS word_count,
           count(*) OVER (PARTITION BY language, word) AS article_count,
           count(DISTINCT article_id) OVER (PARTITION BY language) AS articles
    FROM words
    GROUP BY language, article_id, word
)
SELECT language, article_id,
       (row_number() OVER (PARTITION BY language, article_id ORDER BY round(score, 6) DESC, word))::int AS place,
       word, word_count, article_count, score
FROM (SELECT *, word_count * ln(articles / article_count) AS score FROM spread)
WHERE score > 0
QUALIFY place <= 10
"""
