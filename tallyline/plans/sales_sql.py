"""DuckDB reference queries for the sales jobs. Tests compare each job with its query on the same tables."""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,]*),'

_CHART_FIELDS_CTE = f"""
fields AS (
    SELECT file_id, line_no, line_text,
           [nullif(CASE WHEN f LIKE '"%",' THEN replace(f[2:-3], '""', '"') ELSE f[1:-2] END, '')
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}')] AS f
    FROM chart_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ' || chr(9)) <> ''
)"""


def _parse_integer_sql(index: int, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[+-]?[0-9]+') THEN try_cast(f[{index}] AS {sql_type}) END"


def _parse_amount_sql(index: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[+-]?[0-9.]+') THEN try_cast(f[{index}] AS double) END"


def _rounded_sum_sql(column: str, decimals: int = 2) -> str:
    return f"round(sum(CASE WHEN isfinite({column}) THEN {column}::decimal(38, 9) END), {decimals})::double"


_CHART_CTES = f"""{_CHART_FIELDS_CTE},
charts AS (
    SELECT *, {_parse_integer_sql(1, "bigint")} AS sales_rank, f[2] AS title, f[3] AS platform,
           {_parse_integer_sql(4, "int")} AS release_year, f[5] AS genre, f[6] AS publisher,
           {_parse_amount_sql(7)} AS na_sales, {_parse_amount_sql(8)} AS eu_sales, {_parse_amount_sql(9)} AS jp_sales,
           {_parse_amount_sql(10)} AS other_sales, {_parse_amount_sql(11)} AS global_sales
    FROM fields
)"""

_TOTALS = f"{_rounded_sum_sql('eu_sales')} AS eu_total, {_rounded_sum_sql('global_sales')} AS global_total"

CHART_RECORDS = (
    f"WITH {_CHART_CTES} SELECT * EXCLUDE (file_id, line_no, line_text, f) FROM charts"
)

REJECTED_CHART_RECORDS = f"""
WITH {_CHART_CTES}
SELECT file_id, line_no,
       CASE WHEN len(f) <> 11 THEN 'field_count'
            WHEN list_count(f[1:3] || f[5:11]) < 10 THEN 'missing_value'
            WHEN sales_rank + na_sales + eu_sales + jp_sales + other_sales + global_sales IS NULL
              OR (release_year IS NULL AND f[4] <> 'N/A') THEN 'bad_number' END AS reason,
       line_text
FROM charts
WHERE reason IS NOT NULL
"""

TOP_PUBLISHER_YEARLY_SALES = f"""
WITH {_CHART_CTES},
kept AS (SELECT * FROM charts WHERE publisher IS NOT NULL AND release_year BETWEEN 2000 AND 2009)
SELECT publisher, release_year, {_TOTALS}
FROM kept
WHERE publisher = (
    SELECT publisher FROM kept GROUP BY ALL ORDER BY {_rounded_sum_sql("eu_sales", 6)} DESC NULLS LAST, publisher LIMIT 1
)
GROUP BY ALL
ORDER BY release_year
"""

PUBLISHER_YEARLY_TOTALS = f"""
WITH {_CHART_CTES}
SELECT publisher, release_year, count(*) AS releases, {_TOTALS}
FROM charts
WHERE publisher IS NOT NULL AND release_year IS NOT NULL
GROUP BY ALL
"""

PUBLISHER_TOTALS = f"""
SELECT *, rank() OVER (ORDER BY eu_total DESC NULLS LAST) AS eu_rank
FROM (
    SELECT publisher, count(*) AS releases, {_TOTALS}
    FROM title_sales
    WHERE publisher IS NOT NULL AND release_year BETWEEN 2000 AND 2009
    GROUP BY ALL
)
"""

GENRE_LEADER_YEARLY_SALES = f"""
WITH kept AS (SELECT * FROM title_sales WHERE publisher IS NOT NULL AND release_year BETWEEN 2000 AND 2009),
leaders AS (
    SELECT genre, publisher
    FROM kept
    GROUP BY genre, publisher
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY {_rounded_sum_sql("eu_sales", 6)} DESC NULLS LAST, publisher) = 1
)
SELECT genre, release_year, publisher, {_TOTALS}
FROM kept JOIN leaders USING (genre, publisher)
GROUP BY ALL
"""

REGIONAL_LEADERS_BY_YEAR = f"""
WITH amounts AS (
    SELECT release_year, publisher, unnest(['NA', 'EU', 'JP', 'Other', 'Global']) AS market,
           unnest([na_sales, eu_sales, jp_sales, other_sales, global_sales]) AS amount
    FROM title_sales
    WHERE publisher IS NOT NULL AND release_year IS NOT NULL
),
publishers AS (SELECT release_year, market, publisher, {_rounded_sum_sql("amount")} AS sales_total FROM amounts GROUP BY ALL),
markets AS (SELECT release_year, market, {_rounded_sum_sql("amount")} AS market_total FROM amounts GROUP BY ALL)
SELECT *
FROM publishers JOIN markets USING (release_year, market)
WHERE sales_total > 0
QUALIFY sales_total = max(sales_total) OVER (PARTITION BY release_year, market)
"""

TOP_TITLES_PER_GENRE = f"""
WITH titles AS (
    SELECT genre, title, {_rounded_sum_sql("global_sales")} AS global_total, count(DISTINCT platform) AS platforms,
           min(release_year) AS first_year
    FROM title_sales
    WHERE genre IS NOT NULL AND title IS NOT NULL
    GROUP BY ALL
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY global_total DESC NULLS LAST, title))::int AS place,
       title, global_total, platforms, first_year
FROM titles
QUALIFY place <= 10
"""

PUBLISHER_MARKET_SHARE = f"""
WITH used AS (SELECT * FROM title_sales WHERE publisher IS NOT NULL AND release_year IS NOT NULL),
totals AS (SELECT publisher, release_year, {_rounded_sum_sql("global_sales")} AS global_total FROM used GROUP BY ALL),
years AS (SELECT release_year, {_rounded_sum_sql("global_sales")} AS year_total FROM used GROUP BY ALL)
SELECT t.*, t.global_total / nullif(year_total, 0) AS market_share,
       t.global_total / nullif(earlier.global_total, 0) AS growth_factor
FROM totals t
JOIN years USING (release_year)
LEFT JOIN totals earlier ON earlier.publisher = t.publisher AND earlier.release_year = t.release_year - 1
"""

_DIMENSIONS = ("publisher", "genre", "platform", "release_year")
_GROUPING_LABELS = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in _DIMENSIONS
)
_MARKET_TOTALS = ", ".join(
    f"{_rounded_sum_sql(f'{market}_sales')} AS {market}_total"
    for market in ("na", "eu", "jp", "other", "global")
)

SALES_CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', {_GROUPING_LABELS}), ''), 'total') AS grouped_by, {", ".join(_DIMENSIONS)},
       count(*) AS releases, count(DISTINCT title) AS titles, {_MARKET_TOTALS}
FROM title_sales
GROUP BY CUBE ({", ".join(_DIMENSIONS)})
HAVING releases > 0
"""
