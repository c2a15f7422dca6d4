"""Reference SQL (DuckDB dialect) for the text-feed jobs."""

# Tokens of the non-null lines, split on single spaces with trailing empties dropped.
TOKENS_CTE = r"""
WITH split_lines AS (
    SELECT line_id, file, arrived_at, line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM text_lines WHERE line IS NOT NULL
), tokens AS (
    SELECT line_id, file, arrived_at, unnest(words) AS word FROM split_lines
)
"""

WORD_COUNT_SQL = TOKENS_CTE + """
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + """
, totals AS (SELECT word, count(*) AS total FROM tokens GROUP BY word)
SELECT word, unnest(range(1, total + 1)) AS count FROM totals
"""

WORD_COUNT_PER_FILE_SQL = TOKENS_CTE + """
SELECT file, word, count(*) AS count FROM tokens GROUP BY file, word
"""

DAILY_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT make_date(1970, 1, 1) + CAST(epoch_us(arrived_at) // 86400000000 AS INTEGER) AS day,
       word, count(*) AS count
FROM tokens GROUP BY ALL
"""

TOP_WORDS_SQL = TOKENS_CTE + """
, counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word) ASC) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, encode(word) ASC LIMIT 100
"""

FEED_SIZE_SQL = TOKENS_CTE + """
SELECT (SELECT count(*) FROM text_lines WHERE line IS NOT NULL) AS lines,
       (SELECT count(*) FROM tokens) AS tokens,
       (SELECT count(DISTINCT word) FROM tokens) AS distinct_words
"""

FEED_VALIDATION_SQL = r"""
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t\r]+')) AS blank_lines,
       coalesce(sum(CASE WHEN line IS NULL THEN 0
                         WHEN line = '' THEN 1
                         WHEN rtrim(line, ' ') = '' THEN 0
                         ELSE len(string_split(rtrim(line, ' '), ' ')) END), 0) AS tokens
FROM text_lines GROUP BY file
"""

WORD_INDEX_SQL = """
WITH split AS (
    SELECT line_id, file, line_no, string_split(line, ' ') AS tokens FROM text_lines WHERE line IS NOT NULL
), tokens AS (
    SELECT line_id, file, line_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM split
)
SELECT word, line_id, file, line_no, list(CAST(place AS INTEGER) ORDER BY place) AS positions
FROM tokens WHERE word <> '' GROUP BY word, line_id, file, line_no
"""
