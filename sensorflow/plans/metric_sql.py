"""DuckDB SQL stating what the metric jobs return, over the input tables as views."""

METRIC_FEED_VALIDATION_SQL = """
WITH m AS (
    SELECT lower(name) AS metric, tags FROM metric_tags
), per_event AS (
    SELECT metric, count(*) AS events,
           count(*) FILTER (WHERE tags IS NULL) AS null_tags,
           count(*) FILTER (WHERE tags IS NOT NULL AND cardinality(tags) = 0) AS empty_tags
    FROM m GROUP BY metric
), entries AS (
    SELECT metric, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v
    FROM m WHERE tags IS NOT NULL
), per_entry AS (
    SELECT metric, count(*) AS tags,
           count(*) FILTER (WHERE v IS NULL) AS null_values,
           count(*) FILTER (WHERE v = '') AS empty_values,
           count(DISTINCT k) AS distinct_keys
    FROM entries GROUP BY metric
)
SELECT metric, events, null_tags, empty_tags,
       coalesce(tags, 0) AS tags, coalesce(null_values, 0) AS null_values,
       coalesce(empty_values, 0) AS empty_values, coalesce(distinct_keys, 0) AS distinct_keys
FROM per_event LEFT JOIN per_entry USING (metric)
"""
