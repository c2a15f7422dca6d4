"""Reference SQL (DuckDB dialect) for the sensor-feed jobs.

Each constant states, in plain SQL over the raw ``sensor_feed`` and
``sensor_temperatures`` tables, what the job of the same purpose returns.
The tests run them with DuckDB and compare with the Spark jobs.
"""

# Distinct messages parsed into readings; validity as in the parser.
PARSED_FEED_CTE = r"""
WITH messages AS (
    SELECT "partition", "offset", any_value(arrived_at) AS arrived_at, any_value(line) AS line
    FROM sensor_feed GROUP BY "partition", "offset"
), fields AS (
    SELECT *, string_split(line, ',') AS parts FROM messages
), trimmed AS (
    SELECT "partition", "offset", arrived_at, line, len(parts) AS nparts,
           regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM fields
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(f3 AS DOUBLE) END AS temp
    FROM trimmed
), parsed AS (
    SELECT "partition", "offset", arrived_at, line,
           coalesce(line IS NOT NULL AND nparts >= 3 AND ts IS NOT NULL AND temp IS NOT NULL
                    AND isfinite(temp), false) AS valid,
           f1, ts, temp
    FROM typed
), parsed_feed AS (
    SELECT "partition", "offset", arrived_at, line, valid,
           CASE WHEN valid THEN f1 END AS id,
           CASE WHEN valid THEN ts END AS "timestamp",
           CASE WHEN valid THEN temp END AS temperature
    FROM parsed
), readings AS (
    SELECT "partition", "offset", arrived_at, id, "timestamp", temperature FROM parsed_feed WHERE valid
), rolled AS (
    SELECT "partition", "offset", arrived_at, id,
           first_value("timestamp") OVER w + row_number() OVER w - 1 AS "timestamp",
           CASE WHEN row_number() OVER w = 1 THEN temperature ELSE temperature + 10 END AS temperature
    FROM readings
    WINDOW w AS (PARTITION BY id ORDER BY arrived_at, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), routed AS (
    SELECT *, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route FROM rolled
), changes AS (
    SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY arrived_at, "partition", "offset") AS previous
    FROM readings
)
"""

PARSED_FEED_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", arrived_at, line, valid, id, "timestamp", temperature FROM parsed_feed
"""

SENSOR_MESSAGES_SQL = """
SELECT "partition", "offset", any_value(line) AS value FROM sensor_feed GROUP BY "partition", "offset"
"""

READING_IDS_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", id FROM readings
"""

INGESTED_READINGS_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", arrived_at, id, "timestamp", temperature FROM readings
"""

ROLLING_FILTER_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", id, "timestamp", temperature FROM rolled WHERE starts_with(id, 'sensor_1')
"""

ROUTED_READINGS_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", id, "timestamp", temperature, route FROM routed
"""

ROUTES_UNION_SQL = PARSED_FEED_CTE + """
SELECT route AS source, "partition", "offset", id, "timestamp", temperature FROM routed
UNION ALL
SELECT 'all' AS source, "partition", "offset", id, "timestamp", temperature FROM routed
"""

STATUS_STREAM_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", id,
       CASE WHEN route = 'high' THEN temperature END AS temperature,
       CASE WHEN route = 'high' THEN 'warning' ELSE 'healthy' END AS status
FROM routed
"""

RUNNING_SUM_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", id,
       first_value("timestamp") OVER w AS "timestamp",
       sum(temperature) OVER w AS temperature
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY arrived_at, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FREEZING_ROUTES_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset",
       CASE WHEN temperature < 32.0 THEN 'freezing alert' ELSE 'main' END AS output,
       id, "timestamp", temperature,
       CASE WHEN temperature < 32.0 THEN 'FreezingAlert for ' || id END AS message
FROM readings
"""

TUMBLING_WINDOWS_SQL = PARSED_FEED_CTE + """
, windowed AS (
    SELECT *, "timestamp" - ((("timestamp" % 10) + 10) % 10) AS window_start FROM readings
)
SELECT id, window_start, window_start + 10 AS window_end,
       min(temperature) AS min_temperature,
       arg_max(temperature, [epoch_us(arrived_at), "partition", "offset"]) AS last_temperature,
       count(*) AS readings
FROM windowed GROUP BY id, window_start
"""

# A reading is late once another, earlier in order of arrival, is a second past the end of its window.
FINAL_WINDOWS_SQL = PARSED_FEED_CTE + """
, seen AS (
    SELECT *, "timestamp" - ((("timestamp" % 10) + 10) % 10) AS window_start,
           max(CASE WHEN "timestamp" <= epoch_us(arrived_at) // 1000000 THEN "timestamp" END)
               OVER (ORDER BY arrived_at, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM readings
), marked AS (
    SELECT *, coalesce(window_start + 10 <= max_seen - 1, false) AS late, [epoch_us(arrived_at), "partition", "offset"] AS arrival FROM seen
)
SELECT id, window_start, min(temperature) FILTER (WHERE NOT late) AS final_min,
       arg_max(temperature, arrival) FILTER (WHERE NOT late) AS final_last, count(*) FILTER (WHERE NOT late) AS final_readings,
       count(*) FILTER (WHERE late) AS late_readings, min(temperature) AS min_temperature,
       arg_max(temperature, arrival) AS last_temperature, count(*) AS readings
FROM marked GROUP BY id, window_start
"""

ARRIVAL_WINDOWS_SQL = PARSED_FEED_CTE + """
, windowed AS (
    SELECT *, (epoch_us(arrived_at) // 10000000) * 10 AS window_start FROM readings
)
SELECT id, window_start, window_start + 10 AS window_end,
       min(temperature) AS min_temperature,
       arg_max(temperature, [epoch_us(arrived_at), "partition", "offset"]) AS last_temperature,
       count(*) AS readings
FROM windowed GROUP BY id, window_start
"""

CHANGE_ALERTS_SQL = PARSED_FEED_CTE + """
SELECT 'with_default' AS variant, "partition", "offset", id,
       coalesce(previous, 0.0) AS last_temperature, temperature
FROM changes WHERE abs(temperature - coalesce(previous, 0.0)) > 10.0
UNION ALL
SELECT 'skip_first' AS variant, "partition", "offset", id, previous AS last_temperature, temperature
FROM changes WHERE previous IS NOT NULL AND abs(temperature - previous) > 10.0
"""

CHANGE_ALERTS_PER_DAY_SQL = PARSED_FEED_CTE + """
SELECT id, ("timestamp" - ((("timestamp" % 86400) + 86400) % 86400)) // 86400 AS day, count(*) AS alerts
FROM changes WHERE abs(temperature - coalesce(previous, 0.0)) > 10.0
GROUP BY ALL
"""

RISE_ALERTS_SQL = PARSED_FEED_CTE + """
, ordered AS (
    SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY "timestamp", arrived_at, "partition", "offset")
              AS previous
    FROM readings
), events AS (
    SELECT *, CASE WHEN temperature < previous THEN 1 ELSE 0 END AS fall
    FROM ordered WHERE previous IS NOT NULL AND temperature <> previous
), runs AS (
    SELECT *, sum(fall) OVER (PARTITION BY id ORDER BY "timestamp", arrived_at, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM events
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY id, run, fall
                                 ORDER BY "timestamp", arrived_at, "partition", "offset") AS nth
    FROM runs
), starts AS (
    SELECT id, run, min("timestamp") AS started FROM runs GROUP BY id, run
)
SELECT f."partition", f."offset", f.id, f."timestamp" AS armed_at, f."timestamp" + 1 AS fire_at
FROM firsts f LEFT JOIN starts s ON s.id = f.id AND s.run = f.run + 1
WHERE f.fall = 0 AND f.nth = 1 AND (s.started IS NULL OR s.started > f."timestamp" + 1)
"""

READINGS_PER_SENSOR_SQL = PARSED_FEED_CTE + """
SELECT id, count(*) AS readings FROM readings GROUP BY id
"""

REPEATED_READINGS_SQL = PARSED_FEED_CTE + """
SELECT id, "timestamp", temperature, count(*) AS copies,
       arg_min("partition", [epoch_us(arrived_at), "partition", "offset"]) AS first_partition,
       arg_min("offset", [epoch_us(arrived_at), "partition", "offset"]) AS first_offset
FROM readings GROUP BY id, "timestamp", temperature HAVING count(*) > 1
"""

DISTINCT_READINGS_SQL = PARSED_FEED_CTE + """
SELECT id, "timestamp", temperature,
       arg_min("partition", [epoch_us(arrived_at), "partition", "offset"]) AS "partition",
       arg_min("offset", [epoch_us(arrived_at), "partition", "offset"]) AS "offset",
       min(arrived_at) AS arrived_at,
       count(*) AS copies
FROM readings GROUP BY id, "timestamp", temperature
"""

LATE_READINGS_SQL = PARSED_FEED_CTE + """
, current_readings AS (
    SELECT * FROM readings WHERE "timestamp" <= epoch_us(arrived_at) // 1000000
), seen AS (
    SELECT *, max("timestamp") OVER (ORDER BY arrived_at, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM current_readings
)
SELECT "partition", "offset", id, "timestamp", max_seen, max_seen - "timestamp" AS behind
FROM seen WHERE "timestamp" < max_seen - 1
"""

ARRIVAL_LAG_SQL = PARSED_FEED_CTE + """
, lags AS (
    SELECT id, (epoch_us(arrived_at) - "timestamp" * 1000000) / 1e6 AS lag
    FROM readings WHERE "timestamp" <= epoch_us(arrived_at) // 1000000
)
SELECT id, count(*) AS readings, avg(lag) AS mean_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 60) AS delayed
FROM lags GROUP BY id
"""

DAILY_STATS_SQL = PARSED_FEED_CTE + """
SELECT id, ("timestamp" - ((("timestamp" % 86400) + 86400) % 86400)) // 86400 AS day,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM readings GROUP BY ALL
"""

FREEZING_PER_SENSOR_SQL = PARSED_FEED_CTE + """
SELECT id, count(*) FILTER (WHERE temperature < 32.0) AS alerts,
       count(*) FILTER (WHERE temperature >= 32.0) AS passed
FROM readings GROUP BY id
"""

ROUTES_PER_SENSOR_SQL = PARSED_FEED_CTE + """
SELECT id, count(*) FILTER (WHERE route = 'high') AS high, count(*) FILTER (WHERE route = 'low') AS low
FROM routed GROUP BY id
"""

FEED_PROGRESS_SQL = """
WITH per_message AS (
    SELECT "partition", "offset", count(*) AS n, max(arrived_at) AS arrived
    FROM sensor_feed GROUP BY "partition", "offset"
)
SELECT "partition", count(*) AS messages, sum(n) - count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, max(arrived) AS last_arrived
FROM per_message GROUP BY "partition"
"""

JDBC_UPSERT_SQL = PARSED_FEED_CTE + """
, latest AS (
    SELECT id, arg_max(temperature, [epoch_us(arrived_at), "partition", "offset"]) AS temperature
    FROM readings GROUP BY id
)
SELECT coalesce(l.id, t.sensor_id) AS sensor_id,
       CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE t.temperature END AS temperature
FROM sensor_temperatures t FULL OUTER JOIN latest l ON t.sensor_id = l.id
"""

QUARANTINED_LINES_SQL = PARSED_FEED_CTE + """
SELECT "partition", "offset", arrived_at, line FROM parsed_feed WHERE NOT valid
"""

FEED_VALIDATION_SQL = PARSED_FEED_CTE + """
, problems AS (
    SELECT "partition",
           CASE WHEN line IS NULL THEN 'null line'
                WHEN nparts < 3 THEN 'too few fields'
                WHEN ts IS NULL THEN 'bad timestamp'
                WHEN temp IS NULL OR NOT isfinite(temp) THEN 'bad temperature' END AS problem
    FROM typed
)
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE problem IS NULL) AS valid,
       count(*) FILTER (WHERE problem = 'null line') AS null_lines,
       count(*) FILTER (WHERE problem = 'too few fields') AS too_few_fields,
       count(*) FILTER (WHERE problem = 'bad timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE problem = 'bad temperature') AS bad_temperature
FROM problems GROUP BY "partition"
"""

# One spelling per sensor, event time in milliseconds, the first of equal readings.
CLEAN_READINGS_CTE = PARSED_FEED_CTE + r""", spelled AS (
    SELECT "partition", "offset", arrived_at, temperature,
           translate(regexp_replace(id, '^[\x00-\x20\x{A0}]+|[\x00-\x20\x{A0}]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor_id,
           CASE WHEN "timestamp" > -100000000000 AND "timestamp" < 100000000000 THEN "timestamp" * 1000
                ELSE "timestamp" END AS event_ms
    FROM readings
), clean AS (
    SELECT "partition", "offset", arrived_at, sensor_id, event_ms, temperature FROM spelled
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ms, temperature + 0.0
                               ORDER BY arrived_at, "partition", "offset") = 1
)
"""

CLEAN_TABLE_SQL = CLEAN_READINGS_CTE + """
SELECT "partition", "offset", arrived_at, sensor_id, event_ms, temperature FROM clean
"""

FREEZING_EPISODES_SQL = CLEAN_READINGS_CTE + """, marked AS (
    SELECT *, temperature < 32 AS cold,
           lag(temperature < 32, 1, false) OVER w AS was_cold,
           min(CASE WHEN temperature >= 32 THEN event_ms END)
               OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_warm_ms
    FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, arrived_at, "partition", "offset")
), numbered AS (
    SELECT *, sum(CASE WHEN cold AND NOT was_cold THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY event_ms, arrived_at, "partition", "offset") AS episode
    FROM marked
)
SELECT arg_min("partition", (event_ms, arrived_at, "partition", "offset")) AS "partition",
       arg_min("offset", (event_ms, arrived_at, "partition", "offset")) AS "offset",
       sensor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS readings,
       min(temperature) AS min_temperature, min(next_warm_ms) AS thaw_ms
FROM numbered WHERE cold GROUP BY sensor_id, episode
"""

SILENCES_SQL = CLEAN_READINGS_CTE + """, arrivals AS (
    SELECT sensor_id, arrived_at, false AS is_end FROM spelled
    UNION ALL
    SELECT DISTINCT sensor_id, (SELECT max(arrived_at) FROM sensor_feed), true FROM spelled
), gaps AS (
    SELECT sensor_id, lag(arrived_at) OVER w AS silent_from, arrived_at AS silent_to, is_end AS ongoing,
           row_number() OVER w AS n
    FROM arrivals WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, is_end)
), longest AS (
    SELECT * FROM gaps WHERE silent_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY silent_to - silent_from DESC, n) = 1
), totals AS (
    SELECT sensor_id, count(*) AS readings, max(arrived_at) AS last_arrived FROM spelled GROUP BY sensor_id
)
SELECT sensor_id, readings, last_arrived, silent_from, silent_to, ongoing FROM totals JOIN longest USING (sensor_id)
"""

TEMPERATURE_AUDIT_SQL = PARSED_FEED_CTE + """, latest AS (
    SELECT id, temperature, arrived_at FROM readings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT coalesce(s.sensor_id, l.id) AS sensor_id,
       CASE WHEN s.sensor_id IS NULL THEN 'missing' WHEN l.id IS NULL THEN 'unseen'
            WHEN s.temperature = l.temperature THEN 'current' ELSE 'stale' END AS status,
       s.temperature AS stored_temperature, l.temperature AS latest_temperature, l.arrived_at AS last_arrived
FROM sensor_temperatures s FULL JOIN latest l ON s.sensor_id = l.id
"""
