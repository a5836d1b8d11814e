"""SQL that states what the log-table queries return, for DuckDB over the
same tables registered as views under their own names.

These are independent restatements used to test the Spark jobs, not the
code that runs them. Time buckets and days are computed from epoch
microseconds, so no session time zone is involved; text comparisons and
orderings are by code point in both engines.
"""

# Minute bucket of the event time, from the 1970 epoch, as TIMESTAMPTZ.
_MINUTE = "to_timestamp(floor(epoch_us(timestamp) / 60000000.0) * 60)"
# UTC calendar day of the event time.
_DAY = "CAST(to_timestamp(floor(epoch_us(timestamp) / 86400000000.0) * 86400) AT TIME ZONE 'UTC' AS DATE)"
_ERROR = "log_level IN ('ERROR', 'FATAL')"
# Retention cut used by the sample jobs: as_of 2026-11-20 00:00:00 UTC, 30 days.
_EXPIRED = ("floor(epoch_us(timestamp) / 1000000.0) * 1000000 + 30 * 86400000000 "
            "<= epoch_us(TIMESTAMPTZ '2026-11-20 00:00:00+00')")
_VIEWER_TIME = "strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S.%g')"
# The log columns but attrs: some stored maps repeat a key, which DuckDB
# refuses to read, so row-returning queries are stated without it.
_LOG_COLUMNS = ("timestamp, id, log_level, message, service, host, environment, request_id, client_ip, "
                "user_agent, request_method, request_path, response_status, response_duration_ms, "
                "ingested_at")

# Rows a saved view selects: its range, filters and search.
_VIEW_MATCH = """
  FROM logs l JOIN dashboard_views v
    ON l.timestamp >= v.range_start AND l.timestamp < v.range_end
   AND (v.services IS NULL OR list_contains(v.services, l.service))
   AND (v.service_regex IS NULL OR regexp_matches(l.service, v.service_regex))
   AND (v.environments IS NULL OR list_contains(v.environments, l.environment))
   AND (v.log_levels IS NULL OR list_contains(v.log_levels, l.log_level))
   AND (v.hosts IS NULL OR list_contains(v.hosts, l.host))
   AND (v.host_regex IS NULL OR regexp_matches(l.host, v.host_regex))
   AND (v.search IS NULL OR v.search = '' OR contains(lower(l.message), lower(v.search)))
"""

# Unicode white space at both ends of a text.
_ENDS = (r"^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
         r"|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$")
_HOUR = "to_timestamp(floor(epoch_us(timestamp) / 3600000000.0) * 3600)"

QUERIES: dict[str, str] = {
    "total_logs": "SELECT CAST(count(*) AS BIGINT) AS total FROM logs",
    "error_count": f"SELECT CAST(count_if({_ERROR}) AS BIGINT) AS errors FROM logs",
    "error_rate": f"""SELECT coalesce(100.0 * count_if({_ERROR}) / nullif(count(*), 0), 0.0) AS error_rate_pct
                      FROM logs""",
    "p95_latency": """SELECT quantile_cont(response_duration_ms, 0.95) FILTER (WHERE response_duration_ms > 0)
                          AS p95_ms FROM logs""",
    "active_services": "SELECT CAST(count(DISTINCT service) AS BIGINT) AS services FROM logs",
    "volume_by_level": f"""SELECT {_MINUTE} AS bucket_start, log_level, CAST(count(*) AS BIGINT) AS rows
                           FROM logs GROUP BY 1, 2""",
    "errors_over_time": f"""SELECT {_MINUTE} AS bucket_start, CAST(count(*) AS BIGINT) AS errors
                            FROM logs WHERE {_ERROR} GROUP BY 1""",
    "http_status_counts": """SELECT response_status, CAST(count(*) AS BIGINT) AS rows
                             FROM logs WHERE response_status > 0 GROUP BY 1""",
    "latency_percentiles": f"""SELECT {_MINUTE} AS bucket_start,
                                      quantile_cont(response_duration_ms, 0.5) AS p50_ms,
                                      quantile_cont(response_duration_ms, 0.95) AS p95_ms,
                                      quantile_cont(response_duration_ms, 0.99) AS p99_ms
                               FROM logs WHERE response_duration_ms > 0 GROUP BY 1""",
    "level_counts": """SELECT log_level, CAST(count(*) AS BIGINT) AS rows FROM logs
                       GROUP BY 1 ORDER BY rows DESC, log_level""",
    "distinct_statuses": """SELECT CAST(count(DISTINCT response_status) FILTER (WHERE response_status > 0)
                                   AS BIGINT) AS statuses FROM logs""",
    "top_services": """SELECT CAST(row_number() OVER (ORDER BY rows DESC, service) AS INTEGER) AS rank,
                              service, rows
                       FROM (SELECT service, CAST(count(*) AS BIGINT) AS rows FROM logs GROUP BY 1)
                       ORDER BY rank LIMIT 10""",
    "slowest_paths": """SELECT CAST(row_number() OVER (ORDER BY p95_ms DESC, request_path) AS INTEGER) AS rank, *
                        FROM (SELECT request_path, CAST(count(*) AS BIGINT) AS requests,
                                     quantile_cont(response_duration_ms, 0.95) AS p95_ms,
                                     avg(response_duration_ms) AS avg_ms, max(response_duration_ms) AS max_ms
                              FROM logs WHERE request_path <> '' AND response_duration_ms > 0 GROUP BY 1)
                        ORDER BY rank LIMIT 10""",
    "recent_errors": f"""SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC, service, message, host,
                                                        request_path, response_status) AS INTEGER) AS rank,
                                timestamp, id, log_level, service, host, message, request_path, response_status
                         FROM logs WHERE {_ERROR} ORDER BY rank LIMIT 100""",
    "tail_logs": """SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC, service, message)
                               AS INTEGER) AS rank, timestamp, service, log_level, message
                    FROM logs ORDER BY rank LIMIT 10""",
    "log_viewer": f"""SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC, service, message, host,
                                                     request_path) AS INTEGER) AS rank,
                             {_VIEWER_TIME} AS time, service, log_level, host, message, request_method,
                             request_path, response_status, response_duration_ms
                      FROM logs ORDER BY rank LIMIT 500""",
    "dashboard_overview": f"""SELECT CAST(count(*) AS BIGINT) AS total, CAST(count_if({_ERROR}) AS BIGINT) AS errors,
                                     coalesce(100.0 * count_if({_ERROR}) / nullif(count(*), 0), 0.0)
                                         AS error_rate_pct,
                                     quantile_cont(response_duration_ms, 0.95)
                                         FILTER (WHERE response_duration_ms > 0) AS p95_ms,
                                     CAST(count(DISTINCT service) AS BIGINT) AS services
                              FROM logs""",
    "service_health": f"""SELECT service, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({_ERROR}) AS BIGINT) AS errors,
                                 100.0 * count_if({_ERROR}) / count(*) AS error_rate_pct,
                                 quantile_cont(response_duration_ms, 0.5) FILTER (WHERE response_duration_ms > 0)
                                     AS p50_ms,
                                 quantile_cont(response_duration_ms, 0.95) FILTER (WHERE response_duration_ms > 0)
                                     AS p95_ms,
                                 quantile_cont(response_duration_ms, 0.99) FILTER (WHERE response_duration_ms > 0)
                                     AS p99_ms
                          FROM logs GROUP BY 1""",
    "status_by_service": """SELECT service, response_status, CAST(count(*) AS BIGINT) AS rows
                            FROM logs WHERE response_status > 0 GROUP BY 1, 2""",
    "daily_volume": f"""SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS rows,
                               CAST(count_if({_ERROR}) AS BIGINT) AS errors,
                               CAST(count(DISTINCT service) AS BIGINT) AS services
                        FROM logs GROUP BY 1""",
    "retention_preview": f"""SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS rows,
                                    CAST(count_if({_EXPIRED}) AS BIGINT) AS expired
                             FROM logs GROUP BY 1""",
    "late_arrivals": f"""SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS rows,
                               CAST(count_if(epoch_us(ingested_at) - epoch_us(timestamp) > 60000000) AS BIGINT)
                                   AS late_minute,
                               CAST(count_if(epoch_us(ingested_at) - epoch_us(timestamp) > 3600000000) AS BIGINT)
                                   AS late_hour,
                               CAST(count_if(epoch_us(ingested_at) - epoch_us(timestamp) > 86400000000) AS BIGINT)
                                   AS late_day,
                               CAST(count_if(epoch_us(ingested_at) < epoch_us(timestamp)) AS BIGINT) AS written_early
                        FROM logs GROUP BY 1""",
    "filter_options": """SELECT DISTINCT dimension, value FROM (
                             SELECT 'service' AS dimension, service AS value FROM logs
                             UNION ALL SELECT 'environment', environment FROM logs
                             UNION ALL SELECT 'log_level', log_level FROM logs
                             UNION ALL SELECT 'host', host FROM logs)""",
    "count_messages": "SELECT CAST(count_if(message LIKE '%signed in%') AS BIGINT) AS rows FROM logs",
    "view_overview": f"""SELECT v.view_id, coalesce(s.total, 0) AS total, coalesce(s.errors, 0) AS errors,
                                coalesce(100.0 * s.errors / nullif(s.total, 0), 0.0) AS error_rate_pct,
                                s.p95_ms, coalesce(s.services, 0) AS services
                         FROM dashboard_views v LEFT JOIN (
                             SELECT v.view_id, CAST(count(*) AS BIGINT) AS total,
                                    CAST(count_if(l.{_ERROR}) AS BIGINT) AS errors,
                                    quantile_cont(l.response_duration_ms, 0.95)
                                        FILTER (WHERE l.response_duration_ms > 0) AS p95_ms,
                                    CAST(count(DISTINCT l.service) AS BIGINT) AS services
                             {_VIEW_MATCH} GROUP BY 1) s ON s.view_id = v.view_id""",
    "view_log_viewer": f"""SELECT * FROM (
                               SELECT v.view_id,
                                      CAST(row_number() OVER (PARTITION BY v.view_id
                                          ORDER BY l.timestamp DESC, l.id DESC, l.service, l.message, l.host,
                                                   l.request_path) AS INTEGER) AS rank,
                                      strftime(timezone('UTC', l.timestamp), '%Y-%m-%d %H:%M:%S.%g') AS time,
                                      l.service, l.log_level, l.host, l.message, l.request_path, l.response_status
                               {_VIEW_MATCH}) WHERE rank <= 500""",
    "writer_counters": """SELECT CAST(coalesce(sum(events_written) FILTER (WHERE NOT write_failed), 0) AS BIGINT)
                                     AS events_written,
                                 CAST(count_if(NOT write_failed AND events_in > 0) AS BIGINT) AS batches_flushed,
                                 CAST(coalesce(sum(decode_errors), 0) AS BIGINT) AS decode_errors,
                                 CAST(count_if(write_failed) AS BIGINT) AS write_errors
                          FROM write_audit""",
    "writer_health": """SELECT writer, CAST(count(*) AS BIGINT) AS batches,
                               CAST(count_if(write_failed) AS BIGINT) AS failed_batches,
                               CAST(count_if(NOT write_failed AND attempts > 1) AS BIGINT) AS retried_batches,
                               CAST(coalesce(sum(events_written) FILTER (WHERE NOT write_failed), 0) AS BIGINT)
                                   AS events_written,
                               CAST(coalesce(sum(decode_errors), 0) AS BIGINT) AS decode_errors,
                               max(flushed_at) AS last_flushed_at
                        FROM write_audit GROUP BY 1""",
    "error_incidents": f"""
        SELECT service, min(timestamp) AS started_at, max(timestamp) AS ended_at, CAST(count(*) AS BIGINT) AS errors,
               CAST(count_if(log_level = 'FATAL') AS BIGINT) AS fatals,
               CAST(count(DISTINCT host) FILTER (WHERE host <> '') AS BIGINT) AS hosts
        FROM (SELECT *, sum(opens) OVER (PARTITION BY service ORDER BY timestamp, opens DESC ROWS UNBOUNDED PRECEDING) AS incident
              FROM (SELECT *, CAST(coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
                               PARTITION BY service ORDER BY timestamp)) >= 600000000, true) AS INTEGER) AS opens
                    FROM logs WHERE {_ERROR}))
        GROUP BY service, incident""",
    "request_timelines": f"""
        WITH rows AS (SELECT * FROM logs WHERE request_id <> ''),
             visits AS (SELECT request_id, service, min(timestamp) AS first FROM rows GROUP BY 1, 2),
             failures AS (SELECT request_id, service, row_number() OVER (PARTITION BY request_id
                                                                         ORDER BY timestamp, service) AS n
                          FROM rows WHERE {_ERROR}),
             requests AS (SELECT request_id, count(*) AS rows, count_if({_ERROR}) AS errors,
                                 min(timestamp) AS started_at, max(timestamp) AS ended_at FROM rows GROUP BY 1)
        SELECT r.request_id, CAST(r.rows AS BIGINT) AS rows, CAST(r.errors AS BIGINT) AS errors, r.started_at, r.ended_at,
               (epoch_us(r.ended_at) - epoch_us(r.started_at)) // 1000 AS elapsed_ms,
               (SELECT list(v.service ORDER BY v.first, v.service) FROM visits v WHERE v.request_id = r.request_id) AS services,
               f.service AS failed_service
        FROM requests r LEFT JOIN failures f ON f.request_id = r.request_id AND f.n = 1""",
    "batch_reconciliation": """
        WITH events AS (SELECT writer, batch_id, ingested_at,
                               min(ingested_at) OVER (PARTITION BY writer, batch_id, timestamp, id, log_level, message, service, host,
                                   environment, request_id, client_ip, user_agent, request_method, request_path, response_status,
                                   response_duration_ms, list_sort(map_entries(attrs))) AS first FROM batch_rows),
             stored AS (SELECT writer, batch_id, count_if(ingested_at = first) AS stored, count_if(ingested_at > first) AS repeats
                        FROM events GROUP BY 1, 2),
             promised AS (SELECT writer, batch_id, coalesce(max(events_written) FILTER (WHERE NOT write_failed), 0) AS expected
                          FROM write_audit GROUP BY 1, 2)
        SELECT writer, batch_id, CAST(expected AS BIGINT) AS expected, CAST(coalesce(stored, 0) AS BIGINT) AS stored,
               CAST(coalesce(repeats, 0) AS BIGINT) AS repeats,
               CASE WHEN expected IS NULL THEN 'unaudited' WHEN coalesce(stored, 0) < expected THEN 'short'
                    WHEN coalesce(stored, 0) > expected THEN 'surplus' ELSE 'complete' END AS status
        FROM promised FULL JOIN stored USING (writer, batch_id)""",
    "failing_upstreams": f"""
        WITH trimmed AS (SELECT {_HOUR} AS hour_start, regexp_replace(service, '{_ENDS}', '', 'g') AS service, message, log_level FROM logs),
             names AS (SELECT DISTINCT service AS upstream FROM trimmed WHERE service <> ''),
             errors AS (SELECT * FROM trimmed WHERE {_ERROR}),
             own AS (SELECT hour_start, service AS upstream, count(*) AS own_errors FROM errors GROUP BY 1, 2)
        SELECT hour_start, upstream, CAST(count(*) AS BIGINT) AS errors, CAST(count(DISTINCT service) AS BIGINT) AS services,
               CAST(coalesce(any_value(own_errors), 0) AS BIGINT) AS own_errors
        FROM errors JOIN names ON service <> upstream AND contains(message, upstream)
             AND regexp_matches(message, '(^|[^0-9A-Za-z_-])' || regexp_escape(upstream) || '($|[^0-9A-Za-z_-])')
             LEFT JOIN own USING (hour_start, upstream)
        GROUP BY 1, 2""",
    "retention_rollup": f"""
        WITH expired AS (SELECT {_HOUR} AS hour_start, service, environment, log_level, response_duration_ms AS d,
                                isfinite(response_duration_ms) AND response_duration_ms > 0 AS timed
                         FROM logs WHERE floor(epoch_us(timestamp) / 1000000.0) * 1000000 + 30 * 86400000000
                                         <= (SELECT epoch_us(max(ingested_at)) FROM logs)),
             sized AS (SELECT *, CASE WHEN timed THEN list_min(list_filter(range(64), lambda b: d <= pow(2.0, b))) END AS b FROM expired),
             counts AS (SELECT hour_start, service, environment, log_level, b, count(*) AS n, count_if(timed) AS timed,
                               sum(d) FILTER (WHERE timed) AS total, max(d) FILTER (WHERE timed) AS longest FROM sized GROUP BY ALL)
        SELECT hour_start, service, environment, log_level, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(timed) AS BIGINT) AS timed,
               sum(total) AS total_ms, max(longest) AS max_ms,
               coalesce(map_from_entries(list((CAST(b AS INTEGER), n) ORDER BY b) FILTER (WHERE b IS NOT NULL)), MAP {{}}) AS latency_counts
        FROM counts GROUP BY 1, 2, 3, 4""",
    "view_alerts_stream": f"""
        WITH counts AS (SELECT v.view_id, {_MINUTE} AS minute, count(*) AS n, count_if({_ERROR}) AS errors {_VIEW_MATCH} GROUP BY 1, 2),
             minutes AS (SELECT view_id, minute + to_minutes(k) AS m, sum(n) AS n, sum(errors) AS errors
                         FROM counts, range(1, 11) AS later(k) GROUP BY 1, 2),
             breached AS (SELECT view_id, m, 100.0 * errors / n AS pct,
                                 m - to_minutes(row_number() OVER (PARTITION BY view_id ORDER BY m)) AS run
                          FROM minutes WHERE 100 * errors > 20 * n)
        SELECT view_id, min(m) AS started_at, max(m) + INTERVAL 1 MINUTE AS ended_at, max(pct) AS peak_pct
        FROM breached GROUP BY view_id, run HAVING count(*) >= 5""",
    "volume_anomalies": f"""
        WITH counts AS (SELECT service, {_HOUR} AS hour_start, count(*) AS n FROM logs GROUP BY 1, 2),
             spans AS (SELECT service, min(timestamp) AS since FROM logs GROUP BY 1),
             hours AS (SELECT DISTINCT service, hour_start + to_days(CAST(d AS INTEGER)) AS hour_start, since
                       FROM counts JOIN spans USING (service), range(8) AS days(d)),
             judged AS (SELECT h.service, h.hour_start, h.since,
                               coalesce(sum(n) FILTER (WHERE c.hour_start = h.hour_start), 0) AS rows,
                               list_sort(list_resize(coalesce(list(n) FILTER (WHERE c.hour_start < h.hour_start), []), 7, 0))[4] AS expected
                        FROM hours h LEFT JOIN counts c ON c.service = h.service AND c.hour_start BETWEEN h.hour_start - INTERVAL 7 DAY AND h.hour_start
                             AND (epoch(h.hour_start) - epoch(c.hour_start)) % 86400 = 0
                        GROUP BY 1, 2, 3)
        SELECT service, hour_start, CAST(rows AS BIGINT) AS rows, CAST(expected AS BIGINT) AS expected,
               CASE WHEN rows > expected THEN 'surge' ELSE 'drop' END AS kind
        FROM judged
        WHERE (rows - expected) * (rows - expected) > 9 * (expected + 1) AND hour_start >= since + INTERVAL 7 DAY
          AND hour_start + INTERVAL 1 HOUR <= (SELECT max(ingested_at) FROM logs)""",
}


# Message patterns without their example, which may be any of several messages.
MESSAGE_PATTERNS = r"""
    SELECT log_level, pattern, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT service) AS BIGINT) AS services,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM (SELECT *, regexp_replace(split_part(regexp_replace(message,
              '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g'), chr(10), 1), '[A-Za-z]*[0-9][0-9A-Za-z]*', '#', 'g') AS pattern FROM logs)
    GROUP BY 1, 2"""

# Queries that return whole log rows, stated without attrs (see above);
# the tests compare them with the job's rows minus that column.
ROWS_WITHOUT_ATTRS: dict[str, str] = {
    "logs_retention": f"SELECT {_LOG_COLUMNS} FROM logs WHERE NOT ({_EXPIRED})",

    "filter_logs": f"""SELECT {_LOG_COLUMNS} FROM logs
                       WHERE environment IN ('production', 'staging') AND log_level IN ('WARN', 'ERROR', 'FATAL')
                         AND regexp_matches(host, '-[0-9a-f]{{6}}-')""",

    "search_messages": f"SELECT {_LOG_COLUMNS} FROM logs WHERE contains(lower(message), lower('Timeout'))",

    "scan_logs": f"SELECT {_LOG_COLUMNS} FROM logs",
}
