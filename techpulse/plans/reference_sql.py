"""Reference SQL for DuckDB that states what the batch jobs return.

Each constant is one self-contained statement over the stored tables
registered as views under their names (``repo_events``, ``activity_messages``,
``landed_events``, ``window_updates``, ``timeline_entries``, ``term_lists``).
Timestamps come out as UTC wall-clock values. The tests run the jobs and these
statements over the same tables and compare the results.

The statements re-derive every step independently (JSON decoding, ISO time
parsing, text cleaning, substring matching, epoch-aligned windows), so they
share no code with the Spark jobs.
"""

# Flat events decoded from the message log: a value that is not a JSON object
# gives null in every field.
_DECODED = r"""
msg AS (
    SELECT "partition", "offset", try(decode(value)) AS j FROM activity_messages
),
valid AS (
    SELECT "partition", "offset", CASE WHEN json_valid(j) THEN j END AS j FROM msg
),
objects AS (
    SELECT "partition", "offset", CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM valid
),
decoded AS (
    SELECT "partition", "offset",
        json_extract_string(obj, '$.event_id') AS event_id,
        json_extract_string(obj, '$.event_type') AS event_type,
        json_extract_string(obj, '$.repo_name') AS repo_name,
        json_extract_string(obj, '$.actor_login') AS actor_login,
        json_extract_string(obj, '$.created_at') AS created_at,
        json_extract_string(obj, '$.collected_at') AS collected_at,
        json_extract_string(obj, '$.text_content') AS text_content
    FROM objects
)"""

# ISO 8601 date-time (optional fraction, optional zone; no zone means UTC) to
# a UTC wall-clock timestamp, null when it does not parse.
_ISO = r"""(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})?')
      THEN try_cast(CASE WHEN regexp_matches({c}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' END)"""

# Lower-case (capital dotted I becomes i plus a combining dot, as under full
# Unicode rules) and blank out characters outside the kept set.
_CLEAN_TEXT = r"""regexp_replace(lower(replace({c}, 'İ', 'i' || chr(775))), '[^a-z0-9 \t\n\x0B\f\r\-]', ' ', 'g')"""
_CLEAN_REPO = r"""regexp_replace(lower(replace({c}, 'İ', 'i' || chr(775))), '[^a-z0-9 \t\n\x0B\f\r\-/]', ' ', 'g')"""


def _kept(source: str) -> str:
    return f"""
kept AS (
    SELECT *, {_ISO.format(c='created_at')} AS event_time
    FROM {source}
    WHERE event_id IS NOT NULL AND repo_name IS NOT NULL
),
cleaned AS (
    SELECT *, {_CLEAN_TEXT.format(c='text_content')} AS text_clean, {_CLEAN_REPO.format(c='repo_name')} AS repo_clean
    FROM kept WHERE event_time IS NOT NULL
),
combined AS (SELECT *, text_clean || ' ' || repo_clean AS combined FROM cleaned)"""


def _vocab(list_name: str) -> str:
    return f"""
vocab AS (
    SELECT term, min(position) AS position FROM term_lists WHERE list_name = '{list_name}' GROUP BY term
)"""


_MENTIONS = """
mentions AS (
    SELECT c.*, v.term AS matched_keyword, v.position AS term_position
    FROM combined c JOIN vocab v ON instr(c.combined, v.term) > 0
)"""

MESSAGE_MENTIONS = "WITH " + ",".join([_DECODED, _kept("decoded"), _vocab("default"), _MENTIONS])
LANDED_MENTIONS = "WITH " + ",".join([_kept("landed_events"), _vocab("default"), _MENTIONS])

_MINUTE_START = "make_timestamp((epoch_us(event_time) // 60000000) * 60000000)"

DECODE_MESSAGES_SQL = "WITH " + _DECODED + """
SELECT "partition", "offset", event_id, event_type, repo_name, actor_login, created_at, collected_at, text_content
FROM decoded"""

DROP_INCOMPLETE_SQL = "WITH " + _DECODED + """
SELECT "partition", "offset", event_id, repo_name FROM decoded
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL"""

PARSE_EVENT_TIME_SQL = "WITH " + ",".join([_DECODED, _kept("decoded")]) + """
SELECT "partition", "offset", event_id, event_time FROM kept WHERE event_time IS NOT NULL"""

CLEAN_TEXT_SQL = "WITH " + ",".join([_DECODED, _kept("decoded")]) + """
SELECT "partition", "offset", text_clean FROM cleaned"""

CLEAN_REPO_SQL = "WITH " + ",".join([_DECODED, _kept("decoded")]) + """
SELECT "partition", "offset", repo_clean FROM cleaned"""

COMBINED_TEXT_SQL = "WITH " + ",".join([_DECODED, _kept("decoded")]) + """
SELECT "partition", "offset", combined FROM combined"""

MATCH_KEYWORDS_SQL = "WITH " + ",".join([_DECODED, _kept("decoded"), _vocab("default")]) + """
SELECT c."partition", c."offset", c.event_id,
       coalesce(list(v.term ORDER BY v.position) FILTER (WHERE v.term IS NOT NULL), []) AS matched_terms
FROM combined c LEFT JOIN vocab v ON instr(c.combined, v.term) > 0
GROUP BY c."partition", c."offset", c.event_id"""

EXPLODE_MENTIONS_SQL = MESSAGE_MENTIONS + """
SELECT "partition", "offset", event_id, repo_name, event_time, matched_keyword FROM mentions"""

ANNOTATE_MENTIONS_SQL = MESSAGE_MENTIONS + """
SELECT "partition", "offset", matched_keyword, true AS is_ai_related, CAST(hour(event_time) AS INTEGER) AS hour_utc
FROM mentions"""

TERM_MENTION_TOTALS_SQL = MESSAGE_MENTIONS + """
SELECT matched_keyword, count(*) AS mentions FROM mentions GROUP BY matched_keyword"""

MATCHING_EVENT_COUNT_SQL = "WITH " + ",".join([_DECODED, _kept("decoded"), _vocab("default")]) + """,
per_event AS (
    SELECT c."partition", c."offset", count(v.term) AS n
    FROM combined c LEFT JOIN vocab v ON instr(c.combined, v.term) > 0
    GROUP BY c."partition", c."offset"
)
SELECT count(*) AS kept_events, count(*) FILTER (WHERE n > 0) AS matching_events,
       coalesce(sum(n), 0)::BIGINT AS mentions
FROM per_event"""

WINDOW_KEYWORD_COUNTS_SQL = MESSAGE_MENTIONS + f"""
SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end,
       matched_keyword, count(*) AS event_count
FROM mentions GROUP BY ALL"""

WINDOW_KEYWORD_REPOS_SQL = MESSAGE_MENTIONS + f"""
SELECT {_MINUTE_START} AS window_start, matched_keyword, list_sort(list(repo_name)) AS repos
FROM mentions GROUP BY ALL"""

WINDOW_REPO_COUNTS_SQL = MESSAGE_MENTIONS + f"""
SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end,
       matched_keyword, repo_name, count(*) AS event_count
FROM mentions GROUP BY ALL"""

MENTION_METRICS_BACKFILL_SQL = MESSAGE_MENTIONS + f"""
SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end,
       matched_keyword, count(*) AS event_count, list_sort(list(repo_name)) AS repos
FROM mentions GROUP BY ALL"""

REPLAY_LANDED_EVENTS_SQL = LANDED_MENTIONS + f"""
SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end,
       matched_keyword, count(*) AS event_count, list_sort(list(repo_name)) AS repos
FROM mentions GROUP BY ALL"""

SLIDING_WINDOW_COUNTS_SQL = MESSAGE_MENTIONS + """,
slots AS (
    SELECT matched_keyword, epoch_us(event_time) AS e,
           (epoch_us(event_time) // 300000000 - j) * 300000000 AS s
    FROM mentions, (SELECT unnest([0, 1]) AS j)
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end,
       matched_keyword, count(*) AS event_count
FROM slots WHERE e < s + 600000000 GROUP BY ALL"""

DAILY_TERM_SERIES_SQL = MESSAGE_MENTIONS + """
SELECT CAST(event_time AS DATE) AS day, matched_keyword, count(*) AS mentions FROM mentions GROUP BY ALL"""

HOURLY_MENTION_PROFILE_SQL = MESSAGE_MENTIONS + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour_utc, matched_keyword, count(*) AS mentions
FROM mentions GROUP BY ALL"""

CUSTOM_VOCABULARY_COUNTS_SQL = "WITH " + ",".join([_DECODED, _kept("decoded"), _vocab("extended"), _MENTIONS]) + """
SELECT matched_keyword AS term, count(*) AS mentions FROM mentions GROUP BY ALL"""

APPROX_TOP_REPOS_EXACT_SQL = MESSAGE_MENTIONS + """
SELECT repo_name AS repository, CAST(count(*) AS DOUBLE) AS estimated_mentions
FROM mentions GROUP BY repo_name
HAVING count(*) * 100 >= (SELECT count(*) FROM mentions)"""

TOP_TERMS_SQL = MESSAGE_MENTIONS + """,
totals AS (SELECT matched_keyword AS keyword, count(*) AS mentions FROM mentions GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, keyword DESC) AS INTEGER) AS rank, keyword, mentions
FROM totals ORDER BY mentions DESC, keyword DESC LIMIT 10"""

TERM_DAILY_CHANGE_SQL = MESSAGE_MENTIONS + """,
daily AS (SELECT CAST(event_time AS DATE) AS day, matched_keyword, count(*) AS mentions FROM mentions GROUP BY ALL)
SELECT coalesce(d.day, p.day + 1) AS day, coalesce(d.matched_keyword, p.matched_keyword) AS matched_keyword,
       coalesce(d.mentions, 0) AS mentions, coalesce(p.mentions, 0) AS previous_mentions,
       coalesce(d.mentions, 0) - coalesce(p.mentions, 0) AS change
FROM daily d FULL JOIN daily p ON p.matched_keyword = d.matched_keyword AND p.day + 1 = d.day
WHERE coalesce(d.day, p.day + 1) <= (SELECT max(day) FROM daily)"""

REPO_TERM_BREADTH_SQL = MESSAGE_MENTIONS + """,
per_term AS (SELECT repo_name AS repository, matched_keyword, count(*) AS n FROM mentions GROUP BY ALL)
SELECT repository, count(*) AS terms, sum(n)::BIGINT AS mentions,
       arg_max(matched_keyword, (n, matched_keyword)) AS top_term
FROM per_term GROUP BY repository"""

EVENT_TYPE_MIX_SQL = "WITH " + ",".join([_DECODED, _kept("decoded"), _vocab("default")]) + """,
per_event AS (
    SELECT c."partition", c."offset", c.event_type, c.event_time, count(v.term) AS n
    FROM combined c LEFT JOIN vocab v ON instr(c.combined, v.term) > 0
    GROUP BY ALL
)
SELECT CAST(event_time AS DATE) AS day, event_type, count(*) AS events,
       count(*) FILTER (WHERE n > 0) AS matching_events, sum(n)::BIGINT AS mentions
FROM per_event GROUP BY ALL"""

TERM_ACTOR_REACH_SQL = MESSAGE_MENTIONS + """
SELECT CAST(event_time AS DATE) AS day, matched_keyword, count(*) AS mentions,
       count(DISTINCT nullif(actor_login, '')) AS actors
FROM mentions GROUP BY ALL"""

WEEKLY_RISING_TERMS_SQL = MESSAGE_MENTIONS + """,
weekly AS (
    SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, matched_keyword, count(*) AS mentions
    FROM mentions GROUP BY ALL
),
growth AS (
    SELECT w.week_start, w.matched_keyword, w.mentions, coalesce(p.mentions, 0) AS previous_mentions,
           w.mentions - coalesce(p.mentions, 0) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.matched_keyword = w.matched_keyword AND p.week_start + 7 = w.week_start
    WHERE w.mentions >= 5 AND w.mentions > coalesce(p.mentions, 0)
      AND w.week_start > (SELECT min(week_start) FROM weekly)
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, matched_keyword DESC) AS INTEGER) AS rank
    FROM growth
)
SELECT week_start, rank, matched_keyword, mentions, previous_mentions, growth FROM ranked WHERE rank <= 5"""

REPO_FIRST_MENTIONS_SQL = MESSAGE_MENTIONS + """
SELECT repo_name AS repository, matched_keyword, min(event_time) AS first_seen,
       CAST(min(event_time) AS DATE) AS first_day, max(event_time) AS last_seen, count(*) AS mentions
FROM mentions GROUP BY ALL"""

# Raw events: text extraction, flattening, filtering and deduplication.
_RAW_TEXT = """
raw_text AS (
    SELECT *,
        array_to_string(list_filter(
            list_concat([repo.name],
                CASE type
                    WHEN 'PushEvent' THEN coalesce(list_transform(payload.commits, lambda c: c.message), [])
                    WHEN 'CreateEvent' THEN [payload.description]
                    WHEN 'PullRequestEvent' THEN [payload.pull_request.title, payload.pull_request.body]
                    ELSE []::VARCHAR[]
                END),
            lambda p: p IS NOT NULL AND p <> ''), ' ') AS text_content
    FROM repo_events
)"""

FILTER_EVENT_TYPES_SQL = """
SELECT poll_id, poll_pos, id, type FROM repo_events
WHERE type IN ('PushEvent', 'CreateEvent', 'PullRequestEvent', 'WatchEvent')"""

REQUIRE_EVENT_ID_SQL = """
SELECT poll_id, poll_pos, id FROM repo_events WHERE id IS NOT NULL AND id <> ''"""

EXTRACT_TEXT_SQL = "WITH " + _RAW_TEXT + """
SELECT poll_id, poll_pos, id, coalesce(text_content, '') AS text_content FROM raw_text"""

NORMALIZE_EVENTS_SQL = "WITH " + _RAW_TEXT + """
SELECT poll_id, poll_pos, id AS event_id, type AS event_type,
       CASE WHEN repo IS NULL THEN '' ELSE repo.name END AS repo_name,
       CASE WHEN actor IS NULL THEN '' ELSE actor.login END AS actor_login,
       created_at, fetched_at AT TIME ZONE 'UTC' AS collected_at, coalesce(text_content, '') AS text_content
FROM raw_text"""

_ACCEPTED = """
accepted AS (
    SELECT * FROM raw_text
    WHERE type IN ('PushEvent', 'CreateEvent', 'PullRequestEvent', 'WatchEvent') AND id IS NOT NULL AND id <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_id, poll_pos) AS rn,
           count(*) OVER (PARTITION BY id) AS copies
    FROM accepted
)"""

DEDUP_EVENTS_SQL = "WITH " + ",".join([_RAW_TEXT, _ACCEPTED]) + """
SELECT id, poll_id, poll_pos, fetched_at AT TIME ZONE 'UTC' AS fetched_at, copies FROM ranked WHERE rn = 1"""

INGEST_COUNTS_SQL = "WITH " + ",".join([_RAW_TEXT, _ACCEPTED]) + """
SELECT p.poll_id, count(r.id) AS new_events
FROM (SELECT DISTINCT poll_id FROM repo_events) p LEFT JOIN ranked r ON r.poll_id = p.poll_id AND r.rn = 1
GROUP BY p.poll_id"""

_INGESTED = """
ingested AS (
    SELECT id AS event_id, type AS event_type,
           CASE WHEN repo IS NULL THEN '' ELSE repo.name END AS repo_name,
           CASE WHEN actor IS NULL THEN '' ELSE actor.login END AS actor_login,
           created_at, fetched_at AT TIME ZONE 'UTC' AS collected_at, coalesce(text_content, '') AS text_content
    FROM ranked WHERE rn = 1
)"""

INGEST_RAW_EVENTS_SQL = "WITH " + ",".join([_RAW_TEXT, _ACCEPTED, _INGESTED]) + """
SELECT * FROM ingested"""

RAW_BACKFILL_TERM_TOTALS_SQL = "WITH " + ",".join(
    [_RAW_TEXT, _ACCEPTED, _INGESTED, _kept("ingested"), _vocab("default"), _MENTIONS]) + """
SELECT matched_keyword, count(*) AS mentions FROM mentions GROUP BY ALL"""

RAW_EVENT_SCAN_SQL = """
SELECT id, type, actor, repo, created_at, payload, poll_id, poll_pos, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM repo_events"""

KAFKA_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM activity_messages"""

REPLAY_SCAN_SQL = """
SELECT event_id, event_type, repo_name, actor_login, created_at, collected_at, text_content FROM landed_events"""

# The update log.
_LOG = """
log AS (
    SELECT run_id, batch_id, window_start AT TIME ZONE 'UTC' AS window_start,
           window_end AT TIME ZONE 'UTC' AS window_end, matched_keyword, event_count, repos
    FROM window_updates
),
distinct_log AS (SELECT DISTINCT ON (run_id, batch_id, window_start, matched_keyword) * FROM log),
latest AS (
    SELECT DISTINCT ON (run_id, window_start, matched_keyword) *
    FROM log ORDER BY run_id, window_start, matched_keyword, batch_id DESC
),
finals AS (
    SELECT run_id, window_start, matched_keyword, max(event_count) AS event_count
    FROM log GROUP BY ALL
),
kw_totals AS (
    SELECT matched_keyword AS keyword, sum(event_count)::BIGINT AS count FROM finals GROUP BY ALL
),
repo_totals AS (
    SELECT r AS repository, count(*) AS count FROM latest, unnest(repos) AS t(r) GROUP BY ALL
)"""

METRICS_SCAN_SQL = "WITH " + _LOG + " SELECT * FROM log"

METRICS_SINK_SQL = "WITH " + _LOG + """
SELECT run_id, batch_id, window_start, window_end, matched_keyword, event_count, list_sort(repos) AS repos
FROM distinct_log"""

BATCH_KEYWORD_TOTALS_SQL = "WITH " + _LOG + """
SELECT run_id, batch_id, matched_keyword, sum(event_count)::BIGINT AS batch_count FROM distinct_log GROUP BY ALL"""

BATCH_REPO_TOTALS_SQL = "WITH " + _LOG + """
SELECT run_id, batch_id, r AS repository, count(*) AS occurrences
FROM distinct_log, unnest(repos) AS t(r) GROUP BY ALL"""

BATCH_TOTAL_SQL = "WITH " + _LOG + """
SELECT run_id, batch_id, sum(event_count)::BIGINT AS ai_event_count FROM distinct_log GROUP BY ALL"""

RUNNING_KEYWORD_TOTALS_SQL = "WITH " + _LOG + " SELECT keyword, count FROM kw_totals"

RUNNING_KEYWORD_TOTALS_REEMIT_SQL = "WITH " + _LOG + """
SELECT matched_keyword AS keyword, sum(event_count)::BIGINT AS count FROM distinct_log GROUP BY ALL"""

RUNNING_REPO_TOTALS_SQL = "WITH " + _LOG + " SELECT repository, count FROM repo_totals"

RUNNING_TOTAL_SQL = "WITH " + _LOG + " SELECT coalesce(sum(count), 0)::BIGINT AS total FROM kw_totals"

TOP_KEYWORDS_SQL = "WITH " + _LOG + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword DESC) AS INTEGER) AS rank, keyword, count
FROM kw_totals ORDER BY count DESC, keyword DESC LIMIT 10"""

TOP_REPOS_SQL = "WITH " + _LOG + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, repository DESC) AS INTEGER) AS rank, repository, count
FROM repo_totals ORDER BY count DESC, repository DESC LIMIT 10"""

REPO_LINKS_SQL = "WITH " + _LOG + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, repository DESC) AS INTEGER) AS rank, repository, count,
       'https://github.com/' || repository AS url
FROM repo_totals ORDER BY count DESC, repository DESC LIMIT 10"""

TOP_TECHNOLOGY_SQL = "WITH " + _LOG + """
SELECT coalesce((SELECT keyword FROM kw_totals ORDER BY count DESC, keyword DESC LIMIT 1), '-') AS top_technology"""

SELECT_KEYWORDS_SQL = "WITH " + _LOG + """,
top AS (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword DESC) AS INTEGER) AS rank, keyword, count
    FROM kw_totals ORDER BY count DESC, keyword DESC LIMIT 10
)
SELECT rank, keyword, count FROM top
WHERE keyword IN (SELECT term FROM term_lists WHERE list_name = 'assistants')"""

OVERCOUNT_AUDIT_SQL = "WITH " + _LOG + """,
reemit AS (SELECT matched_keyword AS keyword, sum(event_count)::BIGINT AS reemit_count FROM distinct_log GROUP BY ALL)
SELECT r.keyword, coalesce(k.count, 0)::BIGINT AS exact_count, r.reemit_count,
       (r.reemit_count - coalesce(k.count, 0))::BIGINT AS overcount
FROM reemit r LEFT JOIN kw_totals k USING (keyword)"""

REPLAYED_BATCH_AUDIT_SQL = "WITH " + _LOG + """,
copies AS (SELECT run_id, batch_id, window_start, matched_keyword, count(*) AS n FROM log GROUP BY ALL)
SELECT run_id, batch_id, count(*) AS distinct_rows, sum(n - 1)::BIGINT AS extra_rows
FROM copies GROUP BY ALL HAVING sum(n - 1) > 0"""

TERM_REPO_LEADERBOARD_SQL = "WITH " + _LOG + """,
pairs AS (
    SELECT matched_keyword AS keyword, r AS repository, count(*) AS count
    FROM latest, unnest(repos) AS t(r) GROUP BY ALL
),
ranked AS (
    SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY count DESC, repository DESC) AS INTEGER) AS rank,
           repository, count FROM pairs
)
SELECT * FROM ranked WHERE rank <= 5"""

WINDOW_STATE_UPSERT_SQL = "WITH " + _LOG + """
SELECT run_id, window_start, matched_keyword, window_end, event_count, list_sort(repos) AS repos,
       batch_id AS last_batch_id
FROM latest"""

# The timeline.
_TIMELINE = r"""
entries AS (
    SELECT run_id, write_seq, entry,
           json_valid(entry) AND json_type(entry) = 'OBJECT' AS is_object
    FROM timeline_entries
),
fields AS (
    SELECT run_id, write_seq,
        """ + _ISO.format(c="json_extract_string(entry, '$.timestamp')") + r""" AS ts,
        json_type(entry, '$.ai_event_count') AS count_type,
        json_extract_string(entry, '$.ai_event_count') AS count_text,
        try_cast(json_extract_string(entry, '$.batch_id') AS BIGINT) AS batch_id
    FROM entries WHERE is_object
),
parsed AS (
    SELECT run_id, write_seq, ts AS "timestamp",
        CASE WHEN count_type IS NULL THEN 0
             WHEN count_type IN ('BIGINT', 'UBIGINT') THEN try_cast(count_text AS BIGINT)
             WHEN count_type = 'VARCHAR' AND regexp_full_match(count_text, '[0-9]+') THEN try_cast(count_text AS BIGINT)
        END AS ai_event_count,
        batch_id
    FROM fields WHERE ts IS NOT NULL
),
parsed_ok AS (SELECT * FROM parsed WHERE ai_event_count IS NOT NULL)"""

_RECENT = """,
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY write_seq DESC) AS n FROM timeline_entries
    ) WHERE n <= 1000
),
recent AS (
    SELECT p.run_id, CAST(row_number() OVER (PARTITION BY p.run_id ORDER BY p."timestamp", p.write_seq) AS INTEGER) AS position,
           p.write_seq, p."timestamp", p.ai_event_count, p.batch_id
    FROM parsed_ok p JOIN newest USING (run_id, write_seq)
),
latest_snap AS (
    SELECT r.run_id, coalesce(l.ai_event_count, 0)::BIGINT AS latest_count, l."timestamp" AS last_time
    FROM (SELECT DISTINCT run_id FROM timeline_entries) r
    LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM recent ORDER BY run_id, position DESC) l USING (run_id)
)"""

PARSE_TIMELINE_SQL = "WITH " + _TIMELINE + """
SELECT run_id, write_seq, "timestamp", ai_event_count, batch_id FROM parsed_ok"""

TIMELINE_RETENTION_SQL = """
SELECT run_id, write_seq, entry FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY write_seq DESC) AS n FROM timeline_entries
) WHERE n <= 1000"""

RECENT_TIMELINE_SQL = "WITH " + _TIMELINE + _RECENT + " SELECT * FROM recent"

ACTIVITY_SERIES_SQL = "WITH " + _TIMELINE + _RECENT + """
SELECT run_id, position, "timestamp", ai_event_count FROM recent"""

LATEST_SNAPSHOT_SQL = "WITH " + _TIMELINE + _RECENT + " SELECT * FROM latest_snap"

FORMAT_LAST_UPDATE_SQL = "WITH " + _TIMELINE + _RECENT + """
SELECT run_id, coalesce(strftime(last_time, '%Y-%m-%d %H:%M:%S') || ' UTC', '-') AS last_update FROM latest_snap"""

KPI_SUMMARY_SQL = "WITH " + _TIMELINE + _RECENT + "," + _LOG + """,
run_terms AS (
    SELECT run_id, matched_keyword AS keyword, sum(event_count)::BIGINT AS count FROM finals GROUP BY ALL
),
run_totals AS (
    SELECT run_id, sum(count)::BIGINT AS total, arg_max(keyword, (count, keyword)) AS top_technology
    FROM run_terms GROUP BY ALL
),
run_repos AS (SELECT run_id, count(*) AS n_repos FROM latest, unnest(repos) AS t(r) GROUP BY ALL),
run_points AS (SELECT run_id, count(*) AS n_points FROM recent GROUP BY ALL),
runs AS (SELECT run_id FROM window_updates UNION SELECT run_id FROM timeline_entries)
SELECT runs.run_id, coalesce(t.total, 0)::BIGINT AS total, coalesce(s.latest_count, 0)::BIGINT AS latest_count,
       CASE WHEN coalesce(s.latest_count, 0) > 0 THEN s.latest_count END AS delta,
       coalesce(t.top_technology, '-') AS top_technology,
       coalesce(strftime(s.last_time, '%Y-%m-%d %H:%M:%S') || ' UTC', '-') AS last_update,
       coalesce(t.total, 0) = 0 AND t.run_id IS NULL AND rr.run_id IS NULL AND p.run_id IS NULL AS no_data
FROM runs LEFT JOIN run_totals t USING (run_id) LEFT JOIN latest_snap s USING (run_id)
     LEFT JOIN run_repos rr USING (run_id) LEFT JOIN run_points p USING (run_id)"""

PUBLISH_METRIC_STORE_SQL = "WITH " + _LOG + """,
runs AS (SELECT run_id FROM window_updates UNION SELECT run_id FROM timeline_entries),
run_terms AS (SELECT run_id, matched_keyword AS member, sum(event_count)::BIGINT AS value FROM finals GROUP BY ALL),
run_repos AS (SELECT run_id, r AS member, count(*) AS value FROM latest, unnest(repos) AS t(r) GROUP BY ALL),
run_totals AS (SELECT run_id, sum(event_count)::BIGINT AS value FROM finals GROUP BY ALL),
newest AS (
    SELECT run_id, entry AS member, (row_number() OVER (PARTITION BY run_id ORDER BY write_seq DESC) - 1) AS value
    FROM timeline_entries
)
SELECT run_id, 'top_ai_keywords' AS store_key, member, value FROM run_terms
UNION ALL SELECT run_id, 'top_ai_repos', member, value FROM run_repos
UNION ALL SELECT runs.run_id, 'total_ai_events_detected', '', coalesce(t.value, 0)::BIGINT
          FROM runs LEFT JOIN run_totals t USING (run_id)
UNION ALL SELECT run_id, 'ai_activity_timeline', member, min(value) FROM newest WHERE value < 1000 GROUP BY ALL"""


def by_query() -> dict[str, str]:
    """Reference statements keyed by the name of the job they describe."""
    return {
        "decode_messages": DECODE_MESSAGES_SQL,
        "drop_incomplete": DROP_INCOMPLETE_SQL,
        "parse_event_time": PARSE_EVENT_TIME_SQL,
        "clean_text": CLEAN_TEXT_SQL,
        "clean_repo": CLEAN_REPO_SQL,
        "combined_text": COMBINED_TEXT_SQL,
        "match_keywords": MATCH_KEYWORDS_SQL,
        "explode_mentions": EXPLODE_MENTIONS_SQL,
        "annotate_mentions": ANNOTATE_MENTIONS_SQL,
        "term_mention_totals": TERM_MENTION_TOTALS_SQL,
        "matching_event_count": MATCHING_EVENT_COUNT_SQL,
        "window_keyword_counts": WINDOW_KEYWORD_COUNTS_SQL,
        "window_keyword_repos": WINDOW_KEYWORD_REPOS_SQL,
        "window_repo_counts": WINDOW_REPO_COUNTS_SQL,
        "mention_metrics_backfill": MENTION_METRICS_BACKFILL_SQL,
        "replay_landed_events": REPLAY_LANDED_EVENTS_SQL,
        "sliding_window_counts": SLIDING_WINDOW_COUNTS_SQL,
        "daily_term_series": DAILY_TERM_SERIES_SQL,
        "hourly_mention_profile": HOURLY_MENTION_PROFILE_SQL,
        "custom_vocabulary_counts": CUSTOM_VOCABULARY_COUNTS_SQL,
        "approx_top_repos": APPROX_TOP_REPOS_EXACT_SQL,
        "top_terms": TOP_TERMS_SQL,
        "term_daily_change": TERM_DAILY_CHANGE_SQL,
        "repo_first_mentions": REPO_FIRST_MENTIONS_SQL,
        "weekly_rising_terms": WEEKLY_RISING_TERMS_SQL,
        "term_actor_reach": TERM_ACTOR_REACH_SQL,
        "repo_term_breadth": REPO_TERM_BREADTH_SQL,
        "event_type_mix": EVENT_TYPE_MIX_SQL,
        "filter_event_types": FILTER_EVENT_TYPES_SQL,
        "require_event_id": REQUIRE_EVENT_ID_SQL,
        "extract_text": EXTRACT_TEXT_SQL,
        "normalize_events": NORMALIZE_EVENTS_SQL,
        "dedup_events": DEDUP_EVENTS_SQL,
        "ingest_counts": INGEST_COUNTS_SQL,
        "ingest_raw_events": INGEST_RAW_EVENTS_SQL,
        "raw_backfill_term_totals": RAW_BACKFILL_TERM_TOTALS_SQL,
        "replay_scan": REPLAY_SCAN_SQL,
        "raw_event_scan": RAW_EVENT_SCAN_SQL,
        "kafka_source": KAFKA_SOURCE_SQL,
        "metrics_scan": METRICS_SCAN_SQL,
        "metrics_sink": METRICS_SINK_SQL,
        "batch_keyword_totals": BATCH_KEYWORD_TOTALS_SQL,
        "batch_repo_totals": BATCH_REPO_TOTALS_SQL,
        "batch_total": BATCH_TOTAL_SQL,
        "running_keyword_totals": RUNNING_KEYWORD_TOTALS_SQL,
        "running_keyword_totals_reemit": RUNNING_KEYWORD_TOTALS_REEMIT_SQL,
        "running_repo_totals": RUNNING_REPO_TOTALS_SQL,
        "running_total": RUNNING_TOTAL_SQL,
        "top_keywords": TOP_KEYWORDS_SQL,
        "top_repos": TOP_REPOS_SQL,
        "repo_links": REPO_LINKS_SQL,
        "top_technology": TOP_TECHNOLOGY_SQL,
        "select_keywords": SELECT_KEYWORDS_SQL,
        "overcount_audit": OVERCOUNT_AUDIT_SQL,
        "replayed_batch_audit": REPLAYED_BATCH_AUDIT_SQL,
        "term_repo_leaderboard": TERM_REPO_LEADERBOARD_SQL,
        "window_state_upsert": WINDOW_STATE_UPSERT_SQL,
        "parse_timeline": PARSE_TIMELINE_SQL,
        "timeline_retention": TIMELINE_RETENTION_SQL,
        "recent_timeline": RECENT_TIMELINE_SQL,
        "activity_series": ACTIVITY_SERIES_SQL,
        "latest_snapshot": LATEST_SNAPSHOT_SQL,
        "format_last_update": FORMAT_LAST_UPDATE_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "publish_metric_store": PUBLISH_METRIC_STORE_SQL,
    }
