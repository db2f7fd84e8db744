"""Reference SQL stating what each job returns, for DuckDB over the same tables.

Each constant is a complete query over views named after the tables
(``raw_events``, ``revenue_target``, ``env_targets``, ``model_nodes``,
``warehouse_relations``).  The tests run the Spark jobs and these queries
on the same data and compare the results; they are written independently
of the DataFrame code, in plain SQL.
"""

from __future__ import annotations

# Readable rows, staged: ids digits, amounts signed decimals, times exactly yyyy-MM-dd HH:mm:ss.
_STAGED = r"""
valid AS (
    SELECT * FROM raw_events
    WHERE (id IS NULL OR regexp_full_match(id, '\s*[0-9]+\s*'))
      AND (amount IS NULL OR regexp_full_match(amount, '\s*-?[0-9]+(\.[0-9]+)?\s*'))
      AND (updated_at IS NULL OR (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                  AND try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
),
staged AS (
    SELECT CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) AS event_id,
           event_type, user_id,
           CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) AS amount,
           status,
           CAST(strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS updated_at,
           id AS raw_id, amount AS raw_amount, ingested_at, source_file
    FROM valid
)"""

_REASON = r"""
CASE WHEN NOT (id IS NULL OR regexp_full_match(id, '\s*[0-9]+\s*')) THEN 'bad_id'
     WHEN NOT (amount IS NULL OR regexp_full_match(amount, '\s*-?[0-9]+(\.[0-9]+)?\s*')) THEN 'bad_amount'
     WHEN NOT (updated_at IS NULL OR (regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                      AND try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_updated_at'
END"""


def _summary_of(source: str) -> str:
    return f"""
    SELECT user_id,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
           CAST(count(*) FILTER (WHERE event_type = 'refund') AS BIGINT) AS refund_count,
           CAST(sum(CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END) AS DOUBLE) AS gross_revenue,
           CAST(sum(CASE WHEN event_type = 'refund' THEN amount ELSE 0 END) AS DOUBLE) AS total_refunds,
           CAST(sum(CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END)
              - sum(CASE WHEN event_type = 'refund' THEN amount ELSE 0 END) AS DOUBLE) AS net_revenue,
           max(updated_at) AS last_event_at
    FROM {source} GROUP BY user_id"""


_SUMMARY = f"WITH {_STAGED}, summary AS ({_summary_of('staged')})"
RUN_AT_SQL = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
CUTOFF_SQL = "TIMESTAMP '2024-09-29 00:00:00'"

USER_EVENT_SUMMARY = f"{_SUMMARY} SELECT * FROM summary"

USER_REVENUE_MART = f"{_SUMMARY} SELECT *, {RUN_AT_SQL} AS refreshed_at FROM summary"

RAW_ROWS_WITHOUT_USER = "SELECT * FROM raw_events WHERE user_id IS NULL"

REPEATED_RAW_IDS = (
    "SELECT id, count(*) AS occurrences FROM raw_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
)

UNEXPECTED_EVENT_TYPES = """
SELECT event_type, count(*) AS rows FROM raw_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('purchase', 'refund') GROUP BY event_type"""

QUARANTINED_ROWS = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM raw_events) WHERE reason IS NOT NULL"""

_LATEST_VERSIONS = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                                     raw_amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
        FROM staged WHERE event_id IS NOT NULL)
    WHERE rn = 1
)"""

LATEST_EVENT_VERSIONS = f"""
WITH {_STAGED}, {_LATEST_VERSIONS}
SELECT event_id, event_type, user_id, amount, status, updated_at, ingested_at FROM latest"""

CORRECTED_EVENTS = f"""
WITH {_STAGED},
ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at ASC, status ASC NULLS FIRST,
                              raw_amount ASC NULLS FIRST, user_id ASC NULLS FIRST) AS first_rn,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                              raw_amount DESC NULLS LAST, user_id DESC NULLS LAST) AS last_rn
    FROM staged WHERE event_id IS NOT NULL
)
SELECT event_id, count(*) AS rows,
       count(DISTINCT row(event_type, user_id, amount, status, updated_at)) AS versions,
       max(status) FILTER (WHERE first_rn = 1) AS first_status,
       max(status) FILTER (WHERE last_rn = 1) AS last_status
FROM ordered GROUP BY event_id
HAVING count(DISTINCT row(event_type, user_id, amount, status, updated_at)) >= 2"""

USER_REVENUE_OF_LATEST_VERSIONS = f"WITH {_STAGED}, {_LATEST_VERSIONS} {_summary_of('latest')}"

USER_REVENUE_OF_COMPLETED = f"""
WITH {_STAGED}, done AS (SELECT * FROM staged WHERE status = 'completed') {_summary_of('done')}"""

REVENUE_PER_DAY = f"""
WITH {_STAGED}
SELECT CAST(updated_at AS DATE) AS day,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE event_type = 'refund') AS BIGINT) AS refund_count,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS gross_revenue,
       coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS total_refunds,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)
         - coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS net_revenue,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM staged WHERE updated_at IS NOT NULL GROUP BY 1"""

REVENUE_PER_MONTH_AND_STATUS = f"""
WITH {_STAGED}
SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month, status,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS gross_revenue,
       CAST(count(*) FILTER (WHERE event_type = 'refund') AS BIGINT) AS refund_count,
       coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS total_refunds
FROM staged WHERE updated_at IS NOT NULL AND event_type IN ('purchase', 'refund') GROUP BY 1, 2"""

ARRIVAL_LATENESS_PER_DAY = r"""
WITH timed AS (
    SELECT ingested_at,
           CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM raw_events
)
SELECT CAST(ingested_at AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(ts) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE ingested_at > ts + INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       CAST(max(floor(date_diff('microsecond', ts, ingested_at) / 1000000.0)) AS BIGINT) AS max_lateness_seconds
FROM timed GROUP BY 1"""

TOP_NET_REVENUE_USERS = f"""
{_SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, user_id ASC) AS INTEGER) AS rank, user_id, net_revenue
FROM summary WHERE user_id IS NOT NULL AND net_revenue IS NOT NULL
ORDER BY rank LIMIT 100"""

LARGEST_USER_GROUPS = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM raw_events GROUP BY user_id ORDER BY rows DESC, user_id ASC NULLS LAST LIMIT 20"""

REFUND_RATIOS = f"""
{_SUMMARY}
SELECT user_id, purchase_count, refund_count,
       CAST(refund_count AS DOUBLE) / purchase_count AS refund_rate,
       CASE WHEN gross_revenue <> 0 THEN total_refunds / gross_revenue END AS amount_ratio
FROM summary WHERE user_id IS NOT NULL AND purchase_count > 0"""

NEGATIVE_NET_USERS = f"""
{_SUMMARY}
SELECT user_id, net_revenue, refund_count FROM summary WHERE user_id IS NOT NULL AND net_revenue < 0"""

_SIGNED = """CASE WHEN event_type = 'purchase' THEN coalesce(amount, 0)
                  WHEN event_type = 'refund' THEN -coalesce(amount, 0) ELSE 0 END"""

RUNNING_NET_PER_USER_DAY = f"""
WITH {_STAGED},
days AS (
    SELECT user_id, CAST(updated_at AS DATE) AS day, CAST(sum({_SIGNED}) AS DOUBLE) AS day_net
    FROM staged WHERE user_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, day, day_net, sum(day_net) OVER (PARTITION BY user_id ORDER BY day) AS cumulative_net FROM days"""

COHORT_NET_REVENUE = f"""
WITH {_STAGED},
s AS (SELECT * FROM staged WHERE user_id IS NOT NULL AND updated_at IS NOT NULL),
cohort AS (
    SELECT user_id, CAST(date_trunc('month', min(updated_at)) AS DATE) AS cohort_month
    FROM s WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT c.cohort_month,
       CAST((year(s.updated_at) * 12 + month(s.updated_at)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
           AS month_offset,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS users,
       CAST(sum({_SIGNED}) AS DOUBLE) AS net_revenue
FROM s JOIN cohort c USING (user_id)
WHERE s.event_type IN ('purchase', 'refund')
GROUP BY 1, 2"""

EVENT_TYPE_SPELLINGS = r"""
SELECT event_type, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS normalized,
       CAST(count(*) AS BIGINT) AS rows, coalesce(event_type IN ('purchase', 'refund'), false) AS counted
FROM raw_events GROUP BY event_type"""

USER_ID_SPELLINGS = r"""
SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS normalized_user,
       CAST(count(DISTINCT user_id) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM raw_events WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

ROWS_PER_LANDING_FILE = f"""
WITH tagged AS (SELECT *, {_REASON} AS reason FROM raw_events)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(reason) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE reason = 'bad_amount') AS BIGINT) AS bad_amount,
       CAST(count(*) FILTER (WHERE reason = 'bad_updated_at') AS BIGINT) AS bad_updated_at,
       min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
FROM tagged GROUP BY source_file"""

QUARANTINED_ROWS_PER_REASON_AND_WEEK = f"""
WITH tagged AS (SELECT *, {_REASON} AS reason,
                       CAST(date_trunc('week', CAST(ingested_at AS DATE)) AS DATE) AS week_start
                FROM raw_events),
per AS (SELECT week_start, reason, CAST(count(*) AS BIGINT) AS rows,
               CAST(count(DISTINCT source_file) AS BIGINT) AS files
        FROM tagged GROUP BY week_start, reason),
weeks AS (SELECT week_start, CAST(sum(rows) AS BIGINT) AS week_rows FROM per GROUP BY week_start)
SELECT reason, week_start, rows, files, week_rows, rows / week_rows AS share
FROM per JOIN weeks USING (week_start) WHERE reason IS NOT NULL"""

INCONSISTENT_STORED_NET = """
SELECT user_id, gross_revenue, total_refunds, net_revenue, gross_revenue - total_refunds AS expected_net
FROM revenue_target
WHERE gross_revenue IS NOT NULL AND total_refunds IS NOT NULL AND net_revenue IS NOT NULL
  AND abs(net_revenue - (gross_revenue - total_refunds)) > 0.005"""

STORED_VERSUS_SOURCE = f"""
{_SUMMARY},
t AS (
    SELECT user_id, count(*) AS n, any_value(purchase_count) AS pc, any_value(refund_count) AS rc,
           any_value(gross_revenue) AS g, any_value(total_refunds) AS r, any_value(last_event_at) AS l
    FROM revenue_target WHERE user_id IS NOT NULL GROUP BY user_id
),
s AS (SELECT * FROM summary WHERE user_id IS NOT NULL)
SELECT coalesce(t.user_id, s.user_id) AS user_id,
       CASE WHEN t.n >= 2 THEN 'duplicate_in_target'
            WHEN s.user_id IS NULL THEN 'only_target'
            WHEN t.user_id IS NULL THEN 'only_source'
            WHEN t.pc IS NOT DISTINCT FROM s.purchase_count AND t.rc IS NOT DISTINCT FROM s.refund_count
                 AND t.l IS NOT DISTINCT FROM s.last_event_at
                 AND round(t.g, 2) IS NOT DISTINCT FROM round(s.gross_revenue, 2)
                 AND round(t.r, 2) IS NOT DISTINCT FROM round(s.total_refunds, 2) THEN 'match'
            ELSE 'differs' END AS state
FROM t FULL OUTER JOIN s ON t.user_id = s.user_id"""

STORED_USERS_WITHOUT_EVENTS = f"""
WITH {_STAGED}
SELECT user_id, last_event_at, net_revenue FROM revenue_target t
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = t.user_id)"""

USER_REVENUE_AT_MONTH_STARTS = f"""
WITH {_STAGED},
points AS (
    SELECT CAST(p AS DATE) AS as_of_date, p
    FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS g(p)
)
SELECT as_of_date, user_id,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(count(*) FILTER (WHERE event_type = 'refund') AS BIGINT) AS refund_count,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END) AS DOUBLE) AS gross_revenue,
       CAST(sum(CASE WHEN event_type = 'refund' THEN amount ELSE 0 END) AS DOUBLE) AS total_refunds,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN amount ELSE 0 END)
          - sum(CASE WHEN event_type = 'refund' THEN amount ELSE 0 END) AS DOUBLE) AS net_revenue
FROM points JOIN staged ON staged.updated_at < points.p
GROUP BY 1, 2"""

STORED_HIGH_WATER_MARK = "SELECT max(last_event_at) AS mark FROM revenue_target"

SUMMARY_PAST_MARK = f"""
{_SUMMARY} SELECT * FROM summary WHERE last_event_at > (SELECT max(last_event_at) FROM revenue_target)"""

_STORED_AS_SUMMARY = """
SELECT user_id, CAST(purchase_count AS BIGINT) AS purchase_count, CAST(refund_count AS BIGINT) AS refund_count,
       gross_revenue, total_refunds, net_revenue, last_event_at"""

UPSERT_SUMMARY_INTO_STORED = f"""
{_SUMMARY}
{_STORED_AS_SUMMARY} FROM revenue_target t WHERE NOT EXISTS (SELECT 1 FROM summary s WHERE s.user_id = t.user_id)
UNION ALL SELECT * FROM summary"""

STORED_IN_MART_SCHEMA = f"""
{_STORED_AS_SUMMARY}, CAST(NULL AS TIMESTAMPTZ) AS refreshed_at FROM revenue_target"""

STORED_ROWS_UP_TO_CUTOFF = f"""
SELECT * FROM revenue_target WHERE last_event_at IS NULL OR last_event_at <= {CUTOFF_SQL}"""

STORED_TRIM_COUNTS = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE last_event_at > {CUTOFF_SQL}) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE NOT coalesce(last_event_at > {CUTOFF_SQL}, false)) AS BIGINT) AS rows_after
FROM revenue_target"""

SANDBOX_COPY_REPORT = f"""
SELECT 'revenue_target' AS table_name, 'cloned' AS outcome, rows_before, rows_removed, rows_after
FROM ({STORED_TRIM_COUNTS})"""


def _refresh_of(stored: str) -> str:
    return f"""
{_SUMMARY},
stored AS ({stored}),
delta AS (
    SELECT *, {RUN_AT_SQL} AS refreshed_at FROM summary
    WHERE last_event_at > (SELECT max(last_event_at) FROM stored)
)
{_STORED_AS_SUMMARY}, CAST(NULL AS TIMESTAMPTZ) AS refreshed_at
FROM stored t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.user_id = t.user_id)
UNION ALL SELECT * FROM delta"""


REFRESHED_STORED_MART = _refresh_of("SELECT * FROM revenue_target")

REFRESHED_REWOUND_COPY = _refresh_of(STORED_ROWS_UP_TO_CUTOFF)

STALE_STORED_USERS = f"""
{_SUMMARY},
mark AS (SELECT max(last_event_at) AS m FROM revenue_target),
cand AS (SELECT s.* FROM summary s, mark WHERE s.user_id IS NOT NULL AND NOT coalesce(s.last_event_at > mark.m, false)),
t AS (SELECT * FROM revenue_target WHERE user_id IS NOT NULL),
joined AS (
    SELECT c.user_id, c.last_event_at AS c_last, c.net_revenue AS c_net, t.last_event_at AS t_last, t.net_revenue AS t_net,
           t.user_id IS NOT NULL AS has_t,
           t.user_id IS NOT NULL AND NOT (
               t.purchase_count IS NOT DISTINCT FROM c.purchase_count AND t.refund_count IS NOT DISTINCT FROM c.refund_count
               AND round(t.gross_revenue, 2) IS NOT DISTINCT FROM round(c.gross_revenue, 2)
               AND round(t.total_refunds, 2) IS NOT DISTINCT FROM round(c.total_refunds, 2)
               AND t.last_event_at IS NOT DISTINCT FROM c.last_event_at) AS diff
    FROM cand c LEFT JOIN t ON c.user_id = t.user_id
)
SELECT user_id, bool_or(has_t) AS in_target, any_value(c_last) AS candidate_last_event_at,
       arg_max(t_last, t_last) AS target_last_event_at, any_value(c_net) AS candidate_net,
       arg_max(t_net, t_last) AS target_net
FROM joined GROUP BY user_id HAVING NOT bool_or(has_t) OR bool_or(diff)"""

ENVIRONMENT_FLAGS = """
SELECT target_id, lower(target_name) IN ('uat', 'prod', 'production') AS is_production,
       lower(target_name) IN ('ci', 'pr', 'slim_ci', 'check') OR contains(lower(schema_name), 'dbt_cloud_pr') AS is_review
FROM env_targets"""

NODE_LOCATIONS = r"""
SELECT t.target_id, n.node_id,
       CASE WHEN lower(t.target_name) IN ('uat', 'prod', 'production') AND n.custom_database IS NOT NULL
            THEN regexp_replace(n.custom_database, '^\s+|\s+$', '', 'g') ELSE t.database_name END AS database_name,
       CASE WHEN n.custom_schema IS NULL THEN t.schema_name
            WHEN lower(t.target_name) IN ('uat', 'prod', 'production') THEN regexp_replace(n.custom_schema, '^\s+|\s+$', '', 'g')
            ELSE regexp_replace(n.custom_schema, '^\s+|\s+$', '', 'g') || '_' || t.schema_name END AS schema_name,
       coalesce(n.alias, n.model_name) AS relation_name
FROM env_targets t CROSS JOIN model_nodes n"""

CLONE_PLAN = """
WITH t AS (
    SELECT * FROM env_targets
    WHERE lower(target_name) IN ('ci', 'pr', 'slim_ci', 'check') OR contains(lower(schema_name), 'dbt_cloud_pr')
),
n AS (
    SELECT *, coalesce(legacy_name, CASE WHEN contains(model_name, '__') THEN string_split(model_name, '__')[2] END) AS src
    FROM model_nodes WHERE resource_type = 'model' AND materialized = 'incremental' AND selected
),
p AS (
    SELECT t.target_id, n.node_id,
           upper(coalesce(n.legacy_database, n.custom_database, t.database_name)) AS source_database,
           upper(coalesce(n.legacy_schema, n.custom_schema, t.schema_name)) AS source_schema,
           upper(n.src) AS source_table,
           upper(t.database_name) AS dest_database,
           upper(CASE WHEN n.custom_schema IS NOT NULL THEN n.custom_schema || '_' || t.schema_name ELSE t.schema_name END)
               AS dest_schema,
           upper(coalesce(n.alias, n.model_name)) AS dest_table
    FROM t CROSS JOIN n WHERE n.src IS NOT NULL
),
r AS (SELECT DISTINCT upper(database_name) AS d, upper(schema_name) AS s, upper(relation_name) AS n FROM warehouse_relations)
SELECT p.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.d = source_database AND r.s = source_schema AND r.n = source_table)
                THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM r WHERE r.d = dest_database AND r.s = dest_schema AND r.n = dest_table)
                THEN 'skipped'
            ELSE 'cloned' END AS outcome
FROM p"""

CLONE_OUTCOMES_PER_TARGET = f"""
SELECT target_id,
       CAST(count(*) FILTER (WHERE outcome = 'cloned') AS BIGINT) AS cloned,
       CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE outcome = 'not_found') AS BIGINT) AS not_found
FROM ({CLONE_PLAN}) GROUP BY target_id"""

RAW_EVENTS_AS_STORED = "SELECT * FROM raw_events"

STORED_MART_AS_STORED = "SELECT * FROM revenue_target"

STAGED_READABLE_EVENTS = f"WITH {_STAGED} SELECT event_id, event_type, user_id, amount, status, updated_at FROM staged"

LAYERS_PUBLISHED_FOR_REVIEW = f"""
{_SUMMARY},
env AS (SELECT database_name, schema_name FROM env_targets WHERE target_id = 6)
SELECT 'seeds' AS layer, database_name, 'seeds_' || schema_name AS schema_name, 'raw_events' AS relation_name,
       (SELECT CAST(count(*) AS BIGINT) FROM raw_events) AS row_count FROM env
UNION ALL
SELECT 'staging', database_name, 'staging_' || schema_name, 'stg_events', (SELECT CAST(count(*) AS BIGINT) FROM staged) FROM env
UNION ALL
SELECT 'marts', database_name, 'marts_' || schema_name, 'fct_user_revenue', (SELECT CAST(count(*) AS BIGINT) FROM summary) FROM env"""


def _not_null(rel: str, col: str) -> str:
    return f"SELECT '{rel}' AS relation, '{col}' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures FROM {rel}"


def _unique(rel: str, col: str) -> str:
    return (
        f"SELECT '{rel}', '{col}', 'unique', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
    )


def _accepted(rel: str, col: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{rel}', '{col}', 'accepted_values', CAST(count(DISTINCT {col}) AS BIGINT) FROM {rel} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN ({listed})"
    )


_RULE_PARTS = (
    [_not_null("raw_events", c) for c in ("id", "event_type", "user_id", "amount", "updated_at")]
    + [_unique("raw_events", "id"), _accepted("raw_events", "event_type", ("purchase", "refund"))]
    + [_accepted("raw_events", "status", ("completed", "pending", "failed"))]
    + [_not_null("stg_events", c) for c in ("event_id", "event_type", "user_id", "amount", "status", "updated_at")]
    + [_unique("stg_events", "event_id"), _accepted("stg_events", "event_type", ("purchase", "refund"))]
    + [
        _not_null("int_user_event_summary", c)
        for c in ("user_id", "purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue", "last_event_at")
    ]
    + [_unique("int_user_event_summary", "user_id")]
    + [
        _not_null("fct_user_revenue", c)
        for c in (
            "user_id", "purchase_count", "refund_count", "gross_revenue", "total_refunds", "net_revenue",
            "last_event_at", "refreshed_at",
        )
    ]
    + [_unique("fct_user_revenue", "user_id")]
)

DECLARED_RULE_FAILURES = f"""
{_SUMMARY},
stg_events AS (SELECT event_id, event_type, user_id, amount, status, updated_at FROM staged),
int_user_event_summary AS (SELECT * FROM summary),
fct_user_revenue AS (SELECT *, {RUN_AT_SQL} AS refreshed_at FROM summary),
report AS ({' UNION ALL '.join(_RULE_PARTS)})
SELECT relation, column_name, rule, failures, failures = 0 AS passed FROM report"""

GATED_LAYER_STATUS = f"""
WITH failing AS (
    SELECT relation, count(*) FILTER (WHERE NOT passed) AS n FROM ({DECLARED_RULE_FAILURES}) GROUP BY relation
),
layers AS (
    SELECT (SELECT n FROM failing WHERE relation = 'raw_events') AS src,
           (SELECT n FROM failing WHERE relation = 'stg_events') AS stg,
           (SELECT sum(n) FROM failing WHERE relation IN ('int_user_event_summary', 'fct_user_revenue')) AS mart
)
SELECT 'source' AS layer, CASE WHEN src > 0 THEN 'failed' ELSE 'passed' END AS status, CAST(src AS BIGINT) AS failed_checks
FROM layers
UNION ALL
SELECT 'staging', CASE WHEN src > 0 THEN 'skipped' WHEN stg > 0 THEN 'failed' ELSE 'passed' END,
       CAST(CASE WHEN src > 0 THEN NULL ELSE stg END AS BIGINT) FROM layers
UNION ALL
SELECT 'mart', CASE WHEN src > 0 OR stg > 0 THEN 'skipped' WHEN mart > 0 THEN 'failed' ELSE 'passed' END,
       CAST(CASE WHEN src > 0 OR stg > 0 THEN NULL ELSE mart END AS BIGINT) FROM layers"""

# Query name -> reference SQL, for the jobs whose result SQL states exactly.
EVENT_VERSION_SPANS = f"""
WITH {_STAGED},
arrived AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, ingested_at ORDER BY status DESC NULLS LAST,
                                     raw_amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
        FROM staged WHERE event_id IS NOT NULL)
    WHERE rn = 1
),
compared AS (
    SELECT *, lag(row(event_type, user_id, amount, status, updated_at)) OVER (PARTITION BY event_id ORDER BY ingested_at) AS before
    FROM arrived
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS version,
       event_type, user_id, amount, status, updated_at, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY event_id ORDER BY ingested_at) AS valid_to
FROM compared WHERE row(event_type, user_id, amount, status, updated_at) IS DISTINCT FROM before"""

REFUNDS_WITH_PURCHASES = f"""
WITH {_STAGED}, {_LATEST_VERSIONS},
timed AS (SELECT * FROM latest WHERE user_id IS NOT NULL AND updated_at IS NOT NULL),
linked AS (
    SELECT r.event_id AS refund_id, r.user_id, r.amount AS refund_amount, p.event_id AS purchase_id, p.amount AS purchase_amount,
           date_diff('second', p.updated_at, r.updated_at) AS seconds_to_refund,
           row_number() OVER (PARTITION BY r.event_id ORDER BY p.updated_at DESC, p.event_id DESC) AS rn
    FROM (SELECT * FROM timed WHERE event_type = 'refund') r
    LEFT JOIN (SELECT * FROM timed WHERE event_type = 'purchase') p ON p.user_id = r.user_id AND p.updated_at <= r.updated_at
)
SELECT refund_id, user_id, refund_amount, purchase_id, purchase_amount, seconds_to_refund FROM linked WHERE rn = 1"""

REVENUE_AS_KNOWN_AT_MONTH_STARTS = f"""
WITH {_STAGED},
points AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
    FROM (SELECT CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM raw_events)
),
known AS (
    SELECT * FROM (
        SELECT as_of, staged.*, row_number() OVER (PARTITION BY as_of, event_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                                                   raw_amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
        FROM points JOIN staged ON ingested_at < as_of WHERE event_id IS NOT NULL)
    WHERE rn = 1 AND updated_at IS NOT NULL AND event_type IN ('purchase', 'refund')
),
monthly AS (
    SELECT as_of, CAST(date_trunc('month', updated_at) AS DATE) AS month,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
           count(*) FILTER (WHERE event_type = 'refund') AS refund_count,
           coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS gross_revenue,
           coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS total_refunds
    FROM known GROUP BY ALL
)
SELECT CAST(m.as_of AS DATE) AS as_of, m.month, m.purchase_count, m.refund_count, m.gross_revenue, m.total_refunds,
       m.gross_revenue - m.total_refunds AS net_revenue,
       round(m.gross_revenue - m.total_refunds - coalesce(b.gross_revenue - b.total_refunds, 0), 2) AS net_change
FROM monthly m LEFT JOIN monthly b ON b.month = m.month AND b.as_of = m.as_of - INTERVAL 1 MONTH"""

RELEASED_USER_REVENUE = f"""
WITH {_STAGED}, {_LATEST_VERSIONS},
passing AS (
    SELECT * FROM latest
    WHERE event_type IN ('purchase', 'refund') AND status IN ('completed', 'pending', 'failed')
      AND user_id IS NOT NULL AND amount IS NOT NULL AND updated_at IS NOT NULL
),
summary AS ({_summary_of('passing')})
SELECT *, {RUN_AT_SQL} AS refreshed_at FROM summary"""

_REVIEWED_PARTS = " UNION ALL ".join(_RULE_PARTS).replace("FROM raw_events", "FROM review_events")

REVIEW_BUILD_FAILURES = f"""
WITH {_STAGED}, {_LATEST_VERSIONS},
stg_events AS (
    SELECT * FROM latest
    WHERE event_type IN ('purchase', 'refund') AND status IN ('completed', 'pending', 'failed')
      AND user_id IS NOT NULL AND amount IS NOT NULL AND updated_at IS NOT NULL
),
review_events AS (SELECT raw_id AS id, event_type, user_id, raw_amount AS amount, status, updated_at FROM stg_events),
int_user_event_summary AS ({_summary_of('stg_events')}),
stored AS ({STORED_ROWS_UP_TO_CUTOFF}),
delta AS (
    SELECT *, {RUN_AT_SQL} AS refreshed_at FROM int_user_event_summary
    WHERE last_event_at > (SELECT max(last_event_at) FROM stored)
),
fct_user_revenue AS (
    {_STORED_AS_SUMMARY}, CAST(NULL AS TIMESTAMPTZ) AS refreshed_at
    FROM stored t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.user_id = t.user_id)
    UNION ALL SELECT * FROM delta
),
report AS ({_REVIEWED_PARTS})
SELECT relation, column_name, rule, failures, failures = 0 AS passed FROM report"""

_REVENUE_EVENTS = f"""
{_STAGED}, {_LATEST_VERSIONS},
events AS (
    SELECT *, CASE WHEN event_type = 'purchase' THEN 1 ELSE -1 END * CAST(coalesce(amount, 0) AS DECIMAL(30, 6)) AS signed
    FROM latest WHERE user_id IS NOT NULL AND updated_at IS NOT NULL AND event_type IN ('purchase', 'refund')
)"""

LOWEST_NET_PER_USER = f"""
WITH {_REVENUE_EVENTS},
running AS (
    SELECT user_id, event_id, updated_at,
           CAST(round(sum(signed) OVER (PARTITION BY user_id ORDER BY updated_at, event_id ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS net
    FROM events
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY net, updated_at, event_id) AS low,
           row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, event_id DESC) AS last
    FROM running
)
SELECT l.user_id, l.net AS lowest_net, l.event_id AS lowest_event_id, l.updated_at AS lowest_at, f.net AS final_net
FROM ranked l JOIN ranked f ON l.user_id = f.user_id AND l.low = 1 AND f.last = 1"""

EQUAL_CHARGES_WITHIN_A_DAY = f"""
WITH {_STAGED}, {_LATEST_VERSIONS},
charges AS (
    SELECT * FROM latest
    WHERE event_type = 'purchase' AND status = 'completed' AND user_id IS NOT NULL AND updated_at IS NOT NULL AND amount > 0
)
SELECT a.event_id AS first_id, b.event_id AS second_id, a.user_id, a.amount,
       date_diff('second', a.updated_at, b.updated_at) AS seconds_apart
FROM charges a JOIN charges b
  ON a.user_id = b.user_id AND a.amount = b.amount AND (a.updated_at, a.event_id) < (b.updated_at, b.event_id)
 AND b.updated_at <= a.updated_at + INTERVAL 24 HOUR"""

IDS_ARRIVING_AGAIN = f"""
WITH {_STAGED},
arrivals AS (SELECT DISTINCT event_id, CAST(ingested_at AS DATE) AS day FROM staged WHERE event_id IS NOT NULL),
days AS (SELECT DISTINCT day FROM arrivals)
SELECT d.day, CAST(w.n AS INTEGER) AS window_days, count(DISTINCT event_id) AS distinct_ids, count(*) - count(DISTINCT event_id) AS repeats
FROM days d, (VALUES (7), (30), (90)) AS w(n), arrivals a
WHERE a.day <= d.day AND a.day > d.day - CAST(w.n AS INTEGER) GROUP BY d.day, w.n"""

SCORES_OF_BUYERS = f"""
WITH users AS (
    SELECT *, round(gross_revenue, 2) AS revenue FROM ({USER_REVENUE_OF_LATEST_VERSIONS})
    WHERE user_id IS NOT NULL AND purchase_count > 0 AND last_event_at IS NOT NULL AND gross_revenue IS NOT NULL
)
SELECT user_id,
       CAST((5 * count(*) OVER (ORDER BY last_event_at) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST((5 * count(*) OVER (ORDER BY purchase_count) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST((5 * count(*) OVER (ORDER BY revenue) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM users"""

_BAND = "CAST(floor(CAST(round(net_revenue, 2) AS DECIMAL(30, 2)) / 100) * 100 AS BIGINT)"

ROWS_PER_NET_REVENUE_BAND = f"""
{_SUMMARY},
delta AS (SELECT * FROM summary WHERE last_event_at > (SELECT max(last_event_at) FROM revenue_target)),
counted AS (
    SELECT {_BAND} AS band, 1 AS before, CAST(user_id IN (SELECT user_id FROM delta WHERE user_id IS NOT NULL) AS INTEGER) AS gone, 0 AS new
    FROM revenue_target
    UNION ALL SELECT {_BAND}, 0, 0, 1 FROM delta
)
SELECT band, CAST(sum(before) AS BIGINT) AS rows_before, CAST(sum(coalesce(gone, 0)) AS BIGINT) AS rows_out,
       CAST(sum(new) AS BIGINT) AS rows_in, CAST(sum(before - coalesce(gone, 0) + new) AS BIGINT) AS rows_after
FROM counted GROUP BY band"""

EXPECTED = {
    "review_build": REVIEW_BUILD_FAILURES,
    "bucketed_mart_refresh": REFRESHED_STORED_MART,
    "lowest_running_net": LOWEST_NET_PER_USER,
    "possible_double_charges": EQUAL_CHARGES_WITHIN_A_DAY,
    "id_repeats_between_days": IDS_ARRIVING_AGAIN,
    "user_segments": SCORES_OF_BUYERS,
    "mart_change_totals": ROWS_PER_NET_REVENUE_BAND,
    "event_version_history": EVENT_VERSION_SPANS,
    "refund_purchase_link": REFUNDS_WITH_PURCHASES,
    "revenue_restatement": REVENUE_AS_KNOWN_AT_MONTH_STARTS,
    "production_release": RELEASED_USER_REVENUE,
    "user_event_summary": USER_EVENT_SUMMARY,
    "build_user_revenue": USER_REVENUE_MART,
    "check_not_null": RAW_ROWS_WITHOUT_USER,
    "check_unique": REPEATED_RAW_IDS,
    "check_accepted_values": UNEXPECTED_EVENT_TYPES,
    "quarantine_invalid_events": QUARANTINED_ROWS,
    "dedupe_events_latest": LATEST_EVENT_VERSIONS,
    "correction_history": CORRECTED_EVENTS,
    "user_revenue_deduplicated": USER_REVENUE_OF_LATEST_VERSIONS,
    "user_revenue_completed_only": USER_REVENUE_OF_COMPLETED,
    "daily_revenue": REVENUE_PER_DAY,
    "monthly_revenue_by_status": REVENUE_PER_MONTH_AND_STATUS,
    "late_arrival_profile": ARRIVAL_LATENESS_PER_DAY,
    "top_users_by_net_revenue": TOP_NET_REVENUE_USERS,
    "user_row_share": LARGEST_USER_GROUPS,
    "refund_ratio_by_user": REFUND_RATIOS,
    "negative_net_users": NEGATIVE_NET_USERS,
    "cumulative_net_by_user_day": RUNNING_NET_PER_USER_DAY,
    "purchase_cohort_revenue": COHORT_NET_REVENUE,
    "event_type_variants": EVENT_TYPE_SPELLINGS,
    "user_id_variants": USER_ID_SPELLINGS,
    "quarantine_by_file": ROWS_PER_LANDING_FILE,
    "quarantine_trend": QUARANTINED_ROWS_PER_REASON_AND_WEEK,
    "stored_mart_consistency": INCONSISTENT_STORED_NET,
    "target_source_reconciliation": STORED_VERSUS_SOURCE,
    "users_absent_from_source": STORED_USERS_WITHOUT_EVENTS,
    "user_revenue_as_of_month_end": USER_REVENUE_AT_MONTH_STARTS,
    "high_water_mark": STORED_HIGH_WATER_MARK,
    "high_water_filter": SUMMARY_PAST_MARK,
    "merge_upsert": UPSERT_SUMMARY_INTO_STORED,
    "schema_sync": STORED_IN_MART_SCHEMA,
    "trim_recent": STORED_ROWS_UP_TO_CUTOFF,
    "trim_audit": STORED_TRIM_COUNTS,
    "sandbox_clone_trim": SANDBOX_COPY_REPORT,
    "incremental_refresh_user_revenue": REFRESHED_STORED_MART,
    "refresh_affected_users_only": REFRESHED_STORED_MART,
    "sandbox_rehearsal": REFRESHED_REWOUND_COPY,
    "stale_after_refresh": STALE_STORED_USERS,
    "review_env_flags": ENVIRONMENT_FLAGS,
    "layer_locations": NODE_LOCATIONS,
    "clone_plan": CLONE_PLAN,
    "clone_outcome_totals": CLONE_OUTCOMES_PER_TARGET,
    "source_scan": RAW_EVENTS_AS_STORED,
    "table_clone": STORED_MART_AS_STORED,
    "publish_staging_view": STAGED_READABLE_EVENTS,
    "env_publish": LAYERS_PUBLISHED_FOR_REVIEW,
    "quality_report": DECLARED_RULE_FAILURES,
    "gated_build": GATED_LAYER_STATUS,
}
