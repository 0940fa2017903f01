"""Independent statements of what the jobs in ``product`` return, in DuckDB SQL.

They run over the platform's tables, registered as views under their names.
"""

from __future__ import annotations

from sparkab.plans.duckdb_sql import DEDUP_EVENTS, FACTS_CTES, GUARDRAIL_RATES, SRM_GOODNESS_OF_FIT, USER_FACTS, facts_ctes, normal_p

CUPED_ADJUSTED_LIFT = FACTS_CTES + f""",
users_x AS (
  SELECT experiment_id, variant, did_activate::DOUBLE AS y,
    coalesce((SELECT sum(a.events) FROM user_activity a WHERE a.user_id = f.user_id
      AND a.activity_date BETWEEN f.first_exposed_at::DATE - 28 AND f.first_exposed_at::DATE - 1), 0)::DOUBLE AS x
  FROM facts f WHERE first_exposed_at IS NOT NULL
),
treatments AS (SELECT DISTINCT experiment_id, variant FROM users_x WHERE variant <> 'control'),
members AS (
  SELECT t.experiment_id, t.variant, u.variant <> 'control' AS treated, u.x, u.y
  FROM treatments t JOIN users_x u ON u.experiment_id IS NOT DISTINCT FROM t.experiment_id AND u.variant IN (t.variant, 'control')
),
slopes AS (
  SELECT experiment_id, variant, count(*) FILTER (treated) AS users_t, count(*) FILTER (NOT treated) AS users_c,
    CASE WHEN count(*) FILTER (NOT treated) > 0 THEN
      CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) ELSE 0 END END AS theta
  FROM members GROUP BY ALL
),
parts AS (
  SELECT s.experiment_id, s.variant, users_t, users_c, theta,
    avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS absolute_lift,
    avg(y - theta * x) FILTER (treated) - avg(y - theta * x) FILTER (NOT treated) AS adjusted_lift,
    sqrt(var_samp(y - theta * x) FILTER (treated) / users_t + var_samp(y - theta * x) FILTER (NOT treated) / users_c) AS s_raw,
    sqrt(var_samp(y) FILTER (treated) / users_t + var_samp(y) FILTER (NOT treated) / users_c) AS s0_raw
  FROM slopes s JOIN members m ON m.experiment_id IS NOT DISTINCT FROM s.experiment_id AND m.variant = s.variant
  GROUP BY s.experiment_id, s.variant, users_t, users_c, theta
),
errors AS (SELECT *, CASE WHEN s_raw < 1e-9 THEN 0 ELSE s_raw END AS s, CASE WHEN s0_raw < 1e-9 THEN 0 ELSE s0_raw END AS s0 FROM parts),
tested AS (SELECT *, {normal_p('adjusted_lift / nullif(s, 0)')} AS p_value FROM errors)
SELECT experiment_id, variant, users_t, users_c, theta, absolute_lift, adjusted_lift,
  adjusted_lift - 1.96 * s AS ci_lower, adjusted_lift + 1.96 * s AS ci_upper, p_value,
  1 - s * s / nullif(s0 * s0, 0) AS variance_reduction,
  CASE WHEN p_value < 0.05 AND adjusted_lift > 0 THEN 'ship' ELSE 'do_not_ship' END AS decision
FROM tested
"""

WEEKLY_RETENTION = FACTS_CTES + """,
exposed AS (
  SELECT experiment_id, variant, user_id, first_exposed_at::DATE AS d, week
  FROM facts, (SELECT unnest(range(1, 9))::INTEGER AS week) WHERE first_exposed_at IS NOT NULL
),
marked AS (
  SELECT experiment_id, variant, week, EXISTS (SELECT 1 FROM user_activity a WHERE a.user_id = e.user_id
    AND a.activity_date > e.d + 7 * (week - 1) AND a.activity_date <= e.d + 7 * week) AS retained
  FROM exposed e WHERE d + 7 * week <= (SELECT max(activity_date) FROM user_activity)
)
SELECT experiment_id, variant, week, count(*) AS eligible_users, count(*) FILTER (retained) AS retained_users,
  count(*) FILTER (retained) / count(*) AS retention_rate
FROM marked GROUP BY experiment_id, variant, week
"""

EXPERIMENT_INTERACTIONS = FACTS_CTES + f""",
known AS (SELECT * FROM facts WHERE user_id IS NOT NULL AND experiment_id IS NOT NULL AND variant IS NOT NULL),
both_in AS (
  SELECT e.experiment_id, e.variant AS own, f.experiment_id AS other_experiment_id, f.variant AS other, e.did_activate AS y
  FROM known e JOIN known f ON e.user_id = f.user_id AND e.experiment_id <> f.experiment_id
),
cases AS (
  SELECT DISTINCT experiment_id, own AS variant, other_experiment_id, other AS other_variant FROM both_in
  WHERE own <> 'control' AND other <> 'control'
),
cells AS (
  SELECT c.*, count(*) FILTER (own <> 'control' AND other <> 'control') AS nab, count(*) FILTER (own <> 'control' AND other = 'control') AS nac,
    count(*) FILTER (own = 'control' AND other <> 'control') AS ncb, count(*) FILTER (own = 'control' AND other = 'control') AS ncc,
    avg(y) FILTER (own <> 'control' AND other <> 'control') AS rab, avg(y) FILTER (own <> 'control' AND other = 'control') AS rac,
    avg(y) FILTER (own = 'control' AND other <> 'control') AS rcb, avg(y) FILTER (own = 'control' AND other = 'control') AS rcc, avg(y) AS q
  FROM cases c JOIN both_in b ON b.experiment_id = c.experiment_id AND b.other_experiment_id = c.other_experiment_id
    AND b.own IN (c.variant, 'control') AND b.other IN (c.other_variant, 'control')
  GROUP BY ALL
),
sized AS (
  SELECT *, least(nab, nac, ncb, ncc) AS smallest_cell, (rab - rcb) - (rac - rcc) AS interaction,
    CASE WHEN least(nab, nac, ncb, ncc) > 0 THEN sqrt(q * (1 - q) * (1 / nab + 1 / nac + 1 / ncb + 1 / ncc)) END AS s
  FROM cells
),
tested AS (SELECT *, {normal_p('interaction / nullif(s, 0)')} AS p_value FROM sized),
ranked AS (SELECT *, count(p_value) OVER () AS m, row_number() OVER (ORDER BY p_value NULLS LAST) AS j FROM tested),
adjusted AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / j) OVER (ORDER BY j DESC)) END AS adjusted_p FROM ranked
)
SELECT experiment_id, variant, other_experiment_id, other_variant, nab AS users, smallest_cell, interaction, p_value, adjusted_p,
  coalesce(adjusted_p < 0.05, false) AS interacting
FROM adjusted
"""


def _p(x_t: str, n_t: str, x_c: str, n_c: str) -> str:
    q = f"(({x_t} + {x_c}) / ({n_t} + {n_c}))"
    return normal_p(f"(({x_t} / nullif({n_t}, 0) - {x_c} / nullif({n_c}, 0)) / nullif(sqrt({q} * (1 - {q}) * (1 / nullif({n_t}, 0) + 1 / nullif({n_c}, 0))), 0))")


def _harmed(name: str, hits: str, base: str) -> str:
    worse = f"t.{hits} / nullif(t.{base}, 0) > c.{hits} / nullif(c.{base}, 0)"
    return f"CASE WHEN {worse} AND {_p(f't.{hits}', f't.{base}', f'c.{hits}', f'c.{base}')} < 0.05 THEN '{name}' END"


LAUNCH_REVIEW = f"""
WITH facts AS ({USER_FACTS}), events AS ({DEDUP_EVENTS}), rates AS ({GUARDRAIL_RATES}), split AS ({SRM_GOODNESS_OF_FIT}),
arms AS (
  SELECT r.*, x.primary_event, x.control_variant, x.variants,
    (SELECT count(*) FROM facts f WHERE f.experiment_id = r.experiment_id AND f.variant = r.variant AND EXISTS (
      SELECT 1 FROM events e WHERE e.user_id IS NOT DISTINCT FROM f.user_id AND e.experiment_id = f.experiment_id
        AND e.event_name = x.primary_event)) AS converted
  FROM rates r JOIN experiments x USING (experiment_id) WHERE x.control_variant IS NOT NULL
),
judged AS (
  SELECT t.experiment_id, t.variant, t.primary_event, t.users, coalesce(c.users, 0) AS control_users,
    c.converted / c.users AS control_rate, t.converted / t.users AS variant_rate,
    t.converted / t.users - c.converted / c.users AS absolute_lift,
    {_p('t.converted', 't.users', 'c.converted', 'c.users')} AS p_value, s.status AS srm_status,
    list_filter([{_harmed('cancel_rate', 'cancelled_users', 'subscribers')}, {_harmed('error_rate', 'error_users', 'users')},
      {_harmed('support_rate', 'support_users', 'users')}], lambda h: h IS NOT NULL) AS harmed_guardrails
  FROM arms t LEFT JOIN arms c ON c.experiment_id = t.experiment_id AND c.variant = t.control_variant
  LEFT JOIN split s ON s.experiment_id = t.experiment_id
  WHERE t.variant <> t.control_variant AND list_contains(t.variants, t.variant)
)
SELECT *, CASE WHEN srm_status IS DISTINCT FROM 'pass' THEN 'investigate' WHEN len(harmed_guardrails) > 0 THEN 'hold'
  WHEN p_value < 0.05 AND absolute_lift > 0 THEN 'ship' ELSE 'do_not_ship' END AS recommendation
FROM judged
"""


def _bare(c: str) -> str:
    return f"nullif(trim({c}, E' \\t\\r\\n'), '')"


PROCESSED_EVENTS = f"""
WITH events AS ({DEDUP_EVENTS}),
cleaned AS (
  SELECT event_id, user_id, session_id, lower({_bare('experiment_id')}) AS experiment_id, lower({_bare('variant')}) AS variant,
    replace(replace(lower(trim(event_name, E' \\t\\r\\n')), '-', '_'), ' ', '_') AS event_name, event_ts, event_ts::DATE AS event_date,
    lower({_bare('device_type')}) AS device_type, upper({_bare('country')}) AS country,
    lower({_bare('traffic_source')}) AS traffic_source, lower({_bare('plan_type')}) AS plan_type,
    revenue, is_duplicate, is_late_arriving, ingested_at
  FROM events
)
SELECT *, CASE
  WHEN event_id IS NULL OR user_id IS NULL OR session_id IS NULL OR experiment_id IS NULL OR variant IS NULL OR event_name IS NULL
    OR event_ts IS NULL THEN 'missing_field'
  WHEN event_name NOT IN ('experiment_exposed', 'signup_started', 'signup_completed', 'onboarding_started', 'onboarding_completed',
    'feature_viewed', 'feature_used', 'subscription_started', 'page_error', 'support_contacted', 'subscription_cancelled') THEN 'unknown_event'
  WHEN experiment_id NOT IN (SELECT lower({_bare('experiment_id')}) FROM experiments WHERE {_bare('experiment_id')} IS NOT NULL)
    THEN 'unknown_experiment' END AS reason
FROM cleaned
"""

_ERASED = "coalesce(user_id IN ('user_0000000000', 'user_0000000017'), false)"
_COUNTS = f"count(*) AS rows_before, count(*) FILTER ({_ERASED}) AS erased_rows"
_REMAINING_FACTS = USER_FACTS.replace("FROM raw_events", f"FROM (SELECT * FROM raw_events WHERE NOT {_ERASED})")

ERASE_USERS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_COUNTS}, count(*) FILTER (NOT {_ERASED}) AS rows_after FROM {t}"
    for t in ("raw_events", "users", "assignments", "user_activity")
) + f"""
UNION ALL SELECT 'user_experiment_facts', {_COUNTS}, (SELECT count(*) FROM ({_REMAINING_FACTS})) FROM ({USER_FACTS})
"""

JOURNEY_DROPOFF = FACTS_CTES + """,
steps AS (SELECT ['signup_started', 'signup_completed', 'onboarding_started', 'onboarding_completed', 'feature_viewed', 'feature_used',
  'subscription_started', 'subscription_cancelled'] AS names),
firsts AS (
  SELECT f.user_id, f.experiment_id, f.variant, d.event_name, list_position(names, d.event_name) AS place, min(d.event_ts) AS t
  FROM steps, facts f LEFT JOIN dedup d ON d.user_id IS NOT DISTINCT FROM f.user_id AND d.experiment_id IS NOT DISTINCT FROM f.experiment_id
    AND d.event_ts >= f.first_exposed_at AND d.event_name IN ('signup_started', 'signup_completed', 'onboarding_started', 'onboarding_completed',
      'feature_viewed', 'feature_used', 'subscription_started', 'subscription_cancelled')
  WHERE f.first_exposed_at IS NOT NULL GROUP BY ALL
),
journeys AS (
  SELECT user_id, experiment_id, variant, coalesce(list(event_name ORDER BY t, place) FILTER (event_name IS NOT NULL), []) AS taken
  FROM firsts GROUP BY ALL
),
begun AS (SELECT *, unnest(range(0, len(taken) + 1)) AS n FROM journeys)
SELECT experiment_id, variant, array_to_string(taken[1:n], ' > ') AS path, count(*) AS reached, count(*) FILTER (n = len(taken)) AS stopped,
  count(*) FILTER (n = len(taken)) / count(*) AS dropoff_rate
FROM begun GROUP BY 1, 2, 3
"""

SUBSCRIPTION_SURVIVAL = FACTS_CTES + """,
subscribers AS (
  SELECT f.user_id, f.experiment_id, f.variant, min(d.event_ts) AS s
  FROM facts f JOIN dedup d ON d.user_id IS NOT DISTINCT FROM f.user_id AND d.experiment_id IS NOT DISTINCT FROM f.experiment_id
  WHERE d.event_name = 'subscription_started' AND d.event_ts IS NOT NULL GROUP BY ALL
),
ends AS (
  SELECT *, (SELECT min(d.event_ts) FROM dedup d WHERE d.user_id IS NOT DISTINCT FROM b.user_id
    AND d.experiment_id IS NOT DISTINCT FROM b.experiment_id AND d.event_name = 'subscription_cancelled' AND d.event_ts >= b.s) AS e,
    (SELECT max(d.event_ts) FROM dedup d WHERE d.experiment_id IS NOT DISTINCT FROM b.experiment_id) AS last
  FROM subscribers b
),
lasted AS (
  SELECT experiment_id, variant, e IS NOT NULL AS over, ((epoch_us(coalesce(e, last)) - epoch_us(s)) // 86400000000)::INTEGER AS days FROM ends
),
rows_of AS (
  SELECT x.experiment_id, x.variant, x.day, count(*) FILTER (l.days >= x.day) AS at_risk, count(*) FILTER (l.days = x.day AND l.over) AS cancelled
  FROM (SELECT DISTINCT experiment_id, variant, days AS day FROM lasted WHERE over) x JOIN lasted l
    ON l.experiment_id IS NOT DISTINCT FROM x.experiment_id AND l.variant IS NOT DISTINCT FROM x.variant
  GROUP BY ALL
)
SELECT r.*,
  (SELECT product(1 - p.cancelled / p.at_risk) FROM rows_of p WHERE p.experiment_id IS NOT DISTINCT FROM r.experiment_id
    AND p.variant IS NOT DISTINCT FROM r.variant AND p.day <= r.day) AS survival,
  CASE WHEN EXISTS (SELECT 1 FROM lasted l WHERE l.experiment_id IS NOT DISTINCT FROM r.experiment_id AND l.variant = 'control') THEN
    coalesce((SELECT product(1 - p.cancelled / p.at_risk) FROM rows_of p WHERE p.experiment_id IS NOT DISTINCT FROM r.experiment_id
      AND p.variant = 'control' AND p.day <= r.day), 1) END AS control_survival
FROM rows_of r
"""

CONTAMINATION_REVIEW = FACTS_CTES + f""",
judged AS (
  SELECT f.*, (SELECT count(DISTINCT d.variant) FROM dedup d WHERE d.user_id IS NOT DISTINCT FROM f.user_id
      AND d.experiment_id IS NOT DISTINCT FROM f.experiment_id) < 2
    AND NOT coalesce((SELECT min(d.event_ts) FROM dedup d WHERE d.user_id IS NOT DISTINCT FROM f.user_id
      AND d.experiment_id IS NOT DISTINCT FROM f.experiment_id AND d.event_name = 'onboarding_completed') < f.first_exposed_at, false)
    AND EXISTS (SELECT 1 FROM assignments a WHERE a.user_id = f.user_id AND a.experiment_id = f.experiment_id AND a.variant = f.variant) AS kept
  FROM facts f
),
arms AS (
  SELECT experiment_id, variant, count(*) AS n, sum(did_activate) AS x, avg(revenue) AS r,
    count(*) FILTER (kept) AS kn, coalesce(sum(did_activate) FILTER (kept), 0) AS kx, avg(revenue) FILTER (kept) AS kr
  FROM judged GROUP BY ALL
),
compared AS (
  SELECT t.experiment_id, t.variant, t.n AS users, t.kn AS kept_users,
    t.x / t.n - c.x / c.n AS absolute_lift, {_p('t.x', 't.n', 'c.x', 'c.n')} AS p_value, t.r - c.r AS revenue_diff,
    t.kx / nullif(t.kn, 0) - c.kx / nullif(c.kn, 0) AS kept_lift, {_p('t.kx', 't.kn', 'c.kx', 'c.kn')} AS kept_p_value, t.kr - c.kr AS kept_revenue_diff
  FROM arms t LEFT JOIN arms c ON c.experiment_id IS NOT DISTINCT FROM t.experiment_id AND c.variant = 'control'
  WHERE t.variant <> 'control'
),
decided AS (
  SELECT *, CASE WHEN p_value < 0.05 AND absolute_lift > 0 THEN 'ship' ELSE 'do_not_ship' END AS decision,
    CASE WHEN kept_p_value < 0.05 AND kept_lift > 0 THEN 'ship' ELSE 'do_not_ship' END AS kept_decision FROM compared
)
SELECT experiment_id, variant, users, kept_users, absolute_lift, p_value, decision, revenue_diff,
  kept_lift, kept_p_value, kept_decision, kept_revenue_diff, decision <> kept_decision AS decision_changed
FROM decided
"""

EXPOSURE_FEATURES = FACTS_CTES + """,
exposed AS (SELECT * FROM facts WHERE user_id IS NOT NULL AND first_exposed_at IS NOT NULL)
SELECT f.user_id, f.experiment_id, f.variant, f.first_exposed_at,
  (SELECT ((epoch_us(f.first_exposed_at) - epoch_us(u.created_at)) // 86400000000)::INTEGER FROM users u
    WHERE u.user_id = f.user_id AND epoch_us(u.created_at) <= epoch_us(f.first_exposed_at)) AS account_age_days,
  (SELECT count(DISTINCT activity_date) FROM user_activity a WHERE a.user_id = f.user_id
    AND a.activity_date BETWEEN f.first_exposed_at::DATE - 28 AND f.first_exposed_at::DATE - 1) AS active_days,
  coalesce((SELECT sum(events) FROM user_activity a WHERE a.user_id = f.user_id
    AND a.activity_date BETWEEN f.first_exposed_at::DATE - 28 AND f.first_exposed_at::DATE - 1), 0)::BIGINT AS activity_events,
  (SELECT count(*) FROM dedup d WHERE d.user_id = f.user_id AND d.event_ts < f.first_exposed_at) AS prior_events,
  coalesce((SELECT sum(d.revenue::DECIMAL(28,9)) FROM dedup d WHERE d.user_id = f.user_id AND d.event_ts < f.first_exposed_at
    AND d.event_name = 'subscription_started'), 0)::DOUBLE AS prior_revenue,
  (SELECT count(*) FROM exposed o WHERE o.user_id = f.user_id AND o.first_exposed_at < f.first_exposed_at) AS prior_experiments,
  CASE WHEN f.first_exposed_at + INTERVAL 14 DAY <= (SELECT max(event_ts) FROM dedup) THEN
    (SELECT count(*) > 0 FROM dedup d WHERE d.user_id = f.user_id AND d.experiment_id IS NOT DISTINCT FROM f.experiment_id
      AND d.event_name = 'onboarding_completed' AND d.event_ts >= f.first_exposed_at
      AND d.event_ts < f.first_exposed_at + INTERVAL 14 DAY)::INTEGER END AS activated_14d
FROM exposed f
"""

# Over ``all_rows``: the stored and the new raw rows, told apart by ``is_new``.
LOAD_ACCOUNT = facts_ctes("all_rows") + """,
fates AS (
  SELECT d.experiment_id, EXISTS (SELECT 1 FROM facts f WHERE f.user_id IS NOT DISTINCT FROM d.user_id
    AND f.experiment_id IS NOT DISTINCT FROM d.experiment_id) AS in_facts FROM dedup d
),
counted AS (
  SELECT a.experiment_id, count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS new_rows,
    (SELECT count(*) FROM landed l WHERE l.experiment_id IS NOT DISTINCT FROM a.experiment_id) AS landed,
    (SELECT count(*) FROM fates l WHERE l.experiment_id IS NOT DISTINCT FROM a.experiment_id AND in_facts) AS fact_rows,
    (SELECT count(*) FROM fates l WHERE l.experiment_id IS NOT DISTINCT FROM a.experiment_id AND NOT in_facts) AS unexposed_rows,
    (SELECT count(*) FROM facts l WHERE l.experiment_id IS NOT DISTINCT FROM a.experiment_id) AS users
  FROM all_rows a GROUP BY a.experiment_id
)
SELECT experiment_id, stored_rows, new_rows, stored_rows + new_rows - landed AS overwritten_rows,
  landed - fact_rows - unexposed_rows AS repeated_rows, fact_rows, unexposed_rows, users
FROM counted
"""
