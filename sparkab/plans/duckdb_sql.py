"""Independent statements of what the analysis jobs return, in DuckDB SQL.

Each constant is a complete query over the platform's tables registered as
views under their own names (raw_events, experiments, users, assignments,
ingest_requests).  The test suite runs them in DuckDB and compares the rows
with the Spark jobs of the same name, so every rule (dedup order, attribute
choice, rounding, NULL handling) is written down twice, by different means.
"""

from __future__ import annotations

ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def _instant(c: str) -> str:
    """ISO-8601 text to a naive UTC timestamp; NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({c}, '{ISO_RE}') THEN timezone('UTC', try_cast("
        f"CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {c} ELSE {c} || 'Z' END"
        f" AS TIMESTAMPTZ)) END"
    )


def _flag(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def gamma_q(a: str, x: str) -> str:
    """Regularized upper incomplete gamma Q(a, x).

    Power series of P for x < a + 1, and the continued fraction of Q (evaluated
    backward over 200 terms) otherwise, so small tail probabilities keep their
    relative precision.
    """
    series = (f"greatest(0, 1 - list_sum(list_transform(range(400), "
              f"lambda k: exp((({a})+k)*ln({x}) - ({x}) - lgamma(({a})+k+1)))))")
    fraction = (f"exp(-({x}) + ({a})*ln({x}) - lgamma({a})) / (({x}) + 1 - ({a}) - list_reduce(range(200, 0, -1), "
                f"lambda t, n: n*(n-({a}))/(({x}) + 2*n + 1 - ({a}) - t), 0.0))")
    return (f"(CASE WHEN ({a}) IS NULL OR ({x}) IS NULL THEN NULL WHEN ({x}) <= 0 THEN 1.0 "
            f"WHEN ({x}) < ({a}) + 1 THEN {series} ELSE {fraction} END)")


def normal_p(z: str) -> str:
    """Two-sided normal p-value erfc(|z|/sqrt 2) = Q(1/2, z^2/2)."""
    return f"(CASE WHEN ({z}) IS NULL THEN NULL ELSE {gamma_q('0.5', f'(({z})*({z})/2.0)')} END)"


TYPED_EVENTS = f"""
SELECT event_id, user_id, session_id, experiment_id, variant, event_name,
  {_instant('event_timestamp')} AS event_ts,
  device_type, country, traffic_source, plan_type,
  CASE WHEN regexp_full_match(revenue, '[+-]?\\d+(\\.\\d+)?') THEN revenue::DOUBLE END AS revenue,
  {_flag('is_duplicate')} AS is_duplicate,
  {_flag('is_late_arriving')} AS is_late_arriving,
  {_instant('_ingested_at')} AS ingested_at
FROM raw_events
"""

_LANDED = f"""
landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY experiment_id, event_date, ingest_date, event_id
      ORDER BY {_instant('_ingested_at')} DESC NULLS LAST,
        user_id ASC NULLS LAST, session_id ASC NULLS LAST, variant ASC NULLS LAST,
        event_name ASC NULLS LAST, event_timestamp ASC NULLS LAST, device_type ASC NULLS LAST,
        country ASC NULLS LAST, traffic_source ASC NULLS LAST, plan_type ASC NULLS LAST,
        revenue ASC NULLS LAST, is_duplicate ASC NULLS LAST, is_late_arriving ASC NULLS LAST,
        _ingested_at ASC NULLS LAST) AS rn
    FROM @SOURCE@) WHERE rn = 1
)"""

INGEST_REDELIVERY = "WITH " + _LANDED.replace("@SOURCE@", "raw_events") + " SELECT * FROM landed"


def _dedup_ctes(source: str = "raw_events") -> str:
    return "WITH " + _LANDED.replace("@SOURCE@", source) + f""",
typed_landed AS (
  SELECT event_id, user_id, session_id, experiment_id, variant, event_name,
    {_instant('event_timestamp')} AS event_ts,
    device_type, country, traffic_source, plan_type,
    CASE WHEN regexp_full_match(revenue, '[+-]?\\d+(\\.\\d+)?') THEN revenue::DOUBLE END AS revenue,
    {_flag('is_duplicate')} AS is_duplicate,
    {_flag('is_late_arriving')} AS is_late_arriving,
    {_instant('_ingested_at')} AS ingested_at,
    revenue AS revenue_text, is_duplicate AS dup_text, is_late_arriving AS late_text,
    event_date, ingest_date
  FROM landed
),
dedup AS (
  SELECT event_id, user_id, session_id, experiment_id, variant, event_name, event_ts,
    device_type, country, traffic_source, plan_type, revenue, is_duplicate, is_late_arriving,
    ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      event_ts ASC NULLS LAST, ingested_at ASC NULLS LAST, experiment_id ASC NULLS LAST,
      user_id ASC NULLS LAST, variant ASC NULLS LAST, event_name ASC NULLS LAST,
      session_id ASC NULLS LAST, device_type ASC NULLS LAST, country ASC NULLS LAST,
      traffic_source ASC NULLS LAST, plan_type ASC NULLS LAST, revenue_text ASC NULLS LAST,
      dup_text ASC NULLS LAST, late_text ASC NULLS LAST, event_date ASC NULLS LAST,
      ingest_date ASC NULLS LAST) AS rn
    FROM typed_landed) WHERE rn = 1
)"""


DEDUP_EVENTS = _dedup_ctes() + " SELECT * FROM dedup"


def _pick(c: str) -> str:
    return (f"arg_min({c}, (event_ts IS NULL, event_ts, event_id IS NULL, event_id)) "
            f"FILTER (WHERE {c} IS NOT NULL) AS {c}")


_FUNNEL_FACTS_CTE = f""",
funnel AS (
  SELECT user_id, experiment_id,
    {_pick('variant')}, {_pick('device_type')}, {_pick('country')},
    {_pick('traffic_source')}, {_pick('plan_type')},
    min(event_ts) FILTER (WHERE event_name = 'experiment_exposed') AS first_exposed_at,
    min(event_ts) FILTER (WHERE event_name = 'signup_started') AS signup_started_at,
    min(event_ts) FILTER (WHERE event_name = 'signup_completed') AS signup_completed_at,
    min(event_ts) FILTER (WHERE event_name = 'onboarding_started') AS onboarding_started_at,
    min(event_ts) FILTER (WHERE event_name = 'onboarding_completed') AS onboarding_completed_at,
    min(event_ts) FILTER (WHERE event_name = 'feature_used') AS first_feature_used_at,
    (count(*) FILTER (event_name = 'experiment_exposed') > 0)::INTEGER AS was_exposed,
    (count(*) FILTER (event_name = 'signup_completed') > 0)::INTEGER AS did_signup,
    (count(*) FILTER (event_name = 'onboarding_completed') > 0)::INTEGER AS did_activate,
    (count(*) FILTER (event_name = 'subscription_started') > 0)::INTEGER AS did_subscribe,
    coalesce(sum(revenue::DECIMAL(28,9)) FILTER (event_name = 'subscription_started'), 0)::DOUBLE AS revenue
  FROM dedup GROUP BY user_id, experiment_id
),
facts AS (
  SELECT user_id, experiment_id, variant, device_type, country, traffic_source, plan_type,
    first_exposed_at, was_exposed, did_signup, did_activate, did_subscribe, revenue
  FROM funnel WHERE was_exposed = 1
)"""


def facts_ctes(source: str = "raw_events") -> str:
    return _dedup_ctes(source) + _FUNNEL_FACTS_CTE


FACTS_CTES = facts_ctes()
USER_FACTS = FACTS_CTES + " SELECT * FROM facts"
USER_FUNNEL_FACTS = FACTS_CTES + " SELECT * FROM funnel"
USER_FACTS_WITHOUT_FLAGGED = (
    facts_ctes("(SELECT * FROM raw_events WHERE coalesce(lower(is_duplicate) = 'true', false) = false)")
    + " SELECT * FROM facts"
)

_SUMMARY_CTE = """,
summary AS (
  SELECT experiment_id, variant, count(*)::BIGINT AS users,
    sum(did_activate)::BIGINT AS activations, sum(did_subscribe)::BIGINT AS subscriptions,
    round(sum(revenue::DECIMAL(28,9)), 2)::DOUBLE AS revenue
  FROM facts GROUP BY experiment_id, variant
),
vsum AS (
  SELECT *, activations / users AS activation_rate, subscriptions / users AS subscription_rate,
    revenue / users AS avg_revenue_per_user
  FROM summary
)"""

SUMMARY_CTES = FACTS_CTES + _SUMMARY_CTE
VARIANT_SUMMARY = SUMMARY_CTES + " SELECT * FROM vsum ORDER BY experiment_id, variant"


def _ratio4(x: str, n: str) -> str:
    return f"(CASE WHEN {n} <> 0 THEN floor(({x}::BIGINT * 20000 + {n}) / ({n} * 2))::DOUBLE / 10000.0 END)"


EXPERIMENT_SUMMARY = FACTS_CTES + f"""
SELECT experiment_id, variant, count(*)::BIGINT AS users,
  sum(was_exposed)::BIGINT AS exposed_users, sum(did_signup)::BIGINT AS signups,
  sum(did_activate)::BIGINT AS activations, sum(did_subscribe)::BIGINT AS subscriptions,
  {_ratio4('sum(did_activate)', 'count(*)')} AS activation_rate,
  {_ratio4('sum(did_subscribe)', 'count(*)')} AS subscription_rate,
  round(sum(revenue::DECIMAL(28,9)), 2)::DOUBLE AS total_revenue,
  round(avg(revenue::DECIMAL(28,9)), 2)::DOUBLE AS avg_revenue_per_user
FROM funnel GROUP BY experiment_id, variant ORDER BY experiment_id, variant
"""

SIGNUP_RATE = FACTS_CTES + """
SELECT experiment_id, variant, count(*)::BIGINT AS users, sum(did_signup)::BIGINT AS signups,
  sum(did_signup) / count(*) AS signup_rate
FROM facts GROUP BY experiment_id, variant
"""

FUNNEL_CONVERSION = FACTS_CTES + """
SELECT experiment_id, variant, count(*)::BIGINT AS exposed,
  count(signup_started_at)::BIGINT AS signup_started, count(signup_completed_at)::BIGINT AS signup_completed,
  count(onboarding_started_at)::BIGINT AS onboarding_started, count(onboarding_completed_at)::BIGINT AS activated,
  sum(did_subscribe)::BIGINT AS subscribed, count(onboarding_completed_at) / count(*) AS activation_rate
FROM funnel WHERE was_exposed = 1 GROUP BY experiment_id, variant
"""

GUARDRAIL_RATES = FACTS_CTES + """,
per_user AS (
  SELECT user_id, experiment_id,
    count(*) FILTER (WHERE event_name = 'page_error') AS errors,
    count(*) FILTER (WHERE event_name = 'support_contacted') AS support,
    count(*) FILTER (WHERE event_name = 'subscription_cancelled') AS cancels
  FROM dedup GROUP BY user_id, experiment_id
),
j AS (
  SELECT f.experiment_id, f.variant, f.did_subscribe, coalesce(p.errors, 0) AS errors,
    coalesce(p.support, 0) AS support, coalesce(p.cancels, 0) AS cancels
  FROM facts f LEFT JOIN per_user p
    ON f.user_id IS NOT DISTINCT FROM p.user_id AND f.experiment_id IS NOT DISTINCT FROM p.experiment_id
)
SELECT experiment_id, variant, count(*)::BIGINT AS users,
  count(*) FILTER (WHERE errors > 0)::BIGINT AS error_users, sum(errors)::BIGINT AS error_events,
  count(*) FILTER (WHERE support > 0)::BIGINT AS support_users,
  count(*) FILTER (WHERE did_subscribe = 1)::BIGINT AS subscribers,
  count(*) FILTER (WHERE did_subscribe = 1 AND cancels > 0)::BIGINT AS cancelled_users,
  count(*) FILTER (WHERE errors > 0) / count(*) AS error_rate,
  count(*) FILTER (WHERE support > 0) / count(*) AS support_rate,
  count(*) FILTER (WHERE did_subscribe = 1 AND cancels > 0) / nullif(count(*) FILTER (WHERE did_subscribe = 1), 0) AS cancel_rate
FROM j GROUP BY experiment_id, variant
"""

DAILY_EXPOSURES = FACTS_CTES + """,
d AS (
  SELECT experiment_id, variant, first_exposed_at::DATE AS exposure_date, count(*)::BIGINT AS new_users
  FROM facts WHERE first_exposed_at IS NOT NULL GROUP BY ALL
)
SELECT *, sum(new_users) OVER (PARTITION BY experiment_id, variant ORDER BY exposure_date)::BIGINT AS cumulative_users
FROM d
"""

PRE_EXPOSURE_CONVERSIONS = FACTS_CTES + """
SELECT experiment_id, variant, count(*)::BIGINT AS activated,
  count(*) FILTER (WHERE onboarding_completed_at < first_exposed_at)::BIGINT AS before_exposure,
  count(*) FILTER (WHERE onboarding_completed_at < first_exposed_at) / count(*) AS share
FROM funnel WHERE was_exposed = 1 AND did_activate = 1 GROUP BY experiment_id, variant
"""

SESSION_SUMMARY = _dedup_ctes() + """
SELECT session_id, min(user_id) AS user_id, count(DISTINCT user_id)::BIGINT AS users,
  count(*)::BIGINT AS events, count(DISTINCT experiment_id)::BIGINT AS experiments,
  min(event_ts) AS first_event_at, max(event_ts) AS last_event_at,
  (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds
FROM dedup WHERE session_id IS NOT NULL GROUP BY session_id
"""


def _comparison(success: str) -> str:
    return SUMMARY_CTES + f""",
pairs AS (
  SELECT t.experiment_id, t.variant, t.{success}::DOUBLE AS xt, t.users::DOUBLE AS nt,
    c.{success}::DOUBLE AS xc, c.users::DOUBLE AS nc
  FROM vsum t LEFT JOIN vsum c ON c.experiment_id IS NOT DISTINCT FROM t.experiment_id AND c.variant = 'control'
  WHERE t.variant IS NOT NULL AND t.variant <> 'control'
),
stats AS (
  SELECT *, xt / nt AS rt, xc / nc AS rc, (xt + xc) / (nt + nc) AS q FROM pairs
),
stats2 AS (
  SELECT *, rt - rc AS lift, sqrt(q * (1 - q) * (1 / nt + 1 / nc)) AS se,
    sqrt(rt * (1 - rt) / nt + rc * (1 - rc) / nc) AS wald
  FROM stats
),
cmp AS (
  SELECT experiment_id, variant, rc AS control_rate, rt AS variant_rate, lift AS absolute_lift,
    lift / nullif(rc, 0) AS relative_lift, CASE WHEN se > 0 THEN lift / se END AS z,
    {normal_p('CASE WHEN se > 0 THEN lift / se END')} AS p_value,
    lift - 1.96 * se AS ci_lower, lift + 1.96 * se AS ci_upper,
    lift - 1.96 * wald AS unpooled_lower, lift + 1.96 * wald AS unpooled_upper,
    xt, nt, xc, nc
  FROM stats2
),
cmpd AS (
  SELECT *, CASE WHEN coalesce(p_value < 0.05 AND absolute_lift > 0, false) THEN 'ship' ELSE 'do_not_ship' END AS decision
  FROM cmp
)"""


COMPARISON_CTES = _comparison("activations")
_CMP_COLS = "experiment_id, variant, control_rate, variant_rate, absolute_lift, relative_lift, p_value, ci_lower, ci_upper, decision"
COMPARE_TO_CONTROL = COMPARISON_CTES + f" SELECT {_CMP_COLS} FROM cmpd"
COMPARE_SUBSCRIPTION_RATE = _comparison("subscriptions") + f" SELECT {_CMP_COLS} FROM cmpd"
LIFT = COMPARISON_CTES + " SELECT experiment_id, variant, control_rate, variant_rate, absolute_lift, relative_lift FROM cmpd"
ZTEST = COMPARISON_CTES + " SELECT experiment_id, variant, z, p_value FROM cmpd"
LIFT_INTERVAL = COMPARISON_CTES + " SELECT experiment_id, variant, absolute_lift, ci_lower, ci_upper FROM cmpd"
LIFT_INTERVAL_UNPOOLED = COMPARISON_CTES + (
    " SELECT experiment_id, variant, absolute_lift, unpooled_lower AS ci_lower, unpooled_upper AS ci_upper FROM cmpd")
SHIP_DECISION = COMPARISON_CTES + " SELECT experiment_id, variant, p_value, absolute_lift, decision FROM cmpd"

MINIMUM_DETECTABLE_EFFECT = COMPARISON_CTES + """
SELECT experiment_id, variant, control_rate,
  (1.959964 + 0.841621) * sqrt(control_rate * (1 - control_rate) * (1 / nt + 1 / nc)) AS mde_absolute,
  (1.959964 + 0.841621) * sqrt(control_rate * (1 - control_rate) * (1 / nt + 1 / nc)) / nullif(control_rate, 0) AS mde_relative,
  absolute_lift AS observed_lift,
  coalesce(abs(absolute_lift) >= (1.959964 + 0.841621) * sqrt(control_rate * (1 - control_rate) * (1 / nt + 1 / nc)), false) AS powered
FROM cmpd
"""

REQUIRED_SAMPLE_SIZE = SUMMARY_CTES + """,
e AS (
  SELECT experiment_id, max(activation_rate) FILTER (WHERE variant = 'control') AS p1,
    min(users) FILTER (WHERE variant IS NOT NULL) AS smallest_arm,
    bool_or(variant = 'control') AS has_control
  FROM vsum GROUP BY experiment_id
),
n AS (
  SELECT experiment_id, p1 AS control_rate,
    CASE WHEN p1 <> 0 THEN ceil(power(1.959964 + 0.841621, 2) * (p1 * (1 - p1) + 1.1 * p1 * (1 - 1.1 * p1)) / power(1.1 * p1 - p1, 2))::BIGINT END AS needed_per_arm,
    smallest_arm::BIGINT AS smallest_arm
  FROM e WHERE has_control
)
SELECT *, coalesce(smallest_arm >= needed_per_arm, false) AS enough FROM n
"""

SAMPLE_RATIO_CHECK = SUMMARY_CTES + f""",
arms AS (
  SELECT experiment_id, users, count(*) OVER w AS k, sum(users) OVER w AS total
  FROM vsum WHERE variant IS NOT NULL WINDOW w AS (PARTITION BY experiment_id)
),
terms AS (
  SELECT experiment_id, k, total,
    CASE WHEN k = 1 THEN 0.0
         WHEN k = 2 THEN power(greatest(abs(users - total / k) - 1, 0), 2) / (users + total / k)
         ELSE power(users - total / k, 2) / (users + total / k) END AS term
  FROM arms
),
chi AS (
  SELECT experiment_id, max(k)::INTEGER AS arms, max(total)::BIGINT AS users, sum(term) AS chi_square
  FROM terms GROUP BY experiment_id
),
srm AS (
  SELECT *, CASE WHEN arms <= 1 THEN 1.0 ELSE {gamma_q('(arms - 1) / 2.0', 'chi_square / 2.0')} END AS p_value FROM chi
),
srm_status AS (
  SELECT *, CASE WHEN p_value >= 0.01 THEN 'pass' ELSE 'investigate_sample_ratio_mismatch' END AS status FROM srm
)"""

SAMPLE_RATIO_CHECK_SQL = SAMPLE_RATIO_CHECK + " SELECT * FROM srm_status"

SRM_GOODNESS_OF_FIT = FACTS_CTES + f""",
counts AS (SELECT experiment_id, variant, count(*) AS o FROM facts GROUP BY ALL),
planned AS (
  SELECT experiment_id, unnest(variants) AS variant, unnest(weights) AS w FROM experiments
),
j AS (
  SELECT p.experiment_id, p.variant, p.w, coalesce(c.o, 0) AS o
  FROM planned p LEFT JOIN counts c ON c.experiment_id = p.experiment_id AND c.variant = p.variant
),
n AS (SELECT *, sum(o) OVER (PARTITION BY experiment_id) AS n FROM j),
chi AS (
  SELECT experiment_id, count(*)::INTEGER AS arms, max(n)::BIGINT AS users,
    sum(power(o - n * w, 2) / nullif(n * w, 0)) AS chi_square
  FROM n GROUP BY experiment_id HAVING max(n) > 0
),
srm AS (
  SELECT *, CASE WHEN arms <= 1 THEN 1.0 ELSE {gamma_q('(arms - 1) / 2.0', 'chi_square / 2.0')} END AS p_value FROM chi
)
SELECT *, CASE WHEN p_value >= 0.01 THEN 'pass' ELSE 'investigate_sample_ratio_mismatch' END AS status FROM srm
"""

_SEGMENTS_CTE = """,
long AS (
  SELECT experiment_id, 'device_type' AS segment_column, device_type AS segment, variant, did_activate, revenue FROM facts
  UNION ALL SELECT experiment_id, 'traffic_source', traffic_source, variant, did_activate, revenue FROM facts
  UNION ALL SELECT experiment_id, 'plan_type', plan_type, variant, did_activate, revenue FROM facts
  UNION ALL SELECT experiment_id, 'country', country, variant, did_activate, revenue FROM facts
),
seg0 AS (
  SELECT experiment_id, segment_column, segment, variant, count(*)::BIGINT AS users,
    sum(did_activate)::BIGINT AS activations, round(sum(revenue::DECIMAL(28,9)), 2)::DOUBLE AS revenue
  FROM long GROUP BY ALL
),
seg AS (SELECT *, activations / users AS activation_rate, revenue / users AS avg_revenue_per_user FROM seg0),
seglift AS (
  SELECT t.*, c.activation_rate AS control_activation_rate,
    t.activation_rate - c.activation_rate AS absolute_lift,
    (t.activation_rate - c.activation_rate) / nullif(c.activation_rate, 0) AS relative_lift,
    c.activations::DOUBLE AS xc, c.users::DOUBLE AS nc
  FROM seg t LEFT JOIN seg c ON c.experiment_id IS NOT DISTINCT FROM t.experiment_id
    AND c.segment_column = t.segment_column AND c.segment IS NOT DISTINCT FROM t.segment AND c.variant = 'control'
  WHERE t.variant IS NOT NULL AND t.variant <> 'control'
)"""

SEGMENT_CTES = FACTS_CTES + _SEGMENTS_CTE
SEGMENT_SUMMARY = SEGMENT_CTES + " SELECT * FROM seg"
SEGMENT_LIFT = SEGMENT_CTES + """
SELECT experiment_id, segment_column, segment, variant, users, activations, revenue, activation_rate,
  avg_revenue_per_user, control_activation_rate, absolute_lift, relative_lift
FROM seglift
ORDER BY experiment_id ASC NULLS LAST, segment_column, relative_lift DESC NULLS LAST, users DESC,
  segment ASC NULLS LAST, variant
"""

SEGMENT_LIFT_ADJUSTED = SEGMENT_CTES + f""",
tested AS (
  SELECT experiment_id, segment_column, segment, variant, absolute_lift,
    {normal_p('CASE WHEN se > 0 THEN absolute_lift / se END')} AS p_value
  FROM (SELECT *, sqrt(((activations + xc) / (users + nc)) * (1 - (activations + xc) / (users + nc)) * (1 / users + 1 / nc)) AS se FROM seglift)
),
ranked AS (
  SELECT *, count(p_value) OVER (PARTITION BY experiment_id, segment_column) AS m,
    row_number() OVER (PARTITION BY experiment_id, segment_column ORDER BY p_value ASC NULLS LAST, segment ASC NULLS LAST, variant) AS j
  FROM tested
),
adj AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value * m / j) OVER (
    PARTITION BY experiment_id, segment_column ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS adjusted_p
  FROM ranked
)
SELECT experiment_id, segment_column, segment, variant, absolute_lift, p_value, adjusted_p,
  coalesce(adjusted_p < 0.05, false) AS significant
FROM adj
"""

SEGMENT_CROSS_SUMMARY = FACTS_CTES + f"""
SELECT experiment_id, device_type, traffic_source, plan_type, country, variant, count(*)::BIGINT AS users,
  sum(did_activate)::BIGINT AS activations, {_ratio4('sum(did_activate)', 'count(*)')} AS activation_rate,
  round(sum(revenue::DECIMAL(28,9)), 2)::DOUBLE AS total_revenue,
  round(avg(revenue::DECIMAL(28,9)), 2)::DOUBLE AS avg_revenue_per_user
FROM facts GROUP BY ALL
ORDER BY ALL ASC NULLS LAST
"""

SEGMENT_PIVOT = SEGMENT_CTES + """
SELECT segment_column, segment,
  max(activation_rate) FILTER (WHERE variant = 'control') AS control,
  max(activation_rate) FILTER (WHERE variant = 'simplified') AS simplified,
  max(activation_rate) FILTER (WHERE variant = 'guided_checklist') AS guided_checklist
FROM seg WHERE experiment_id = 'onboarding_flow_v2' AND variant IN ('control', 'simplified', 'guided_checklist')
GROUP BY segment_column, segment
ORDER BY segment_column, segment ASC NULLS LAST
"""

_BEST_CTE = """,
best AS (
  SELECT experiment_id, variant, absolute_lift, relative_lift, p_value, decision FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY (decision = 'ship')::INT DESC,
      absolute_lift DESC NULLS LAST, variant ASC) AS rn FROM cmpd) WHERE rn = 1
)"""

BEST_VARIANT = COMPARISON_CTES + _BEST_CTE + " SELECT * FROM best"

HEADLINE = (
    SAMPLE_RATIO_CHECK
    + _comparison("activations").split(SUMMARY_CTES, 1)[1]
    + _BEST_CTE
    + """
SELECT t.experiment_id, t.total_users, b.variant AS best_variant, b.relative_lift AS best_relative_lift,
  b.decision AS best_decision, s.status AS srm_status
FROM (SELECT experiment_id, sum(users)::BIGINT AS total_users FROM vsum GROUP BY experiment_id) t
LEFT JOIN best b ON b.experiment_id IS NOT DISTINCT FROM t.experiment_id
LEFT JOIN srm_status s ON s.experiment_id IS NOT DISTINCT FROM t.experiment_id
"""
)

FORMATTED_REPORT = SUMMARY_CTES + """
SELECT experiment_id, variant, users, activations, subscriptions,
  '$' || format('{:,.2f}', revenue) AS revenue,
  printf('%.2f', activation_rate * 100) || '%' AS activation_rate,
  printf('%.2f', subscription_rate * 100) || '%' AS subscription_rate,
  '$' || printf('%.2f', avg_revenue_per_user) AS avg_revenue_per_user
FROM vsum
"""

# Data-quality checks over raw rows as landed.

_EVENT_COLS_LIST = ("['event_id','user_id','session_id','experiment_id','variant','event_name','event_timestamp',"
                    "'device_type','country','traffic_source','plan_type','revenue','is_duplicate','is_late_arriving']")

DQ_REQUIRED_COLUMNS = f"""
WITH req AS (SELECT unnest({_EVENT_COLS_LIST}) AS c),
present AS (SELECT column_name AS c FROM (DESCRIBE raw_events)),
cols AS (SELECT coalesce(list_sort(list(c)), []::VARCHAR[]) AS missing FROM req WHERE c NOT IN (SELECT c FROM present))
SELECT (SELECT count(*) FROM raw_events)::BIGINT AS row_count, missing AS missing_columns,
  (SELECT count(*) FROM raw_events) > 0 AND len(missing) = 0 AS passed
FROM cols
"""

DQ_STICKINESS = """
SELECT experiment_id, user_id, list_sort(list(DISTINCT variant) FILTER (WHERE variant IS NOT NULL)) AS variants,
  count(DISTINCT variant)::INTEGER AS variant_count, count(*)::BIGINT AS row_count
FROM raw_events GROUP BY experiment_id, user_id HAVING count(DISTINCT variant) >= 2
"""

DQ_EVENT_COUNTS = ("SELECT event_name, count(*)::BIGINT AS events FROM raw_events GROUP BY event_name "
                   "ORDER BY events DESC, event_name ASC NULLS LAST")

DQ_EXPOSURE_COUNTS = """
SELECT experiment_id, variant, count(*)::BIGINT AS exposure_rows FROM raw_events
WHERE event_name = 'experiment_exposed' GROUP BY experiment_id, variant
ORDER BY experiment_id ASC NULLS LAST, variant ASC NULLS LAST
"""

DQ_FLAG_COUNTS = """
SELECT experiment_id, count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE lower(is_duplicate) = 'true')::BIGINT AS duplicate_rows,
  count(*) FILTER (WHERE lower(is_late_arriving) = 'true')::BIGINT AS late_rows
FROM raw_events GROUP BY experiment_id
"""

DQ_REPORT = """
WITH s AS (SELECT count(*)::BIGINT AS v FROM (
  SELECT 1 FROM raw_events GROUP BY experiment_id, user_id HAVING count(DISTINCT variant) >= 2)),
r AS (SELECT (CASE WHEN (SELECT count(*) FROM raw_events) = 0 THEN 1 ELSE 0 END)::BIGINT AS v)
SELECT 'required_columns' AS check_name, r.v AS violations, r.v = 0 AS passed FROM r
UNION ALL SELECT 'variant_stickiness', s.v, s.v = 0 FROM s
UNION ALL SELECT 'dataset', r.v + s.v, r.v = 0 AND s.v = 0 FROM r, s
"""

DATASET_VALIDATION = """
WITH s AS (SELECT count(*)::BIGINT AS v FROM (
  SELECT 1 FROM raw_events GROUP BY experiment_id, user_id HAVING count(DISTINCT variant) >= 2))
SELECT count(*)::BIGINT AS row_count, []::VARCHAR[] AS missing_columns, (SELECT v FROM s) AS sticky_violations,
  count(*) FILTER (WHERE lower(is_duplicate) = 'true')::BIGINT AS duplicate_rows,
  count(*) FILTER (WHERE lower(is_late_arriving) = 'true')::BIGINT AS late_rows,
  count(*) > 0 AND (SELECT v FROM s) = 0 AS passed
FROM raw_events
"""

RAW_EVENT_COUNTS = """
SELECT experiment_id, event_date, event_name, count(*)::BIGINT AS event_count
FROM raw_events GROUP BY ALL
ORDER BY event_count DESC, experiment_id ASC NULLS LAST, event_date ASC NULLS LAST, event_name ASC NULLS LAST
"""

LATE_ARRIVAL_PROFILE = f"""
WITH t AS ({TYPED_EVENTS})
SELECT experiment_id, (ingested_at::DATE - event_ts::DATE)::INTEGER AS lag_days, count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE is_late_arriving)::BIGINT AS flagged_late
FROM t WHERE event_ts IS NOT NULL AND ingested_at IS NOT NULL GROUP BY ALL
"""

_KNOWN = ("['experiment_exposed','signup_started','signup_completed','onboarding_started','onboarding_completed',"
          "'feature_viewed','feature_used','subscription_started','page_error','support_contacted',"
          "'subscription_cancelled']")

EVENT_NAME_ANOMALIES = f"""
WITH c AS (
  SELECT event_name, count(*)::BIGINT AS row_count FROM raw_events
  WHERE event_name IS NOT NULL AND NOT list_contains({_KNOWN}, event_name) GROUP BY event_name
),
n AS (SELECT *, regexp_replace(lower(regexp_replace(event_name, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')), '[- ]', '_', 'g') AS normalized FROM c)
SELECT *, list_contains({_KNOWN}, normalized) AS near_known FROM n
"""

UNKNOWN_EXPERIMENT_VARIANTS = """
WITH j AS (
  SELECT r.experiment_id, r.variant,
    CASE WHEN e.experiment_id IS NULL THEN 'unknown_experiment'
         WHEN r.variant IS NULL OR NOT list_contains(e.variants, r.variant) THEN 'unknown_variant' END AS problem
  FROM raw_events r LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
)
SELECT experiment_id, variant, problem, count(*)::BIGINT AS row_count FROM j WHERE problem IS NOT NULL GROUP BY ALL
"""

HEAVY_USERS = """
WITH u AS (
  SELECT user_id, count(*)::BIGINT AS row_count, count(DISTINCT experiment_id)::BIGINT AS experiments
  FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY row_count DESC, user_id)::INTEGER AS user_rank, user_id, row_count, experiments,
  row_count / (SELECT count(*) FROM raw_events) AS share
FROM u ORDER BY row_count DESC, user_id LIMIT 10
"""

ASSIGN_VARIANTS = """
WITH e AS (
  SELECT experiment_id, variants,
    list_transform(weights, lambda w, i: round(100 * list_sum(weights[1:i]))::INTEGER) AS upper
  FROM experiments WHERE status IS DISTINCT FROM 'draft'
),
p AS (
  SELECT u.user_id, e.experiment_id, e.variants, e.upper,
    (('0x' || substr(md5(e.experiment_id || ':' || u.user_id), 1, 8))::BIGINT % 100)::INTEGER AS bucket
  FROM users u, e
)
SELECT user_id, experiment_id, bucket,
  variants[list_position(list_transform(upper, lambda u: bucket < u), true)] AS variant
FROM p
"""

_PAIRS = """,
pairs AS (
  SELECT user_id, experiment_id, list_sort(list(DISTINCT variant)) AS logged, min(assigned_at) AS first_assigned_at
  FROM assignments GROUP BY user_id, experiment_id
)"""

ASSIGNMENT_CONSISTENCY = FACTS_CTES + _PAIRS + """,
a AS (
  SELECT experiment_id, count(*) AS assigned_pairs, count(*) FILTER (WHERE len(logged) >= 2) AS reassigned_pairs
  FROM pairs GROUP BY experiment_id
),
x AS (
  SELECT f.experiment_id, count(*) AS exposed_pairs,
    count(*) FILTER (WHERE p.logged IS NULL) AS exposed_unassigned,
    count(*) FILTER (WHERE p.logged IS NOT NULL AND (f.variant IS NULL OR NOT list_contains(p.logged, f.variant))) AS variant_mismatch
  FROM facts f LEFT JOIN pairs p ON p.user_id = f.user_id AND p.experiment_id = f.experiment_id
  GROUP BY f.experiment_id
)
SELECT coalesce(a.experiment_id, x.experiment_id) AS experiment_id,
  coalesce(assigned_pairs, 0)::BIGINT AS assigned_pairs, coalesce(exposed_pairs, 0)::BIGINT AS exposed_pairs,
  coalesce(exposed_unassigned, 0)::BIGINT AS exposed_unassigned, coalesce(variant_mismatch, 0)::BIGINT AS variant_mismatch,
  coalesce(reassigned_pairs, 0)::BIGINT AS reassigned_pairs
FROM a FULL OUTER JOIN x ON a.experiment_id IS NOT DISTINCT FROM x.experiment_id
"""

UNEXPOSED_ASSIGNMENTS = FACTS_CTES + _PAIRS + """
SELECT p.user_id, p.experiment_id, p.first_assigned_at, p.logged AS variants
FROM pairs p ANTI JOIN facts f ON f.user_id = p.user_id AND f.experiment_id = p.experiment_id
"""

USER_PROFILE_FACTS = FACTS_CTES + """
SELECT f.*, u.created_at, u.is_returning_user,
  floor((epoch_us(f.first_exposed_at) - epoch_us(u.created_at)) / 86400e6)::INTEGER AS days_since_signup
FROM facts f LEFT JOIN users u ON u.user_id = f.user_id
"""

# Lake round trips: what a reader sees after landing, exporting or refreshing.

_RAW_COLS = ("event_id, user_id, session_id, variant, event_name, event_timestamp, device_type, country, "
             "traffic_source, plan_type, revenue, is_duplicate, is_late_arriving, _ingested_at, experiment_id, "
             "event_date, ingest_date")
_EVENT_COLS = ("event_id, user_id, session_id, experiment_id, variant, event_name, event_timestamp, device_type, "
               "country, traffic_source, plan_type, revenue, is_duplicate, is_late_arriving")

RAW_SCAN = f"SELECT {_RAW_COLS} FROM raw_events"
RAW_COMPACTION = RAW_SCAN
RAW_SCAN_FILTERED = (f"SELECT {_RAW_COLS} FROM raw_events WHERE experiment_id = 'onboarding_flow_v2' "
                     "AND event_date BETWEEN '2026-03-10' AND '2026-03-16'")
RAW_TABLE_REGISTER = ("SELECT experiment_id, event_date, ingest_date, count(*)::BIGINT AS row_count "
                      "FROM raw_events GROUP BY ALL")
EXPORT_EVENTS_JSONL = f"SELECT {_EVENT_COLS} FROM raw_events"
EXPORT_EVENTS_CSV = "SELECT " + ", ".join(
    f"nullif({c.strip()}, '') AS {c.strip()}" for c in _EVENT_COLS.split(",")) + " FROM raw_events"
SQL_TRANSFORM = USER_FACTS
FACTS_FULL_REFRESH = USER_FACTS
FACTS_UPSERT = USER_FACTS
FACTS_EXPERIMENT_REFRESH = (
    "WITH touched AS (SELECT DISTINCT experiment_id FROM raw_events WHERE ingest_date >= '2026-04-15'), "
    + facts_ctes("raw_events")[len("WITH "):]
    + ", " + facts_ctes("(SELECT * FROM raw_events WHERE ingest_date < '2026-04-15')")[len("WITH "):]
    .replace("landed AS", "landed_b AS", 1).replace("FROM landed\n", "FROM landed_b\n")
    .replace("typed_landed AS", "typed_landed_b AS").replace("FROM typed_landed)", "FROM typed_landed_b)")
    .replace("dedup AS", "dedup_b AS").replace("FROM dedup GROUP", "FROM dedup_b GROUP")
    .replace("funnel AS", "funnel_b AS").replace("FROM funnel WHERE", "FROM funnel_b WHERE")
    .replace("facts AS (", "facts_b AS (")
    + """
SELECT * FROM facts f WHERE EXISTS (SELECT 1 FROM touched t WHERE t.experiment_id IS NOT DISTINCT FROM f.experiment_id)
UNION ALL
SELECT * FROM facts_b f WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.experiment_id IS NOT DISTINCT FROM f.experiment_id)
"""
)

# Streaming jobs: the final state equals the batch computation on the whole table.

STREAM_USER_FACTS = USER_FACTS
STREAM_VARIANT_SUMMARY = VARIANT_SUMMARY

STREAM_EVENT_COUNTS = f"""
SELECT experiment_id, event_name, date_trunc('hour', {_instant('_ingested_at')}) AS window_start,
  count(*)::BIGINT AS events
FROM raw_events GROUP BY ALL
"""

STREAM_DEDUP = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_instant('_ingested_at')} ASC NULLS LAST,
    {', '.join(c.strip() + ' ASC NULLS LAST' for c in _RAW_COLS.split(','))}) AS rn
  FROM raw_events) WHERE rn = 1
"""

# Analysis and dashboard jobs.

EXPERIMENT_ANALYSIS = (
    SAMPLE_RATIO_CHECK
    + _comparison("activations").split(SUMMARY_CTES, 1)[1]
    + f"""
SELECT {', '.join('c.' + x.strip() for x in _CMP_COLS.split(','))}, s.p_value AS srm_p_value, s.status AS srm_status
FROM cmpd c LEFT JOIN srm_status s ON s.experiment_id IS NOT DISTINCT FROM c.experiment_id
"""
)

DASHBOARD_TABLES = (
    SAMPLE_RATIO_CHECK
    + _comparison("activations").split(SUMMARY_CTES, 1)[1]
    + """
SELECT c.experiment_id, c.variant, c.variant_rate AS activation_rate, c.absolute_lift, c.relative_lift, c.p_value,
  c.ci_lower, c.ci_upper, CASE WHEN c.decision = 'ship' THEN 'Ship' ELSE 'Do not ship' END AS decision,
  CASE WHEN s.status = 'pass' THEN 'Pass' ELSE 'Investigate' END AS srm_status
FROM cmpd c LEFT JOIN srm_status s ON s.experiment_id IS NOT DISTINCT FROM c.experiment_id
"""
)

CUMULATIVE_DAILY_LIFT = FACTS_CTES + f""",
daily AS (
  SELECT experiment_id, variant, first_exposed_at::DATE AS d, count(*) AS nu, sum(did_activate) AS xa
  FROM facts WHERE first_exposed_at IS NOT NULL GROUP BY ALL
),
days AS (SELECT DISTINCT experiment_id, d FROM daily),
arms AS (SELECT DISTINCT experiment_id, variant FROM daily WHERE variant IS NOT NULL),
grid AS (
  SELECT a.experiment_id, a.variant, y.d FROM arms a JOIN days y ON y.experiment_id IS NOT DISTINCT FROM a.experiment_id
),
cum AS (
  SELECT g.experiment_id, g.variant, g.d,
    sum(coalesce(x.nu, 0)) OVER w AS users, sum(coalesce(x.xa, 0)) OVER w AS acts
  FROM grid g LEFT JOIN daily x ON x.experiment_id IS NOT DISTINCT FROM g.experiment_id
    AND x.variant = g.variant AND x.d = g.d
  WINDOW w AS (PARTITION BY g.experiment_id, g.variant ORDER BY g.d)
),
p AS (
  SELECT t.experiment_id, t.variant, t.d AS as_of_date, t.users::DOUBLE AS nt, t.acts::DOUBLE AS xt,
    c.users::DOUBLE AS nc, c.acts::DOUBLE AS xc
  FROM cum t LEFT JOIN cum c ON c.experiment_id IS NOT DISTINCT FROM t.experiment_id AND c.d = t.d
    AND c.variant = 'control'
  WHERE t.variant <> 'control'
),
s AS (
  SELECT *, xt / nt - xc / nc AS lift, (xt + xc) / (nt + nc) AS q FROM p
),
s2 AS (
  SELECT *, CASE WHEN nt > 0 AND nc > 0 THEN sqrt(q * (1 - q) * (1 / nt + 1 / nc)) END AS se FROM s
)
SELECT experiment_id, variant, as_of_date, nt::BIGINT AS users_t, coalesce(nc, 0)::BIGINT AS users_c,
  CASE WHEN nt > 0 AND nc > 0 THEN lift END AS absolute_lift,
  CASE WHEN nt > 0 AND nc > 0 THEN {normal_p('CASE WHEN se > 0 THEN lift / se END')} END AS p_value
FROM s2
"""

GUARDRAIL_LIFT = GUARDRAIL_RATES.replace("SELECT experiment_id, variant, count(*)::BIGINT AS users,", ", g AS (\nSELECT experiment_id, variant, count(*)::BIGINT AS users,", 1).rstrip() + f"""
),
long AS (
  SELECT experiment_id, 'error_rate' AS metric, variant, users::DOUBLE AS n, error_users::DOUBLE AS x FROM g
  UNION ALL SELECT experiment_id, 'support_rate', variant, users, support_users FROM g
  UNION ALL SELECT experiment_id, 'cancel_rate', variant, subscribers, cancelled_users FROM g
),
pairs AS (
  SELECT t.experiment_id, t.variant, t.metric, t.x AS xt, t.n AS nt, c.x AS xc, c.n AS nc
  FROM long t LEFT JOIN long c ON c.experiment_id IS NOT DISTINCT FROM t.experiment_id AND c.metric = t.metric
    AND c.variant = 'control'
  WHERE t.variant IS NOT NULL AND t.variant <> 'control'
),
s AS (SELECT *, xt / nullif(nt, 0) AS rt, xc / nullif(nc, 0) AS rc, (xt + xc) / nullif(nt + nc, 0) AS q FROM pairs),
s2 AS (SELECT *, rt - rc AS lift, sqrt(q * (1 - q) * (1 / nullif(nt, 0) + 1 / nullif(nc, 0))) AS se FROM s),
s3 AS (
  SELECT experiment_id, variant, metric, rc AS control_rate, rt AS variant_rate, lift AS absolute_lift,
    {normal_p('CASE WHEN se > 0 THEN lift / se END')} AS p_value
  FROM s2
)
SELECT *, coalesce(p_value < 0.05 AND absolute_lift > 0, false) AS harmful FROM s3
"""

HOLM_ADJUSTED_COMPARISONS = COMPARISON_CTES + """,
ranked AS (
  SELECT *, count(p_value) OVER (PARTITION BY experiment_id) AS m,
    row_number() OVER (PARTITION BY experiment_id ORDER BY p_value ASC NULLS LAST, variant ASC NULLS LAST) AS j
  FROM cmpd
),
adj AS (
  SELECT *, CASE WHEN p_value IS NOT NULL THEN max(least(1.0, (m - j + 1) * p_value)) OVER (
    PARTITION BY experiment_id ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS adjusted_p
  FROM ranked
)
SELECT experiment_id, variant, absolute_lift, p_value, adjusted_p, coalesce(adjusted_p < 0.05, false) AS significant
FROM adj
"""

SRM_BY_SEGMENT = FACTS_CTES + f""",
long AS (
  SELECT experiment_id, 'device_type' AS segment_column, device_type AS segment, variant FROM facts
  UNION ALL SELECT experiment_id, 'traffic_source', traffic_source, variant FROM facts
  UNION ALL SELECT experiment_id, 'plan_type', plan_type, variant FROM facts
  UNION ALL SELECT experiment_id, 'country', country, variant FROM facts
),
counts AS (SELECT experiment_id, segment_column, segment, variant, count(*) AS o FROM long GROUP BY ALL),
cells AS (SELECT DISTINCT experiment_id, segment_column, segment FROM counts),
planned AS (SELECT experiment_id, unnest(variants) AS variant, unnest(weights) AS w FROM experiments),
j AS (
  SELECT c.experiment_id, c.segment_column, c.segment, p.variant, p.w, coalesce(k.o, 0) AS o
  FROM cells c JOIN planned p ON p.experiment_id = c.experiment_id
  LEFT JOIN counts k ON k.experiment_id = c.experiment_id AND k.segment_column = c.segment_column
    AND k.segment IS NOT DISTINCT FROM c.segment AND k.variant = p.variant
),
n AS (SELECT *, sum(o) OVER (PARTITION BY experiment_id, segment_column, segment) AS n FROM j),
chi AS (
  SELECT experiment_id, segment_column, segment, count(*)::INTEGER AS arms, max(n)::BIGINT AS users,
    sum(power(o - n * w, 2) / nullif(n * w, 0)) AS chi_square
  FROM n GROUP BY ALL HAVING max(n) > 0
),
srm AS (
  SELECT *, CASE WHEN arms <= 1 THEN 1.0 ELSE {gamma_q('(arms - 1) / 2.0', 'chi_square / 2.0')} END AS p_value FROM chi
)
SELECT *, CASE WHEN p_value >= 0.01 THEN 'pass' ELSE 'investigate_sample_ratio_mismatch' END AS status FROM srm
"""
