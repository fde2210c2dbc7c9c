"""DuckDB SQL reference implementations of the behaviour queries, used by the tests."""

from marketloom.operators.behavior.features import FEATURE_CATEGORIES, SCALED_FEATURES
from marketloom.operators.behavior.metrics import PRICE_WORDS, SENSITIVITY_LEVELS

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

SESSIONS = "(from user_sessions where user_id is not null and searched_at is not null)"
_LAST_60_DAYS = (
    f"(from {SESSIONS} where searched_at::date between '2024-11-01' and '2024-12-31')"
)


def clean_queries_sql(relation: str) -> str:
    """Build SQL that keeps rows with a valid ``search_query`` and adds the cleaned ``query``."""
    trimmed = f"regexp_replace(search_query, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
    return f"(select *, lower({trimmed}) as query from {relation} where length({trimmed}) > 2)"


def user_queries_sql(sessions: str) -> str:
    return f"""
    select user_id, query, count(distinct search_query) as spellings
    from {clean_queries_sql(sessions)} group by all"""


def _user_metrics_sql(sessions: str) -> str:
    return f"""
    select user_id, n as sessions,
           printf('%.2f', n / (span // 86400000000 + 1))::double as search_frequency,
           round_even(duration * 10, 0) / 10 as avg_session_duration,
           round_even(words / n * 100, 0) / 100 as search_query_complexity,
           printf('%.3f', clicks / n)::double as click_through_rate,
           printf('%.3f', conversions / n)::double as conversion_rate,
           printf('%.3f', 1 - queries / n)::double as brand_loyalty_score,
           case when 10 * bargains > 3 * n then 'high' when 10 * bargains > n then 'medium'
                else 'low' end as price_sensitivity
    from (select user_id, count(*) as n, count(distinct search_query) as queries,
                 epoch_us(max(searched_at)) - epoch_us(min(searched_at)) as span,
                 sum(session_duration)::double / count(session_duration) as duration,
                 sum(len(regexp_extract_all(coalesce(search_query, ''), '[^{WHITESPACE_CHARS}]+')))::double
                     as words,
                 count(*) filter (len(clicked_product_ids) > 0) as clicks,
                 count(*) filter (conversion_event) as conversions,
                 count(*) filter (regexp_matches(lower(search_query), '{"|".join(PRICE_WORDS)}'))
                     as bargains
          from {sessions} group by 1)"""


def _user_preferences_sql(sessions: str) -> str:
    def top_values_sql(value_expr: str) -> str:
        return f"""(
        select user_id, list(value order by n desc, value)[:3] as leaders
        from (select user_id, value, count(*) as n
              from (select user_id, {value_expr} as value from {sessions})
              where value is not null group by all)
        group by 1)"""

    return f"""
    select user_id, coalesce(c.leaders, []) as preferred_categories,
           h.leaders as peak_activity_hours
    from {top_values_sql("hour(searched_at)::int")} h
    left join {top_values_sql("unnest(viewed_categories)")} c using (user_id)"""


SESSION_HISTORY = """
select *, rank() over (order by searched_at desc) as recency_rank
from user_sessions
where searched_at >= '2024-12-01' and searched_at < '2025-01-01'
  and (user_id in (select user_id from segment_labels) or not exists (from segment_labels))"""

USER_BEHAVIOR_METRICS = _user_metrics_sql(SESSIONS)
USER_PREFERENCES = _user_preferences_sql(SESSIONS)
USER_QUERIES = user_queries_sql(SESSIONS)

EXPORTED_METRICS = f"""
select user_id, search_frequency, avg_session_duration,
       coalesce(array_to_string(preferred_categories, ','), '') as preferred_categories,
       search_query_complexity, click_through_rate, conversion_rate, brand_loyalty_score,
       price_sensitivity, array_to_string(peak_activity_hours, ',') as peak_activity_hours
from ({_user_metrics_sql(_LAST_60_DAYS)}) join ({_user_preferences_sql(_LAST_60_DAYS)}) using (user_id)"""

_INDICATORS = [
    *(
        f"('{category}' in preferred_categories)::int as prefers_{category}"
        for category in FEATURE_CATEGORIES
    ),
    *(
        f"(price_sensitivity = '{level}')::int as price_sensitivity_{level}"
        for level in SENSITIVITY_LEVELS
    ),
]
_NORMALIZED = [
    f"""coalesce(({col} - min({col}) over ()) / nullif(max({col}) over () - min({col}) over (), 0), 0)
        as {col}_normalized"""
    for col in SCALED_FEATURES
]

ML_FEATURES = f"""
with raw as (
    select m.* exclude (sessions, price_sensitivity),
           len(preferred_categories)::int as num_preferred_categories,
           len(peak_activity_hours)::int as num_peak_hours, {", ".join(_INDICATORS)},
           0.4 * click_through_rate + 0.6 * conversion_rate as engagement_score,
           search_frequency * avg_session_duration / 100 as activity_intensity
    from ({USER_BEHAVIOR_METRICS}) m join ({USER_PREFERENCES}) p on p.user_id = m.user_id)
select * replace (coalesce(avg_session_duration, 0) as avg_session_duration,
                  coalesce(activity_intensity, 0) as activity_intensity)
from (select *, {", ".join(_NORMALIZED)} from raw)"""

_STATISTICS = {
    "avg": "avg",
    "min": "min",
    "max": "max",
    "median": "median",
    "std": "stddev_pop",
}
_SUMMARY_COLUMNS = [
    f"round_even(round({agg_func}({metric})::double, 8), 0) / {scale} as {name}_{metric}"
    for metric, scale in [("frequency", 100), ("conversion", 1000)]
    for name, agg_func in _STATISTICS.items()
]

BEHAVIOR_SUMMARY = f"""
select count(*) as total_users, {", ".join(_SUMMARY_COLUMNS)},
       round_even(avg(duration), 0) / 10 as avg_session_duration
from (select (search_frequency * 100)::bigint as frequency,
             (conversion_rate * 1000)::bigint as conversion,
             (avg_session_duration * 10)::bigint as duration
      from ({USER_BEHAVIOR_METRICS}))"""

TOP_CATEGORIES = f"""
select row_number() over (order by count(*) desc, category)::int as rank_no, category,
       count(*) as user_count
from (select unnest(preferred_categories) as category from ({USER_PREFERENCES}))
group by category qualify rank_no <= 10"""

USER_TIER_COUNTS = f"""
with users as (
    select price_sensitivity as s, click_through_rate as c, conversion_rate as v
    from ({USER_BEHAVIOR_METRICS}))
select 'price_sensitivity' as dimension, 'high' as tier, count(*) as user_count
from users where s = 'high'
union all select 'price_sensitivity', 'medium', count(*) from users where s = 'medium'
union all select 'price_sensitivity', 'low', count(*) from users where s = 'low'
union all select 'engagement', 'high', count(*) from users where c > 0.5 and v > 0.1
union all select 'engagement', 'medium', count(*) from users
          where (c > 0.2 and c <= 0.5) or (v > 0.05 and v <= 0.1)
union all select 'engagement', 'low', count(*) from users where c <= 0.2 and v <= 0.05"""

SEARCH_QUERY_PERFORMANCE = f"""
select query, count(*) as sessions, count(distinct user_id) as user_count,
       count(*) filter (len(clicked_product_ids) > 0) / count(*) as click_through_rate,
       count(*) filter (conversion_event) / count(*) as conversion_rate,
       coalesce(sum(purchase_amount) filter (conversion_event), 0) as revenue
from {clean_queries_sql("user_sessions")} group by 1"""

PRODUCT_CLICKS_VS_SALES = """
with clicks as (
    select token, count(*) as clicks, count(distinct user_id) as users
    from (select user_id, unnest(clicked_product_ids) as token from user_sessions) group by 1),
sales as (select product_id as id, sum(quantity)::bigint as units from order_items group by 1)
select id as product_id, store_id, coalesce(clicks, 0) as clicks,
       coalesce(users, 0) as clicking_users, coalesce(units, 0) as units_sold,
       (coalesce(units, 0) * price)::decimal(38,2) as gmv
from products left join sales using (id) left join clicks on token = 'p_' || id"""


def _feature_values_sql(start_date: str, end_date: str) -> str:
    sessions = f"(from {SESSIONS} where searched_at::date between '{start_date}' and '{end_date}')"
    return f"""
    select unnest({list(SCALED_FEATURES)}) as feature,
           round_even(unnest([{", ".join(SCALED_FEATURES)}]) * 1e6, 0) / 1e6 as value
    from (select *, 0.4 * click_through_rate + 0.6 * conversion_rate as engagement_score,
                 search_frequency * avg_session_duration / 100 as activity_intensity
          from ({_user_metrics_sql(sessions)}))"""


FEATURE_DRIFT = f"""
with users as (
    select *, 1 as earlier from ({_feature_values_sql("2024-10-01", "2024-11-30")})
    union all select *, 0 from ({_feature_values_sql("2024-11-01", "2024-12-31")})),
ranked as (
    select *, sum(earlier) over everyone as n, sum(1 - earlier) over everyone as m,
           2 * sum(earlier) over (partition by feature order by value nulls first)
           - sum(earlier) over (partition by feature, value) as twice_the_rank
    from users window everyone as (partition by feature)),
bins as (
    select feature, greatest(sum(earlier)::double, 0.5) / nullif(n, 0) as p,
           greatest(sum(1 - earlier)::double, 0.5) / nullif(m, 0) as q
    from ranked
    group by feature, n, m, if(value is null, -1, least(10 * twice_the_rank // (2 * n), 9))),
indexes as (select feature, sum((q - p) * ln(q / p)) as psi from bins group by 1)
select feature, avg(value) filter (earlier = 1) as earlier_mean,
       avg(value) filter (earlier = 0) as later_mean, psi,
       case when psi >= 0.25 then 'major' when psi >= 0.1 then 'moderate'
            when psi >= 0 then 'stable' else 'unknown' end as drift
from users join indexes using (feature) group by feature, psi"""
