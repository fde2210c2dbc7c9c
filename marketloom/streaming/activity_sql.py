"""Batch DuckDB reference queries that tests use to verify the activity streams' final results."""

from marketloom.plans.behavior_sql import SESSIONS, USER_BEHAVIOR_METRICS
from marketloom.plans.cohorts_sql import COHORT_ACTIVITY
from marketloom.plans.segments_sql import LABELS_CTE

STORE_ACTIVITY = f"""
select store_id, activity_week, orders_count,
       date_trunc('week', first_order_date)::date as cohort_week, week_number
from ({COHORT_ACTIVITY}) where activity_week is not null"""

USER_METRICS = f"""
from ({USER_BEHAVIOR_METRICS})
join (select user_id, min(searched_at) as first_seen, max(searched_at) as last_seen
      from {SESSIONS} group by 1) using (user_id)"""

SEGMENT_COUNTS = f"""
with {LABELS_CTE}
select line.segment_name,
       count(distinct user_id) filter (line.segment_name = labels.segment_name) as user_count,
       count(distinct user_id) filter (line.segment_name != labels.segment_name) as former_users
from segment_labels line join labels using (user_id) group by 1"""

SESSION_DAYS = """
select coalesce(strftime(searched_at, '%Y-%m-%d'), 'undated') as day, count(*) as row_count,
       count(distinct user_id) as user_count, min(searched_at) as first_at,
       max(searched_at) as last_at
from user_sessions group by 1"""
