"""DuckDB SQL reference implementations of the cohort queries, used by the tests."""

from marketloom.plans.sales_sql import ORDER_LINE_CTES, rounded_quotient_sql

STORE_ORDERS = f"""
{ORDER_LINE_CTES},
store_orders as (
    select store_id, created_at, date_trunc('week', created_at)::date as week
    from shop_orders semi join located using (store_id)),
cohorts as (
    select store_id, store_name, country, date_trunc('month', signed_up_at)::date as cohort_month,
           min(created_at)::date as first_order_date,
           count(*) filter (created_at >= '2024-01-01') as orders_count
    from located left join store_orders using (store_id) group by all),
active as (from cohorts where first_order_date is not null)"""

STORE_COHORTS = f"with {STORE_ORDERS} from cohorts"

COHORT_ACTIVITY = f"""
with {STORE_ORDERS},
weeks as (
    select store_id, week as activity_week, count(*) as orders_count
    from store_orders where created_at >= '2024-01-01' group by all)
select store_id, store_name, country, cohort_month, first_order_date, activity_week,
       weeks.orders_count,
       ((activity_week - date_trunc('week', first_order_date)::date) // 7)::int as week_number
from cohorts left join weeks using (store_id)"""

ACTIVE_STORES_BY_COUNTRY = f"""
with {STORE_ORDERS}
select country, count(*) as active_stores, sum(orders_count)::bigint as orders_count
from active group by 1"""

NEW_STORES_BY_MONTH = f"""
with {STORE_ORDERS} select cohort_month, count(*) as new_stores from active group by 1"""

ADOPTION_FLAGS = f"""
select coalesce(sum(n), 0)::bigint as active_stores, count(*) as active_countries,
       avg(n) as mean_stores, stddev_samp(n) as std_stores,
       coalesce(sum(n), 0) > 30 as good_adoption,
       coalesce(stddev_samp(n) < avg(n) / 2, false) as balanced_geography
from (select active_stores as n from ({ACTIVE_STORES_BY_COUNTRY}))"""

WEEKLY_RETENTION = f"""
with activity as ({COHORT_ACTIVITY}),
counts as (
    select week_number, count(*) as active_stores,
           (select count(distinct store_id) from activity where first_order_date is not null)
               as total_stores
    from activity where week_number between 0 and 12 group by 1)
select *, active_stores / total_stores as retention_rate from counts"""


def _cohort_matrix_sql(activity_sql: str, active_count_col: str) -> str:
    """Build cohort matrix SQL from a query that returns ``member`` and ``week`` columns."""
    return f"""
    with visits as ({activity_sql}),
    firsts as (select member, min(week) as cohort_week from visits group by 1),
    grid as (
        select member, cohort_week,
               unnest(generate_series(0, ((select max(week) from visits) - cohort_week) // 7))::int
                   as week_number
        from firsts)
    select cohort_week, week_number, count(*) as cohort_size, count(week) as {active_count_col},
           count(week) / count(*) as retention_rate
    from grid left join visits on visits.member = grid.member
                              and week = cohort_week + 7 * week_number
    group by all"""


_STORE_VISITS = (
    f"with {STORE_ORDERS} select distinct store_id as member, week from store_orders"
)
_USER_VISITS = """
select distinct user_id as member, date_trunc('week', searched_at)::date as week
from user_sessions where user_id is not null and searched_at is not null"""

COHORT_MATRIX = f"""
from ({_cohort_matrix_sql(_STORE_VISITS, "active_stores")}) where cohort_week >= '2024-01-01'"""

USER_WEEKLY_RETENTION = (
    f"from ({_cohort_matrix_sql(_USER_VISITS, 'active_users')}) where week_number <= 12"
)

_WEEK_COLUMNS = ", ".join(f"rates[{week + 1}] as week_{week}" for week in range(13))

COHORT_HEATMAP = f"""
select cohort_week, cohort_size, {_WEEK_COLUMNS}
from (select cohort_week, cohort_size, list(retention_rate order by week_number) as rates
      from ({COHORT_MATRIX}) group by all)"""

AVERAGE_RETENTION = f"""
with matrix as ({COHORT_MATRIX})
select week_number, count(*) as cohorts, avg(retention_rate) as avg_retention,
       case when (select count(distinct week_number) from matrix
                  where week_number in (0, 1, 2, 4, 8)) >= 2
            then list_position([0, 1, 2, 4, 8], week_number) end as funnel_step
from matrix group by 1"""

RETENTION_FUNNEL = f"""
select funnel_step, week_number, avg_retention
from ({AVERAGE_RETENTION}) where funnel_step is not null"""

COHORT_SIZES = f"select distinct cohort_week, cohort_size from ({COHORT_MATRIX})"

COHORT_REVENUE = f"""
with {STORE_ORDERS},
sizes as (select cohort_month, count(*) as cohort_size from active group by 1),
months as (
    select cohort_month, date_diff('month', cohort_month, created_at::date)::int as month_number,
           cohort_size, count(distinct store_id) as selling_stores, sum(value) as gmv
    from sold join active using (store_id) join sizes using (cohort_month) group by all),
running as (
    select *, sum(gmv) over (partition by cohort_month order by month_number) as cumulative_gmv
    from months)
select *, {rounded_quotient_sql("cumulative_gmv", "cohort_size")} as cumulative_per_store
from running"""

INACTIVE_STORES = f"""
with {STORE_ORDERS},
weeks as (
    select store_id, week, count(*) as orders,
           coalesce(week - lag(week) over (partition by store_id order by week) > 7, true) as starts
    from store_orders group by store_id, week),
runs as (
    select *, max(if(starts, week, null)) over (partition by store_id order by week) as run_start
    from weeks),
histories as (
    select store_id, country, if(count(week) = 0, 'never_ordered', 'lapsed') as status,
           coalesce(sum(orders), 0)::bigint as orders_count, count(week)::int as active_weeks,
           coalesce(max((week - run_start) // 7 + 1), 0)::int as longest_streak,
           max(week) as last_active_week,
           (((select max(week) from weeks) - max(week)) // 7)::int as idle_weeks
    from located left join runs using (store_id) group by 1, 2)
from histories where orders_count = 0 or idle_weeks >= 4"""
