"""DuckDB reference SQL for the sales queries, used to compute expected results in tests."""


def rounded_quotient_sql(
    numerator: str, denominator: str, places: int = 2, even: bool = False
) -> str:
    """Build SQL for an exactly rounded quotient, using integers to avoid DuckDB's float division."""
    dividend = f"(({numerator}) * 100)::hugeint"
    divisor = f"nullif((({denominator}) * 100)::hugeint, 0)"
    a = f"(abs({dividend}) * {10**places})"
    b = f"abs({divisor})"
    tie_adjustment = (
        f"(2 * ({a} % {b}) = {b} and ({a} // {b}) % 2 = 0)::int" if even else "0"
    )
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ((2 * {a} + {b}) // (2 * {b}) - {tie_adjustment})"
    return f"(({unscaled_value})::decimal(20,0) * {10**-places})::decimal(20,{places})"


# `priced` keeps order lines with a matching product; `sold` also requires a matching order.
ORDER_LINE_CTES = """
priced as (
    select i.order_id, i.product_id, i.quantity, p.slug, p.price, p.store_id as seller_id,
           i.quantity::decimal(20,0) * p.price as value
    from order_items i join products p on p.id = i.product_id),
sold as (
    select l.*, o.created_at, o.store_id from priced l join shop_orders o on o.id = l.order_id),
located as (
    select s.id as store_id, s.slug as store_name, s.created_at as signed_up_at,
           c.id as country_id, c.country_name as country
    from stores s join countries c on c.id = s.country_id)"""

GMV_BY_COUNTRY = f"""
with {ORDER_LINE_CTES},
totals as (
    select country_id, country as country_name, sum(value) as gmv,
           (select sum(value) from priced) as everything
    from priced join located on store_id = seller_id group by 1, 2)
select country_id, country_name, gmv, {rounded_quotient_sql("100 * gmv", "everything")} as percentage,
       row_number() over (order by gmv desc, country_id)::int as rank_no
from totals"""

TOP_STORES = f"""
with {ORDER_LINE_CTES}
select row_number() over (order by sum(value) desc, seller_id)::int as rank_no,
       seller_id as store_id, store_name, country, sum(value) as gmv,
       count(distinct order_id) as total_orders, count(*) as total_items_sold
from sold join located on located.store_id = seller_id
group by seller_id, store_name, country qualify rank_no <= 10"""

WEEKLY_ACTIVITY = f"""
with {ORDER_LINE_CTES}
select date_trunc('week', created_at)::date as week_start,
       count(distinct store_id) as active_stores, count(*) as total_orders,
       count(distinct order_id) as distinct_orders, sum(value) as weekly_gmv
from sold where created_at >= '2024-01-01' group by 1"""

REVENUE_BY_PRICE_BAND = f"""
with {ORDER_LINE_CTES}
select case when price between 50 and 1500 then 'Electronics'
            when price >= 15 and price < 50 then 'Clothing'
            when price >= 8 and price < 15 then 'Books' else 'Other' end as category,
       sum(value) as revenue, count(*) as items_sold,
       {rounded_quotient_sql("sum(price)", "count(*)")} as avg_price,
       row_number() over (order by revenue desc, category)::int as rank_no
from priced group by 1"""


def monthly_sales_sql(relation: str) -> str:
    """Build SQL for monthly sales metrics over a relation with the same schema as ``sold``."""
    return f"""
    select date_trunc('month', created_at)::date as month, count(*) as total_orders,
           count(distinct order_id) as distinct_orders, count(distinct store_id) as active_stores,
           sum(value) as monthly_revenue, sum(quantity)::bigint as total_items_sold,
           {rounded_quotient_sql("sum(value)", "count(*)")} as avg_order_value,
           {rounded_quotient_sql("sum(value)", "count(distinct order_id)")} as revenue_per_order
    from {relation} where created_at >= '2024-01-01' group by 1"""


MONTHLY_TRENDS = f"with {ORDER_LINE_CTES} {monthly_sales_sql('sold')}"

COUNTRY_SUMMARY = f"""
with {ORDER_LINE_CTES}
select country_id, country as country_name, sum(value) as gmv,
       count(distinct seller_id) as stores_count, count(distinct order_id) as orders_count
from sold join located on located.store_id = seller_id group by all"""

STORE_PERFORMANCE = f"""
with {ORDER_LINE_CTES}
select seller_id as store_id, store_name, country, sum(value) as gmv,
       count(distinct order_id) as total_orders, sum(quantity)::bigint as total_items_sold,
       {rounded_quotient_sql("sum(value)", "count(*)")} as avg_order_value,
       count(distinct product_id) as products_count
from sold join located on located.store_id = seller_id group by 1, 2, 3"""

COUNTRY_SHARE = f"""
select country_id, country_name, gmv,
       {rounded_quotient_sql("100 * gmv", "sum(gmv) over ()")} as percentage,
       row_number() over (order by gmv desc, country_id)::int as rank_no
from ({COUNTRY_SUMMARY})"""

STORE_LEADERBOARD = f"""
select row_number() over (order by gmv desc, store_id)::int as rank_no,
       store_id, store_name, country, gmv, total_orders, total_items_sold
from ({STORE_PERFORMANCE}) qualify rank_no <= 5"""

RECENT_MONTHS = f"""
select row_number() over (order by month desc)::int as rank_no,
       strftime(month, '%Y-%m') as month_str, total_orders, monthly_revenue, avg_order_value
from ({MONTHLY_TRENDS}) qualify rank_no <= 6"""

ORDER_TOTALS = f"""
with {ORDER_LINE_CTES}
select o.id as order_id, o.store_id, count(value) as line_count,
       coalesce(sum(value), 0) as total_amount
from shop_orders o left join priced l on l.order_id = o.id group by 1, 2"""

SALES_REPORT = f"""
select 'country' as section, rank_no, country_name as label, null as country, gmv as amount,
       percentage, null::bigint as line_count
from ({GMV_BY_COUNTRY})
union all
select 'store', rank_no, store_name, country, gmv, null, null from ({TOP_STORES}) where rank_no <= 5
union all
select 'category', rank_no, category, null, revenue, null, items_sold from ({REVENUE_BY_PRICE_BAND})
union all
select 'month', row_number() over (order by month_str)::int, month_str, null, monthly_revenue,
       null, total_orders
from ({RECENT_MONTHS}) where rank_no <= 3"""

VIEW_READS = f"""
select 'country_share' as section, rank_no, country_name as label, null as country, gmv as amount,
       percentage, null::bigint as total_orders, null::bigint as total_items_sold,
       null::decimal(20,2) as avg_order_value
from ({COUNTRY_SHARE})
union all
select 'store_leaderboard', rank_no, store_name, country, gmv, null, total_orders,
       total_items_sold, null
from ({STORE_LEADERBOARD})
union all
select 'recent_months', rank_no, month_str, null, monthly_revenue, null, total_orders, null,
       avg_order_value
from ({RECENT_MONTHS})"""

VIEW_READINGS = f"""
select 'v_gmv_by_country' as view_name, country_id::text as row_key, gmv as amount,
       orders_count as total_orders
from ({COUNTRY_SUMMARY})
union all
select 'v_store_performance', store_id::text, gmv, total_orders from ({STORE_PERFORMANCE})
union all
select 'v_monthly_trends', strftime(month, '%Y-%m'), monthly_revenue, total_orders
from ({MONTHLY_TRENDS})"""

STANDARD_REPORTS = f"""
select 'gmv_by_country' as report, rank_no, country_name as label, gmv as amount, percentage
from ({GMV_BY_COUNTRY})
union all by name
select 'top_stores' as report, rank_no, store_name as label, gmv as amount,
       total_orders as order_count, total_items_sold as line_count
from ({TOP_STORES})
union all by name
select 'weekly_activity' as report, row_number() over (order by week_start)::int as rank_no,
       week_start::text as label, weekly_gmv as amount, distinct_orders as order_count,
       total_orders as line_count, active_stores
from ({WEEKLY_ACTIVITY})
union all by name
select 'revenue_by_price_band' as report, rank_no, category as label, revenue as amount,
       items_sold as line_count, avg_price
from ({REVENUE_BY_PRICE_BAND})"""
