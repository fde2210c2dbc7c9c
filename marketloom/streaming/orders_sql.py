"""Batch DuckDB queries that compute the expected final output of the order streams for tests."""

from marketloom.plans.orders_sql import (
    VALIDATED_REQUESTS,
    ORDER_DOCUMENTS,
    ORDER_KPI_COLUMNS,
    SYNC_CALLS,
    document_columns_sql,
)
from marketloom.plans.sales_sql import (
    COUNTRY_SUMMARY,
    MONTHLY_TRENDS,
    STORE_PERFORMANCE,
)

# Documents built from requests, excluding ``synced_at`` because it is the write timestamp.
REQUEST_DOCUMENTS = f"""
with {VALIDATED_REQUESTS},
contents as (
    select request_id, coalesce(sum(value), 0) as total_amount,
           coalesce(sum(quantity), 0)::bigint as total_items,
           coalesce(list({{product_id: product_id, product_slug: slug, quantity: quantity,
                           unit_price: price, line_total: value::decimal(20,2)}}
                         order by product_id) filter (product_id is not null), []) as items
    from winners left join checked_items using (request_id) group by 1)
select * exclude (synced_at)
from (select order_id, request_id, {document_columns_sql("null")}
      from winners join contents using (request_id))"""

# Request documents, plus the synced documents that no request has superseded.
SERVED_DOCUMENTS = f"""
with taken_in as ({REQUEST_DOCUMENTS})
from taken_in
union all by name
select * exclude (synced_at) from ({ORDER_DOCUMENTS}) anti join taken_in using (order_id)"""

REQUEST_OUTCOMES = f"""
with {VALIDATED_REQUESTS}
select request_id, order_id, reason,
       if(reason is null, coalesce(sum(value), 0), null) as total_amount,
       request_id in (select request_id from winners) as is_current
from judged left join checked_items using (request_id) group by 1, 2, 3"""

ORDER_ANALYTICS = f"""
select facet, bucket, {ORDER_KPI_COLUMNS}
from (select total_amount, unnest(['all', 'country', 'order_type', 'hour']) as facet,
             unnest(['all', country, order_type_label, hour_of_day::text]) as bucket
      from ({REQUEST_DOCUMENTS}))
group by facet, bucket"""

REQUEST_COUNTS = f"""
with {VALIDATED_REQUESTS}
select date_trunc('hour', r.created_at) as hour_start, coalesce(reason, 'accepted') as outcome,
       count(distinct request_id) as requests, count(*) as deliveries
from order_requests r join judged using (request_id) group by 1, 2"""

CALLED_DOCUMENTS = f"""
select d.* replace (last_call as synced_at), sync_calls
from ({ORDER_DOCUMENTS}) d join ({SYNC_CALLS}) c on c.order_id = d.order_id"""


def _build_post_intake_sql(report_sql: str) -> str:
    """Build a query that runs ``report_sql`` on the shop with all accepted requests merged in."""
    return f"""
    with {VALIDATED_REQUESTS},
    later_orders as (
        select order_id as id, created_at, store_id from winners
        union all
        select id, created_at, store_id from shop_orders
        where id not in (select order_id from winners)),
    later_items as (
        select w.order_id, product_id, quantity from winners w join checked_items using (request_id)
        union all
        select order_id, product_id, quantity from order_items anti join winners using (order_id))
    from (with shop_orders as (from later_orders), order_items as (from later_items)
          from ({report_sql}))"""


COUNTRIES_AFTER_INTAKE = _build_post_intake_sql(COUNTRY_SUMMARY)
STORES_AFTER_INTAKE = _build_post_intake_sql(STORE_PERFORMANCE)
MONTHS_AFTER_INTAKE = _build_post_intake_sql(MONTHLY_TRENDS)
