"""Reference DuckDB SQL for the order queries, used to compute expected results in tests."""

from marketloom.plans.sales_sql import (
    ORDER_LINE_CTES,
    VIEW_READINGS,
    monthly_sales_sql,
    rounded_quotient_sql,
)


def document_columns_sql(synced_at: str) -> str:
    """Return the document select list, excluding the ID, for an order with its store and items."""
    return f"""
    store_id, store_name, country, order_type,
    coalesce(map {{1: 'Standard', 2: 'Express', 3: 'Premium'}}[order_type], 'Unknown')
        as order_type_label,
    date_trunc('second', created_at) as created_at, total_amount, total_items, items,
    {synced_at} as synced_at, dayname(created_at) as day_of_week,
    hour(created_at)::int as hour_of_day, strftime(created_at, '%Y-%m') as month"""


ORDER_DOCUMENTS = f"""
with {ORDER_LINE_CTES},
contents as (
    select order_id, sum(value) as total_amount, sum(quantity)::bigint as total_items,
           list({{product_id: product_id, product_slug: slug, quantity: quantity, unit_price: price,
                  line_total: value::decimal(20,2)}} order by product_id) as items
    from priced group by 1)
select order_id, {document_columns_sql("timestamp '2025-01-01'")}
from shop_orders join located using (store_id) join contents on order_id = id"""

SYNC_CALLS = """
select order_id, date_trunc('second', max(called_at)) as last_call,
       count(distinct call_id) as sync_calls
from order_calls where call_kind = 'sync' group by 1"""

RESYNCED_DOCUMENTS = f"""
select d.* replace (coalesce(last_call, timestamp '2024-12-01') as synced_at)
from ({ORDER_DOCUMENTS}) d left join ({SYNC_CALLS}) c on c.order_id = d.order_id
where created_at < '2024-12-01' or last_call is not null"""


def _is_present_sql(json_expr: str) -> str:
    return f"(coalesce(json_type({json_expr}), 'NULL') != 'NULL')"


def _parse_integer_sql(json_expr: str, int_type: str) -> str:
    return f"if(json_type({json_expr}) in ('BIGINT', 'UBIGINT'), try_cast({json_expr} as {int_type}), null)"


VALIDATED_REQUESTS = f"""
{ORDER_LINE_CTES},
bodies as (
    select distinct request_id, order_id, created_at, try_cast(body as json) as body
    from order_requests),
headers as (
    select *, {_parse_integer_sql("body->'store_id'", "bigint")} as store_id,
           {_parse_integer_sql("body->'type'", "int")} as given_type, body->'$.items[*]' as item_list
    from bodies),
raw_items as (
    select request_id, store_id, unnest(item_list) as item,
           generate_subscripts(item_list, 1)::int as item_position
    from headers),
typed_items as (
    select *, {_parse_integer_sql("item->'product_id'", "bigint")} as product_id,
           case when json_type(item->'quantity') in ('BIGINT', 'UBIGINT', 'DOUBLE')
                  or regexp_full_match(item->>'quantity', ' *[+-]?[0-9]+ *')
                then try_cast(trunc(try_cast(item->>'quantity' as double)) as int) end as quantity
    from raw_items),
checked_items as (
    select i.*, p.slug, p.price, quantity::decimal(20,0) * price as value,
           json_type(item) is distinct from 'OBJECT'
               or ({_is_present_sql("item->'product_id'")} and product_id is null) as malformed,
           case when product_id is null or not {_is_present_sql("item->'quantity'")}
                    then 'missing_item_field'
                when p.id is null then 'unknown_product'
                when quantity is null then 'bad_quantity'
                when item_position > min(item_position) over (partition by request_id, product_id)
                    then 'repeated_product' end as fault
    from typed_items i left join products p on p.id = product_id and p.store_id = i.store_id),
faults as (
    select request_id, bool_or(malformed) as malformed, arg_min(fault, item_position) as fault,
           min(item_position) filter (fault is not null) as fault_position
    from checked_items group by 1),
judged as (
    select request_id, order_id, created_at, store_id, store_name, country, fault, fault_position,
           coalesce(given_type, 1) as order_type,
           case when json_type(body) is distinct from 'OBJECT' or malformed
                  or ({_is_present_sql("body->'store_id'")} and store_id is null)
                  or ({_is_present_sql("body->'type'")} and given_type is null)
                  or json_type(body->'items') not in ('ARRAY', 'NULL') then 'malformed_body'
                when store_id is null then 'missing_store_id'
                when not {_is_present_sql("body->'items'")} then 'missing_items'
                when store_name is null then 'unknown_store'
                else fault end as reason
    from headers left join located using (store_id) left join faults using (request_id)),
winners as (
    from judged where reason is null
    qualify request_id = max(request_id) over (partition by order_id))"""

REQUEST_VALIDATION_RESULTS = f"""
with {VALIDATED_REQUESTS}
select request_id, order_id, reason is null as accepted, reason,
       if(reason = fault, fault_position, null) as item_position
from judged"""

PRICED_REQUEST_LINES = f"""
with {VALIDATED_REQUESTS}
select request_id, item_position, order_id, product_id, slug as product_slug, quantity,
       price as unit_price, value::decimal(20,2) as line_total,
       sum(value) over (partition by request_id) as request_total
from judged join checked_items using (request_id) where reason is null"""

_MERGED_TABLES = f"""
{VALIDATED_REQUESTS},
merged_orders as (
    select id as order_id, 'kept' as origin, null::bigint as request_id, store_id, order_type,
           created_at
    from shop_orders anti join winners on id = order_id
    union all
    select order_id, if(order_id in (select id from shop_orders), 'replaced', 'inserted'),
           request_id, store_id, order_type, created_at
    from winners),
merged_lines as (
    select order_id, product_id, quantity, value from priced anti join winners using (order_id)
    union all
    select order_id, product_id, quantity, value
    from winners join checked_items using (request_id))"""


def after_intake_sql(query: str) -> str:
    """Return SQL that runs ``query`` against the shop tables with the order requests merged in."""
    return f"""
    with {_MERGED_TABLES}
    from (with shop_orders as (
              select order_id as id, order_type, created_at, store_id from merged_orders),
          order_items as (select order_id, product_id, quantity from merged_lines)
          from ({query}))"""


VIEW_READINGS_AROUND_INTAKE = f"""
select 'before' as phase, * from ({VIEW_READINGS})
union all
select 'after', * from ({after_intake_sql(VIEW_READINGS)})"""

MERGED_ORDERS = f"""
with {_MERGED_TABLES}
select merged_orders.*, count(value) as line_count,
       coalesce(sum(quantity), 0)::bigint as total_items, coalesce(sum(value), 0) as total_amount
from merged_orders left join merged_lines using (order_id) group by all"""

REFRESHED_MONTHS = f"""
with {_MERGED_TABLES},
earlier as ({monthly_sales_sql("sold")}),
later as ({monthly_sales_sql("merged_orders join merged_lines using (order_id)")})
select later.*, later.monthly_revenue - coalesce(earlier.monthly_revenue, 0) as revenue_change
from later left join earlier using (month)"""

SYNC_STATUS = f"""
select *, {rounded_quotient_sql("100 * target_documents", "source_orders", 1, even=True)}::decimal(4,1)
              as coverage_pct
from (select (select count(*) from shop_orders) as source_orders, count(*) as target_documents
      from ({RESYNCED_DOCUMENTS}))"""

SYNC_GAPS = f"""
with {ORDER_LINE_CTES}
select id as order_id, store_id, created_at,
       case when store_id not in (select id from stores) then 'unknown_store'
            when store_id not in (select store_id from located) then 'unknown_country'
            when id not in (select order_id from order_items) then 'no_items'
            when id not in (select order_id from priced) then 'no_known_product'
            else 'not_synced' end as reason
from shop_orders where id not in (select order_id from ({RESYNCED_DOCUMENTS}))"""

LOOKUP_ORDERS = f"""
with {ORDER_LINE_CTES},
documents as ({RESYNCED_DOCUMENTS}),
answers as (
    select order_id, 'documents' as source, order_type, created_at, store_id, store_name, country,
           total_amount, total_items, items
    from documents
    union all
    select id, 'tables', order_type, date_trunc('second', created_at), store_id, store_name,
           country, null, null, null
    from shop_orders join located using (store_id)
    where id not in (select order_id from documents))
select * replace (coalesce(source, 'not_found') as source)
from (select distinct call_id, order_id from order_calls where call_kind = 'get')
left join answers using (order_id)"""

SEARCH_ORDERS = f"""
with matches as (
    select search_id, d.*, coalesce(max_hits, 10) as wanted,
           row_number() over (partition by search_id order by created_at desc, order_id) as place
    from order_searches s join ({ORDER_DOCUMENTS}) d
      on coalesce(s.country, '') in ('', d.country)
     and coalesce(s.order_type_label, '') in ('', d.order_type_label)
     and coalesce(total_amount >= min_amount, true) and coalesce(total_amount <= max_amount, true)),
counts as (select search_id, count(*) as total from matches group by 1)
select search_id, coalesce(place, 0)::int as rank_no, coalesce(total, 0) as total_matches,
       order_id, created_at, hits.country, hits.order_type_label, total_amount
from order_searches left join counts using (search_id)
left join (from matches where place <= wanted) hits using (search_id)"""

RECENT_ORDERS = f"""
select row_number() over (order by created_at desc, order_id)::int as rank_no, order_id,
       created_at, store_name, country, order_type_label, total_amount, total_items, items
from ({ORDER_DOCUMENTS}) qualify rank_no <= 10"""

_NEWEST_MATCHES = """
select coalesce(rank_no, 0) as rank_no, total_matches, order_id, created_at, country,
       order_type_label, total_amount
from (select count(*) as total_matches from matches)
left join (select row_number() over (order by created_at desc, order_id)::int as rank_no, *
           from matches) on rank_no <= 10"""

FIND_ORDERS = f"with matches as ({ORDER_DOCUMENTS}) {_NEWEST_MATCHES}"

LARGE_EXPRESS_ORDERS = f"""
with matches as (
    select * from ({ORDER_DOCUMENTS}) where order_type_label = 'Express' and total_amount >= 500)
{_NEWEST_MATCHES}"""

ORDER_PAGES = f"""
select order_id, place // 1000 + 1 as page_no, (place % 1000 + 1)::int as page_position,
       created_at, total_amount
from (select *, row_number() over (order by created_at desc, order_id) - 1 as place
      from ({ORDER_DOCUMENTS}))"""

ORDER_KPI_COLUMNS = f"""
count(*) as total_orders, coalesce(sum(total_amount), 0) as total_revenue,
{rounded_quotient_sql("sum(total_amount)", "count(*)", even=True)} as average_order_value"""

ORDER_KPIS = f"select {ORDER_KPI_COLUMNS} from ({ORDER_DOCUMENTS})"

ORDER_FACETS = f"with documents as ({ORDER_DOCUMENTS})" + " union all ".join(
    f"""
    select '{facet}' as facet, {column}::text as bucket, count(*) as orders_count,
           row_number() over (order by count(*) desc, {column})::int as rank_no
    from documents group by {column} qualify rank_no <= 10"""
    for facet, column in [
        ("country", "country"),
        ("order_type", "order_type_label"),
        ("hour", "hour_of_day"),
    ]
)

TOP_PRODUCTS_BY_COUNTRY = f"""
select country,
       row_number() over (partition by country order by sum(line_total) desc, product_id)::int
           as rank_no,
       product_id, product_slug, sum(line_total) as revenue, sum(quantity)::bigint as units,
       count(distinct order_id) as orders_count
from (select order_id, country, unnest(items, recursive := true) from ({ORDER_DOCUMENTS}))
group by country, product_id, product_slug qualify rank_no <= 10"""
