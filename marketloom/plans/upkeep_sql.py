"""DuckDB reference queries that tests compare with the table maintenance results."""

from marketloom.plans.sales_sql import rounded_quotient_sql
from marketloom.sources.schemas import SHOP_TABLES

LAYOUT_CONTENTS = """
select dataset, month, count(*) as row_count, min(id) as min_id, max(id) as max_id
from (select 'orders_by_time' as dataset, strftime(created_at, '%Y-%m') as month, id
      from shop_orders
      union all select unnest(['items_by_order', 'items_by_product']), 'all', id from order_items
      union all select unnest(['products_by_store', 'products_by_price']), 'all', id from products)
group by all"""

ORDERS_PER_MONTH = """
select date_trunc('month', created_at)::date as month, count(*) as orders_count
from shop_orders group by 1"""

PRODUCTS_PER_STORE = (
    "select store_id, count(*) as products_count from products group by 1"
)

ORDER_TYPE_MIX = f"""
select order_type, count(*) as orders_count,
       {rounded_quotient_sql("100 * count(*)", "select count(*) from shop_orders")} as percentage
from shop_orders group by 1"""

TABLE_STATISTICS = f"""
select 'orders_per_month' as statistic, strftime(month, '%Y-%m') as bucket,
       orders_count as row_count, null::decimal(20,2) as percentage
from ({ORDERS_PER_MONTH})
union all
select 'products_per_store', store_id::text, products_count, null from ({PRODUCTS_PER_STORE})
union all
select 'order_type_mix', order_type::text, orders_count, percentage from ({ORDER_TYPE_MIX})"""

_COMMON_RULE_VIOLATIONS = " union ".join(
    f"""
    select '{table}' as table_name, id as row_id, 'duplicate_id' as rule from {table}
    where id is not null qualify count(*) over (partition by id) > 1
    union select '{table}', id, 'null_value'
    from (from {table} except from {table} where columns(*) is not null)"""
    for table in SHOP_TABLES
)

INTEGRITY_VIOLATIONS = f"""
{_COMMON_RULE_VIOLATIONS}
union select 'countries', id, 'duplicate_name' from countries
      qualify count(country_name) over (partition by country_name) > 1
union select 'stores', id, 'duplicate_slug' from stores
      qualify count(slug) over (partition by slug) > 1
union select 'stores', s.id, 'unknown_country'
      from stores s anti join countries c on c.id = country_id where country_id is not null
union select 'products', p.id, 'unknown_store'
      from products p anti join stores s on s.id = store_id where store_id is not null
union select 'shop_orders', o.id, 'unknown_store'
      from shop_orders o anti join stores s on s.id = store_id where store_id is not null
union select 'shop_orders', id, 'bad_type' from shop_orders where order_type not between 1 and 3
union select 'order_items', i.id, 'unknown_order'
      from order_items i anti join shop_orders o on o.id = order_id where order_id is not null
union select 'order_items', i.id, 'unknown_product'
      from order_items i anti join products p on p.id = product_id where product_id is not null
union select 'order_items', id, 'duplicate_product' from order_items
      where order_id is not null and product_id is not null
      qualify count(*) over (partition by order_id, product_id) > 1
union select 'order_items', i.id, 'foreign_product'
      from order_items i join shop_orders o on o.id = order_id join products p on p.id = product_id
      where o.store_id != p.store_id"""

SESSIONS_PER_DAY = """
select searched_at::date as day, count(*) as row_count from user_sessions group by all"""

SHOP_ROW_COUNTS = " union all ".join(
    f"select '{table}' as table_name, count(*) as row_count from {table}"
    for table in SHOP_TABLES
)

CASCADE_OUTCOMES = f"""
with recursive
all_rows(table_name, row_id) as (
    {" union all ".join(f"select '{table}', id from {table}" for table in SHOP_TABLES)}),
parents(table_name, row_id, parent_table, parent_id, place) as (
    select 'stores', id, 'countries', country_id, 1 from stores
    union all select 'products', id, 'stores', store_id, 1 from products
    union all select 'shop_orders', id, 'stores', store_id, 1 from shop_orders
    union all select 'order_items', id, 'shop_orders', order_id, 1 from order_items
    union all select 'order_items', id, 'products', product_id, 2 from order_items),
broken as (
    select p.*, 'parent_absent' as outcome
    from parents p anti join all_rows r on r.table_name = parent_table and r.row_id = parent_id
    union
    select p.*, 'parent_removed'
    from parents p join broken b on b.table_name = p.parent_table and b.row_id = p.parent_id)
select table_name, row_id, coalesce(outcome, 'kept') as outcome, parent_table, parent_id
from all_rows left join broken using (table_name, row_id)
qualify row_number() over (partition by table_name, row_id order by place) = 1"""
