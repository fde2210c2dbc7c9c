"""Search, pagination and aggregation over order documents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    struct,
    to_date,
    when,
)

from marketloom.functions.ranking import top, top_per_group, with_row_number
from marketloom.functions.rounding import MONEY, exact_ratio
from marketloom.workspace import materialize_as_parquet

DEFAULT_HITS = 10

# The largest top-N limit that Spark applies before the shuffle.
_LIMIT_PUSHDOWN_THRESHOLD = 1000

# Every document matches the wildcard join key, so keys are salted into this many buckets.
_SALT_BUCKETS = 64

HIT_COLUMNS = ("order_id", "created_at", "country", "order_type_label", "total_amount")


def build_order_filter(
    country: str | None = None,
    order_type_label: str | None = None,
    min_amount: Decimal | None = None,
    max_amount: Decimal | None = None,
) -> Column:
    """Build a search predicate. ``None`` and empty strings are ignored, but 0 is a valid bound."""
    condition = lit(True)
    if country:
        condition &= col("country") == country
    if order_type_label:
        condition &= col("order_type_label") == order_type_label
    if min_amount is not None:
        condition &= col("total_amount") >= min_amount
    if max_amount is not None:
        condition &= col("total_amount") <= max_amount
    return condition


def recent_orders(
    documents: DataFrame, where: Column | str = "true", size: int = DEFAULT_HITS
) -> DataFrame:
    """Return the newest documents matching a predicate, such as one from ``build_order_filter``."""
    matches = documents.filter(where).select(
        "order_id",
        "created_at",
        "store_name",
        "country",
        "order_type_label",
        "total_amount",
        "total_items",
        "items",
    )
    return top(matches, size, *_newest_first())


def find_orders(
    documents: DataFrame, where: Column | str, size: int = DEFAULT_HITS
) -> DataFrame:
    """Return the newest hits of a single search, each with the exact match count.

    If there are no hits, a placeholder row with ``rank_no`` 0 holds the count.
    """
    matches = documents.filter(where).select(*HIT_COLUMNS)
    match_count = matches.count()
    if match_count and size > 0:
        hits = top(matches, size, *_newest_first())
    else:
        placeholder = documents.sparkSession.sql("select 0 as rank_no")
        hits = placeholder.unionByName(matches.limit(0), allowMissingColumns=True)
    return hits.select(
        "rank_no", lit(match_count).cast("long").alias("total_matches"), *HIT_COLUMNS
    )


def run_searches(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the newest hits and exact match count for each saved search.

    A search may match most documents, so its matches are never fully sorted. They are
    counted per day, and only the most recent days needed to reach ``max_hits`` are ranked.
    A search without hits returns one row with ``rank_no`` 0.
    """
    searches = searches.selectExpr(
        "search_id",
        "coalesce(country, '') as country_key",
        "coalesce(order_type_label, '') as label_key",
        "min_amount",
        "max_amount",
        f"coalesce(max_hits, {DEFAULT_HITS}) as max_hits",
    )
    has_small_limit = col("max_hits") <= _LIMIT_PUSHDOWN_THRESHOLD
    max_small_limit, max_limit = searches.agg(
        F.max(when(has_small_limit, col("max_hits"))), F.max("max_hits")
    ).first()
    keyed_documents = _with_search_keys(
        documents.select(*HIT_COLUMNS, to_date("created_at").alias("day"))
    )
    search_window = Window.partitionBy("search_id")
    daily_counts = materialize_as_parquet(
        _match_searches(keyed_documents, searches)
        .groupBy(*searches.columns, "day")
        .count()
        .withColumn("total_matches", F.sum("count").over(search_window))
        .withColumn(
            "newer",
            F.sum("count").over(search_window.orderBy(desc("day"))) - col("count"),
        )
        .filter("newer < greatest(max_hits, 1)")
    )
    candidates = _match_searches(keyed_documents, daily_counts, "day")

    def top_per_day(df: DataFrame, size: int, *keys: str) -> DataFrame:
        return top_per_group(df, ["search_id", "day", *keys], size, *_newest_first())

    # Keep one hit even if a search requests none, so that its match count is still reported.
    top_hits = top_per_day(
        candidates.filter(has_small_limit), max(max_small_limit or 0, 1)
    )
    if (max_limit or 0) > _LIMIT_PUSHDOWN_THRESHOLD:
        # Apply large limits per salt bucket first, so that no task sorts a whole day of matches.
        top_hits = top_hits.union(
            top_per_day(
                top_per_day(candidates.filter(~has_small_limit), max_limit, "shard"),
                max_limit,
            )
        )
    hits = (
        top_hits.withColumn("rank_no", expr("int(newer + rank_no)"))
        .filter("rank_no <= greatest(max_hits, 1)")
        .withColumn("hit", when(col("max_hits") > 0, struct("rank_no", *HIT_COLUMNS)))
        .select("search_id", "total_matches", "hit")
    )
    return searches.join(hits, "search_id", "left").selectExpr(
        "search_id",
        "coalesce(hit.rank_no, 0) as rank_no",
        "coalesce(total_matches, 0) as total_matches",
        *(f"hit.{column}" for column in HIT_COLUMNS),
    )


def paginate_orders(documents: DataFrame, page_size: int = 1000) -> DataFrame:
    """Assign each document a page and position, newest first, breaking ties by ``order_id``."""
    orders = documents.select("order_id", "created_at", "total_amount")
    return with_row_number(orders, "position", *_newest_first()).selectExpr(
        "order_id",
        f"position div {page_size:d} + 1 as page_no",
        f"int(position % {page_size:d} + 1) as page_position",
        "created_at",
        "total_amount",
    )


def order_kpis(documents: DataFrame) -> DataFrame:
    """Compute the order count, total revenue and average order value."""
    totals = documents.agg(
        count("*").alias("total_orders"),
        expr("coalesce(sum(total_amount), 0)").cast(MONEY).alias("total_revenue"),
    )
    return with_average_order_value(totals)


def with_average_order_value(totals: DataFrame) -> DataFrame:
    mean = exact_ratio("total_revenue", "total_orders", half_even=True)
    return totals.withColumn("average_order_value", mean)


def explode_facet_buckets(**other_facets: Column) -> Column:
    """Explode a document into one (``facet``, ``bucket``) row each for country, type and hour."""
    buckets = {
        "country": col("country"),
        "order_type": col("order_type_label"),
        "hour": col("hour_of_day").cast("string"),
        **other_facets,
    }
    pairs = (
        struct(lit(k).alias("facet"), v.alias("bucket")) for k, v in buckets.items()
    )
    return inline(array(*pairs))


def order_facets(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return each facet's largest buckets. Ties sort numerically for hours, otherwise as text."""
    counts = (
        documents.select(explode_facet_buckets()).groupBy("facet", "bucket").count()
    )
    hour = expr("if(facet = 'hour', int(bucket), null)")
    counts = counts.withColumnRenamed("count", "orders_count")
    return top_per_group(counts, ["facet"], size, desc("orders_count"), hour, "bucket")


def top_products_by_country(sales: DataFrame, size: int = 10) -> DataFrame:
    """Return each country's top products by revenue, from ``aggregate_product_sales`` output."""
    top_products = top_per_group(
        sales, ["country"], size, desc("revenue"), "product_id"
    )
    return top_products.select("country", "rank_no", *sales.columns[1:])


def _newest_first() -> tuple[Column, Column]:
    return desc("created_at"), asc("order_id")


def _with_search_keys(documents: DataFrame) -> DataFrame:
    """Explode each document into salted join keys for its country, its label and the '' wildcard.

    This turns optional filters into an equi-join.
    """
    return (
        documents.withColumn("shard", pmod(F.hash("order_id"), lit(_SALT_BUCKETS)))
        .withColumn("country_key", expr("explode(array_distinct(array(country, '')))"))
        .withColumn("label_key", expr("explode(array(order_type_label, ''))"))
    )


def _match_searches(
    keyed_documents: DataFrame, searches: DataFrame, *extra_keys: str
) -> DataFrame:
    salted_searches = searches.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) as shard"
    )
    return (
        keyed_documents.join(
            salted_searches, ["country_key", "label_key", "shard", *extra_keys]
        )
        .filter("min_amount is null or total_amount >= min_amount")
        .filter("max_amount is null or total_amount <= max_amount")
    )
