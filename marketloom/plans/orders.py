"""Order sync and intake jobs, and queries over the order documents.

Document queries accept ``documents_dir``, the ``out_dir`` of a sync or intake job. If it is
omitted, they derive the documents from the shop tables, computing only the required columns.
Jobs that use key lookups accept ``shop_dir``, the ``out_dir`` of ``shop_store_job``, to read only
the required shop rows.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from marketloom.functions.dates import timestamp_literal
from marketloom.operators.orders import documents, intake, search, sync
from marketloom.operators.orders.book import OrderBook
from marketloom.operators.orders.catalog_sync import CatalogSync
from marketloom.operators.orders.monthly_table import MonthlySalesTable
from marketloom.operators.orders.reconciliation import Reconciliation
from marketloom.operators.orders.sync import DocumentTable
from marketloom.plans.defaults import BACKFILL_TIME, REPAIR_TIME, RUN_TIME
from marketloom.sources.files import write_run, write_parquet
from marketloom.sources.layout import open_shop
from marketloom.sources.stored_shop import StoredShop, read_current_shop
from marketloom.sources.tables import Shop, read_shop, read_table
from marketloom.workspace import materialize, resolve_output_folder, run_together


def order_full_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    synced_at: datetime = RUN_TIME,
    layout_dir: str | None = None,
) -> DataFrame:
    """Rebuild the entire document table and write ``sync_status`` to the same folder."""
    shop = open_shop(spark, data_dir, layout_dir)
    folder = resolve_output_folder(spark, out_dir, "order-sync")
    table = DocumentTable(spark, folder)
    table.sync(shop, synced_at)
    order_docs = table.read()
    write_parquet(sync.sync_status(shop, order_docs), folder, "sync_status")
    return order_docs


def order_resync_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_before: datetime = BACKFILL_TIME,
    shop_dir: str | None = None,
) -> DataFrame:
    """Upsert documents for the orders referenced by sync calls and write ``unsynced_ids``.

    A missing document table is first backfilled with orders created before ``backfill_before``.
    """
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "order-sync")
    table = DocumentTable(spark, folder)
    if not table.exists():
        backfill_orders = shop.table("shop_orders").filter(
            col("created_at") < timestamp_literal(backfill_before)
        )
        table.sync(shop.replacing(shop_orders=backfill_orders), backfill_before)
    unsynced_ids = table.resync(shop, read_table(spark, data_dir, "order_calls"))
    write_parquet(unsynced_ids, folder, "unsynced_ids")
    return table.read()


def order_intake_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Merge the accepted order requests into stored copies of the orders, lines and documents."""
    shop = read_current_shop(spark, data_dir, shop_dir)
    requests = read_table(spark, data_dir, "order_requests")
    repo = OrderBook(spark, resolve_output_folder(spark, out_dir, "order-intake"))
    repo.take_in(requests, _initialize_and_validate(repo, shop, requests))
    return repo.summary(shop)


def order_service_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_dir: str | None = None,
) -> DataFrame:
    """Maintain one document table of synced and newly accepted orders, and serve reads from it.

    The first run in a folder syncs the shop's orders. Every run merges the requests, then appends
    its results to ``search_hits``, ``lookups``, ``order_kpis`` and ``order_facets``. Lookups with
    no matching document fall back to the merged orders. Returns the documents with ``request_id``.
    """
    shop = read_current_shop(spark, data_dir, shop_dir)
    folder = resolve_output_folder(spark, out_dir, "order-service")
    requests, searches, calls = (
        read_table(spark, data_dir, f"order_{name}")
        for name in ("requests", "searches", "calls")
    )
    repo = OrderBook(spark, folder)
    repo.take_in(requests, _initialize_and_validate(repo, shop, requests))
    order_docs = repo.documents.read()
    output_builders = {
        "search_hits": lambda: search.run_searches(order_docs, searches),
        "lookups": lambda: sync.lookup_orders(
            calls, repo.shop.over(shop), repo.documents.fetch
        ),
        "order_kpis": lambda: search.order_kpis(order_docs),
        "order_facets": lambda: search.order_facets(order_docs),
    }

    def write_output(name: str) -> None:
        write_run(output_builders[name](), folder, name)

    run_together(spark, *(partial(write_output, name) for name in output_builders))
    return repo.documents.read_with_requests()


def order_reconciliation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_dir: str | None = None,
    synced_at: datetime = REPAIR_TIME,
) -> DataFrame:
    """Reconcile the documents in ``out_dir`` against the shop tables and repair mismatches.

    Orders and lines stored in that folder by intake take precedence over the source tables.
    ``findings`` is written before the repair, so a run that aborts before then changes no document.
    """
    folder = resolve_output_folder(spark, out_dir, "order-reconciliation")
    shop = StoredShop(spark, folder).over(read_current_shop(spark, data_dir, shop_dir))
    reconciliation = Reconciliation(DocumentTable(spark, folder), shop, synced_at)
    findings = write_run(reconciliation.findings(), folder, "findings")
    reconciliation.repair()
    return findings


def catalog_resync_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shop_dir: str | None = None,
    synced_at: datetime = REPAIR_TIME,
) -> DataFrame:
    """Rebuild the documents in ``out_dir`` whose products, store or country have changed.

    Unlike reconciliation, this job reads only the affected orders after its first run. It appends
    to ``catalog_findings`` before modifying any document, and skips documents created by intake.
    Like intake, it first copies the shop's orders and lines into the folder if they are missing.
    That copy then becomes the source of truth for all jobs using the folder.
    """
    stored_shop = StoredShop(
        spark, resolve_output_folder(spark, out_dir, "catalog-resync")
    )
    catalog_sync = CatalogSync(
        stored_shop, read_current_shop(spark, data_dir, shop_dir), synced_at
    )
    findings = write_run(
        catalog_sync.findings(), stored_shop.folder, "catalog_findings"
    )
    catalog_sync.repair()
    return findings


def monthly_trends_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the order requests and incrementally refresh the stored monthly sales table."""
    shop = read_shop(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "monthly-trends")
    repo = OrderBook(spark, folder)
    monthly_table = MonthlySalesTable(spark, folder)
    requests = read_table(spark, data_dir, "order_requests")
    validated_requests = _initialize_and_validate(repo, shop, requests)
    pending_orders, *_ = run_together(
        spark,
        lambda: repo.pending(validated_requests),
        lambda: repo.answer(requests, validated_requests),
        lambda: monthly_table.open_with(repo.as_shop(shop)),
    )
    # Refresh the monthly table first: once an order is overwritten, its previous month is lost.
    monthly_table.refresh(repo.as_shop(shop, pending_orders), pending_orders)
    repo.apply(pending_orders)
    return monthly_table.read()


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order request's validation result and its first rejection reason, if any."""
    return intake.verdicts(_load_validated_requests(spark, data_dir))


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of all accepted order requests at catalog prices."""
    return intake.get_priced_request_lines(_load_validated_requests(spark, data_dir))


def sync_status(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Report how many source orders have a document."""
    shop = read_shop(spark, data_dir)
    return sync.sync_status(
        shop, _load_resynced_documents(spark, data_dir, shop, documents_dir)
    )


def sync_gaps(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Return the orders that have no document, with the reason for each."""
    shop = read_shop(spark, data_dir)
    return sync.sync_gaps(
        shop, _load_resynced_documents(spark, data_dir, shop, documents_dir)
    )


def lookup_orders(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Look up orders in the documents, falling back to the shop tables on a miss.

    Shop tables stored in ``documents_dir`` (e.g. by intake) override those in ``data_dir``.
    """
    shop = read_shop(spark, data_dir)
    calls = read_table(spark, data_dir, "order_calls")
    if documents_dir:
        merged_shop = StoredShop(spark, documents_dir).over(shop)
        return sync.lookup_orders(
            calls, merged_shop, _open_document_table(spark, documents_dir).fetch
        )
    return sync.lookup_orders(
        calls,
        shop,
        lambda ids: _load_resynced_documents(
            spark, data_dir, shop.only_orders(ids), None
        ),
    )


def search_orders(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Return the most recent hits and the total match count for each saved order search."""
    order_docs = _load_all_documents(spark, data_dir, documents_dir)
    if not documents_dir:
        order_docs = materialize(order_docs.select(*search.HIT_COLUMNS))
    return search.run_searches(
        order_docs, read_table(spark, data_dir, "order_searches")
    )


def find_orders(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    country: str | None = None,
    order_type_label: str | None = None,
    min_amount: Decimal | None = None,
    max_amount: Decimal | None = None,
    size: int = search.DEFAULT_HITS,
) -> DataFrame:
    """Filter orders by country, type and amount, returning the most recent hits and match count."""
    predicate = search.build_order_filter(
        country, order_type_label, min_amount, max_amount
    )
    order_docs = _load_all_documents(spark, data_dir, documents_dir)
    if not documents_dir:
        order_docs = materialize(
            order_docs.filter(predicate).select(*search.HIT_COLUMNS)
        )
    return search.find_orders(order_docs, predicate, size)


def large_express_orders(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    min_amount: Decimal = Decimal(500),
) -> DataFrame:
    """Return the most recent Express orders of at least ``min_amount``, with the match count."""
    return find_orders(
        spark,
        data_dir,
        documents_dir,
        order_type_label="Express",
        min_amount=min_amount,
    )


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    where: str = "true",
    size: int = search.DEFAULT_HITS,
) -> DataFrame:
    """Return the most recent order documents matching the SQL predicate ``where``, with items."""
    recent_docs = search.recent_orders(
        _load_all_documents(spark, data_dir, documents_dir), where, size
    )
    if documents_dir:
        return recent_docs
    # Build the nested items only for the selected orders to avoid unnecessary work.
    return documents.with_items(recent_docs.drop("items"), read_shop(spark, data_dir))


def order_pages(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Paginate all order documents in a deterministic order, newest first."""
    return search.paginate_orders(
        _load_all_documents(spark, data_dir, documents_dir), page_size
    )


def order_kpis(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Compute order count, revenue and average order value across all documents."""
    return search.order_kpis(_load_all_documents(spark, data_dir, documents_dir))


def order_facets(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Return the top countries, order types and hours of the day by order count."""
    return search.order_facets(
        _load_all_documents(spark, data_dir, documents_dir), size
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Return the best-selling products per country, based on the documents' line items."""
    if documents_dir:
        sales = documents.aggregate_product_sales_from_documents(
            _open_document_table(spark, documents_dir).read()
        )
    else:
        sales = documents.aggregate_product_sales(read_shop(spark, data_dir))
    return search.top_products_by_country(sales, size)


def _initialize_and_validate(
    repo: OrderBook, shop: Shop, requests: DataFrame
) -> DataFrame:
    """Validate the requests and, if needed, concurrently seed the repository with shop orders."""
    validated_requests, _ = run_together(
        repo.spark,
        lambda: materialize(intake.validate_batch(requests, shop)),
        lambda: repo.open_with(shop, RUN_TIME),
    )
    return validated_requests


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "order_requests")
    return intake.validate_requests(requests, read_shop(spark, data_dir))


def _open_document_table(spark: SparkSession, documents_dir: str) -> DocumentTable:
    table = DocumentTable(spark, documents_dir)
    if not table.exists():
        raise FileNotFoundError(
            f"No sync job has stored order documents in {documents_dir}"
        )
    return table


def _load_all_documents(
    spark: SparkSession, data_dir: str, documents_dir: str | None
) -> DataFrame:
    """Read documents from ``documents_dir``, or build those ``order_full_sync`` would write."""
    if documents_dir:
        return _open_document_table(spark, documents_dir).read()
    return documents.order_documents(read_shop(spark, data_dir), RUN_TIME)


def _load_resynced_documents(
    spark: SparkSession, data_dir: str, shop: Shop, documents_dir: str | None
) -> DataFrame:
    """Read stored documents, or build them for the orders ``order_resync_upsert`` would sync."""
    if documents_dir:
        return _open_document_table(spark, documents_dir).read()
    orders_to_sync = sync.get_orders_to_sync(
        read_table(spark, data_dir, "order_calls")
    ).toDF("id", "called_at")
    is_in_scope = isnotnull("called_at") | (
        col("created_at") < timestamp_literal(BACKFILL_TIME)
    )
    in_scope_orders = (
        shop.table("shop_orders").join(orders_to_sync, "id", "left").filter(is_in_scope)
    )
    return documents.order_documents(
        shop.replacing(shop_orders=in_scope_orders), RUN_TIME
    )
