"""The five shop tables, stored in one folder with support for upserts and lookups by key."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.key_batch import KeyBatch
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.reverse_index import ReverseIndex
from marketloom.sources.schemas import INPUT_TABLES, SHOP_TABLES
from marketloom.sources.tables import Shop, read_shop
from marketloom.workspace import materialize, run_together

# Stored orders also record their origin and, if there is one, the source request.
ORDER_SCHEMA = f"{INPUT_TABLES['shop_orders']}, origin string, request_id bigint"

# Listed in overwrite order, so a new store becomes visible only after its country and products.
CATALOG_TABLES = ("countries", "products", "stores")

# Composite key that identifies a row across all catalog tables.
CATALOG_KEY = ("table_name", "id")


class StoredShop:
    """Keyed ``tables`` named as in ``SHOP_TABLES``. Lines are keyed by order, the rest by id."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.orders = KeyedTable(spark, f"{folder}/orders", ORDER_SCHEMA, ["id"])
        self.lines = KeyedTable(
            spark, f"{folder}/lines", INPUT_TABLES["order_items"], ["order_id"]
        )
        self.tables = {"shop_orders": self.orders, "order_items": self.lines}
        for name in CATALOG_TABLES:
            self.tables[name] = KeyedTable(
                spark, f"{folder}/{name}", INPUT_TABLES[name], ["id"]
            )

    def create_if_absent(self, shop: Shop, *names: str) -> None:
        """Copy the named tables from ``shop`` (default: all five), skipping any already stored."""

        def copy_table(name: str) -> None:
            df = shop.table(name).selectExpr(
                "*", "'kept' origin", "bigint(null) request_id"
            )
            self.tables[name].create_if_absent(df)

        run_together(
            self.spark, *(partial(copy_table, name) for name in names or SHOP_TABLES)
        )

    def replace_catalog(self, shop: Shop) -> None:
        """Overwrite the catalog from ``shop``. Readers see each old table until it is replaced."""
        for name in CATALOG_TABLES:
            self.tables[name].replace(shop.table(name))

    def over(self, fallback: Shop) -> Shop:
        """Return a shop that reads the stored tables and uses ``fallback`` for missing ones."""
        return _KeyedShop(
            {name: t for name, t in self.tables.items() if t.exists()}, fallback
        )

    def index_references(self) -> None:
        """Refresh the indexes used by ``orders_naming``. The first call does a full scan."""
        run_together(self.spark, self._by_store.catch_up, self._by_product.catch_up)

    def orders_naming(self, keys: DataFrame, catalog: Shop) -> KeyBatch:
        """Return the ids of stored orders that reference a store, country or product in ``keys``.

        ``keys`` identifies catalog rows by ``CATALOG_KEY``. The result may also include orders
        that referenced one of those rows only in an earlier version.
        """
        ids = {
            name: keys.filter(keys.table_name == name).select("id")
            for name in CATALOG_TABLES
        }
        country_stores = catalog.stores().join(
            ids["countries"].toDF("country_id"), "country_id", "semi"
        )
        store_ids = ids["stores"].union(country_stores.select("store_id"))
        store_orders, product_orders = run_together(
            self.spark,
            lambda: self._by_store.keys_with(KeyBatch(store_ids, "id")),
            lambda: self._by_product.keys_with(KeyBatch(ids["products"], "id")),
        )
        return KeyBatch(
            materialize(product_orders.union(store_orders).distinct()), "order_id"
        )

    @cached_property
    def _by_store(self) -> ReverseIndex:
        return ReverseIndex(self.orders, "store_id", f"{self.folder}/store_index")

    @cached_property
    def _by_product(self) -> ReverseIndex:
        return ReverseIndex(self.lines, "product_id", f"{self.folder}/product_index")


class _KeyedShop(Shop):
    def __init__(self, stored: dict[str, KeyedTable], fallback: Shop) -> None:
        super().__init__(
            lambda name: stored[name].read() if name in stored else fallback.table(name)
        )
        self._stored, self._others = stored, fallback

    def rows_with(self, name: str, keys: KeyBatch) -> DataFrame:
        if name in self._stored:
            return self._stored[name].rows_with(keys)
        return self._others.rows_with(name, keys)


def read_current_shop(spark: SparkSession, data_dir: str, shop_dir: str | None) -> Shop:
    """Read the current tables from ``shop_dir``, falling back to ``data_dir`` for missing ones."""
    shop = read_shop(spark, data_dir)
    if not shop_dir:
        return shop
    stored_shop = StoredShop(spark, shop_dir)
    if not any(table.exists() for table in stored_shop.tables.values()):
        raise FileNotFoundError(f"No shop table is stored in {shop_dir}")
    return stored_shop.over(shop)
