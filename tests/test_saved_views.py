import pytest
from pyspark.errors import AnalysisException

from marketloom.operators.sales_views import VIEWS, SavedViews
from marketloom.plans import orders, orders_sql, sales, sales_sql, upkeep
from tests.builders import failing_write, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import EDGE_CASE_TABLES

REFERENCE_SQL = {
    "v_gmv_by_country": sales_sql.COUNTRY_SUMMARY,
    "v_store_performance": sales_sql.STORE_PERFORMANCE,
    "v_monthly_trends": sales_sql.MONTHLY_TRENDS,
}


def test_registered_views_reflect_accepted_orders_and_price_changes(
    spark, odd_dir, tmp_path
):
    shop_dir = f"{tmp_path}/the shop"
    upkeep.shop_store_job(spark, odd_dir, shop_dir)
    SavedViews(spark, shop_dir).save()
    new_session = spark.newSession()
    assert SavedViews(new_session, shop_dir).open() == sorted(VIEWS)
    store_performance_df = new_session.sql("select * from v_store_performance")
    assert_same_rows(
        store_performance_df, run_sql(odd_dir, sales_sql.STORE_PERFORMANCE)
    )

    orders.order_intake_job(spark, odd_dir, shop_dir)
    products = [
        (product_id, slug, "3.00", store_id)
        for product_id, slug, _, store_id in EDGE_CASE_TABLES["products"]
    ]
    repriced_dir = write_tables(
        tmp_path / "repriced", **{**EDGE_CASE_TABLES, "products": products}
    )
    upkeep.shop_store_job(spark, repriced_dir, shop_dir)
    for name, statement in REFERENCE_SQL.items():
        expected = run_sql(repriced_dir, orders_sql.after_intake_sql(statement))
        assert_same_rows(new_session.sql(f"select * from {name}"), expected)


def test_stored_views_job_recovers_from_write_failure(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    with failing_write("readings_after"):
        sales.stored_views_job(spark, odd_dir, out_dir)
    view_results_df = sales.stored_views_job(spark, odd_dir, out_dir)
    assert_same_rows(
        view_results_df, run_sql(odd_dir, orders_sql.VIEW_READINGS_AROUND_INTAKE)
    )

    views = SavedViews(spark, out_dir)
    views.save(
        {"v_origins": "select origin, count(*) as n from shop_orders group by origin"}
    )
    with pytest.raises(AnalysisException):
        views.save({"v_broken": "select nothing from stores"})
    origins_df = sales.query_saved_views(
        spark.newSession(), out_dir, "select * from v_origins"
    )
    assert collect_sorted_rows(origins_df) == [
        ("inserted", 3),
        ("kept", 13),
        ("replaced", 2),
    ]


def test_missing_saved_views_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sales.query_saved_views(spark, str(tmp_path))
