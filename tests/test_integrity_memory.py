"""Memory tests for the integrity check on tables that exceed the per-task key limit."""

from marketloom.operators import integrity
from tests.builders import make_shop
from tests.comparison import collect_sorted_rows, collect_task_metrics


def test_peak_task_memory_is_bounded_for_large_table(spark, monkeypatch):
    monkeypatch.setattr(integrity, "TASK_KEYS", 50_000, raising=False)
    countries_df = spark.range(0, 900_000, 1, 1).selectExpr(
        "case when id % 3 = 0 then 0 when id = 7 then 8 else id end as id",
        "string(if(id = 10, 11, id)) as country_name",
        "timestamp '2024-01-01' as created_at",
    )
    shop = make_shop(spark).replacing(countries=countries_df)
    violations = []
    task_metrics = collect_task_metrics(
        spark,
        lambda: violations.extend(
            collect_sorted_rows(integrity.find_integrity_violations(shop))
        ),
    )
    assert violations == [
        ("countries", 0, "duplicate_id"),
        ("countries", 8, "duplicate_id"),
        ("countries", 10, "duplicate_name"),
        ("countries", 11, "duplicate_name"),
    ]
    assert max(metrics["Peak Execution Memory"] for metrics in task_metrics) < 40 << 20
