"""Nightly pipeline that runs the main jobs in sequence and can resume after an interruption."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans import cohorts, orders, sales, segmentation, upkeep
from marketloom.sources.keyed_table import KeyedTable
from marketloom.workspace import resolve_output_folder

log = logging.getLogger(__name__)

STAGE_RECORD = "stage_no int, job string, output_rows bigint"


def full_analytics_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the layout, views, cohort, order sync and segmentation jobs in sequence.

    Each job's output folder is named after it. Downstream jobs read the optimized layouts, except
    for the views, which must reflect the live tables. Completed stages are checkpointed in
    ``run_record``, and the first failure aborts the run. Rerunning with the same ``out_dir`` skips
    completed stages, so use a new ``out_dir`` for new data.
    """
    folder = resolve_output_folder(spark, out_dir, "full-run")
    layout_dir = f"{folder}/shop_layout_job"
    stages = {
        "shop_layout_job": _run_layout_job,
        "reporting_views_job": _run_reporting_views_job,
        "cohort_analysis_job": partial(
            cohorts.cohort_analysis_job, layout_dir=layout_dir
        ),
        "order_full_sync": partial(orders.order_full_sync, layout_dir=layout_dir),
        "user_segmentation_job": partial(
            segmentation.user_segmentation_job, layout_dir=layout_dir
        ),
    }
    checkpoint_table = KeyedTable(
        spark, f"{folder}/run_record", STAGE_RECORD, ["stage_no"]
    )
    completed_jobs = {stage.job for stage in checkpoint_table.read().collect()}
    if "reporting_views_job" in completed_jobs:
        # Temporary views are session-scoped, so a resumed run must recreate them.
        sales.publish_views(spark, data_dir)
    for stage_no, (job_name, run_job) in enumerate(stages.items(), 1):
        if job_name in completed_jobs:
            log.info("Skipping %s, which an earlier start finished", job_name)
            continue
        row_count = run_job(spark, data_dir, f"{folder}/{job_name}").count()
        checkpoint_sql = "select ? as stage_no, ? as job, ? as output_rows"
        checkpoint_table.upsert(
            spark.sql(checkpoint_sql, args=[stage_no, job_name, row_count])
        )
        log.info("Finished %s with %d rows", job_name, row_count)
    return checkpoint_table.read().orderBy("stage_no")


def _run_layout_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    upkeep.session_layout_job(spark, data_dir, out_dir)
    return upkeep.shop_layout_job(spark, data_dir, out_dir)


def _run_reporting_views_job(
    spark: SparkSession, data_dir: str, _out_dir: str
) -> DataFrame:
    return sales.reporting_views_job(spark, data_dir)
