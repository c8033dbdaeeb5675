"""Tests for publishing many small runs to a new partitioned table."""

import pytest
from galeray.sources.results import LISTING_TASKS_PER_CORE, PartitionedPredictionTable
from galeray.sources.schemas import FORECASTS
from galeray.sources.tables import create_small_table
from tests.fitting import counting_jobs
from tests.support import month


def forecasts(spark, scenarios):
    base_record = {
        "feature_spec": "Core/1",
        "subset": "",
        "date": month(3),
        "prediction": 0.5,
    }
    records = (
        {**base_record, "scenario": name, "model": model}
        for name in scenarios
        for model in ("Baseline", "X", "X")
    )
    return create_small_table(spark, records, FORECASTS.schema)


def test_partition_listing_task_count_is_capped(spark, tmp_path):
    max_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    table = PartitionedPredictionTable(spark, f"{tmp_path}/tree")
    table.publish(forecasts(spark, [f"run_{i}" for i in range(max_tasks + 40)]))
    with counting_jobs(spark) as job_ids:
        stored_df = table.read()
    stage_ids = (
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [
        max_tasks
    ]
    assert stored_df.count() == 3 * (max_tasks + 40)
