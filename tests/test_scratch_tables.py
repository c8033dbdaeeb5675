from pathlib import Path

import pytest

from galeray.sources.workspace import (
    scratch_tables,
    get_checkpoint_folder,
    stage_as_parquet,
)


def list_scratch_tables(spark):
    return {path.name for path in Path(get_checkpoint_folder(spark)).iterdir()}


def test_context_exit_deletes_scratch_tables_and_keeps_staged_tables(spark):
    tables_before = list_scratch_tables(spark)
    with scratch_tables(spark) as stage:
        result_df = stage_as_parquet(
            stage(spark.range(5), "step").union(stage(spark.range(2), "step")), "result"
        )
    assert [
        name.split("-")[0] for name in list_scratch_tables(spark) ^ tables_before
    ] == ["result"]
    assert result_df.count() == 7


def test_scratch_tables_are_deleted_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(RuntimeError), scratch_tables(spark) as stage:
        stage(spark.range(5), "step")
        raise RuntimeError
    assert list_scratch_tables(spark) == tables_before
