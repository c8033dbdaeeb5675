import gzip
import math
from datetime import date
from types import SimpleNamespace

import pytest

from galeray.errors import MissingTableError
from galeray.session import run_concurrently
from galeray.sources import workspace
from galeray.sources.csv import LINE_END, read_csv
from galeray.sources.output import Export, OutputFolder
from galeray.sources.results import PartitionedPredictionTable
from galeray.sources.schemas import FORECASTS, Table
from galeray.sources.tables import create_small_table
from tests.support import make_df, store, to_sorted_tuples

EDGE_CASE_TEXTS = [
    *('a,"b"', '""', "back\\slash\\", '\\"'),
    *(" padded\t", "two\nlines", "crlf\r\nand\rcr"),
    *("Ølsund", "#x", "null"),
]


def test_large_table_is_exported_as_gzipped_csv_with_identical_content(
    spark, tmp_path, monkeypatch
):
    rows = [
        (number, text, number / 7) for number, text in enumerate(EDGE_CASE_TEXTS * 100)
    ]
    output = OutputFolder(spark, tmp_path)
    stored_df = output.write(
        "table", make_df(spark, "number int, text string, value double", rows)
    )
    output.export_all([Export("small", "table", ["number"])])
    monkeypatch.setattr("galeray.sources.output.PLAIN_EXPORT_BYTES", 100)
    output.export_all([Export("large", "table", ["number"])])

    plain_parts = [
        part.read_bytes() for part in sorted(tmp_path.glob("small.csv/*.csv"))
    ]
    gzipped_parts = [
        part.read_bytes() for part in sorted(tmp_path.glob("large.csv/*.csv.gz"))
    ]
    assert list(map(gzip.decompress, gzipped_parts)) == plain_parts
    assert 2 * sum(map(len, gzipped_parts)) < sum(map(len, plain_parts))
    assert (
        to_sorted_tuples(
            read_csv(
                spark,
                output.csv_path("large"),
                Table("large", dict(stored_df.dtypes)),
                LINE_END,
            )
        )
        == rows
    )


def predictions(spark, *runs):
    records = [
        {"scenario": name, "feature_spec": "1", "subset": "", "model": model}
        for name, model in runs
    ]
    return create_small_table(spark, records, FORECASTS.schema)


def test_edge_case_scenario_names_round_trip_through_publish_and_replace(
    spark, tmp_path
):
    names = [
        "007",
        "7",
        "Main",
        "main",
        "a/b",
        "..",
        "x=1 & y+2",
        "100%",
        "Ø~*?[",
        "_hidden",
        "2020-01-01",
        "",
    ]
    names += ["é" * 300, "__HIVE_DEFAULT_PARTITION__", "main\n"]
    table = PartitionedPredictionTable(spark, f"{tmp_path}/tree")
    table.publish(predictions(spark, *((name, "Old") for name in names)))
    assert to_sorted_tuples(
        table.read(), "scenario", "feature_spec", "subset"
    ) == sorted((name, "1", "") for name in names)
    for name in names:
        table.replace_scenario(name, predictions(spark, (name, "New")))
        assert to_sorted_tuples(table.read([name]), "scenario") == [(name,)]
    assert to_sorted_tuples(table.read(), "scenario", "model") == sorted(
        (name, "New") for name in names
    )


def test_rerun_fully_overwrites_its_scenario_and_preserves_others(spark, tmp_path):
    table = PartitionedPredictionTable(spark, f"{tmp_path}/tree")
    table.publish(
        predictions(
            spark,
            ("a", "Baseline_X"),
            ("a", "Ensemble_X"),
            ("b", "Baseline_Ensemble"),
            ("c", "Old"),
        )
    )
    table.replace_scenario("a", predictions(spark, ("a", "Ridge"), ("b", "NotThisRun")))
    table.publish(predictions(spark, ("c", "New")))
    assert to_sorted_tuples(table.read(), "scenario", "model", "kind") == [
        ("a", "Ridge", "model"),
        ("b", "Baseline_Ensemble", "baseline"),
        ("c", "New", "model"),
    ]


def test_reading_scenario_without_predictions_raises(spark, tmp_path):
    table = PartitionedPredictionTable(spark, f"{tmp_path}/tree")
    table.publish(predictions(spark, ("a", "Ridge")))
    table.replace_scenario("empty", predictions(spark))
    assert to_sorted_tuples(table.read(), "scenario") == [("a",)]
    for name in ("never", "empty"):
        with pytest.raises(MissingTableError, match=name):
            table.read(["a", name])


def test_reading_incomplete_table_raises(spark, tmp_path):
    (tmp_path / "half.parquet").mkdir()
    with pytest.raises(MissingTableError, match="no finished table half"):
        OutputFolder(spark, tmp_path).read("half")


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path).export_csv("prices", spark.range(1))
    assert (tmp_path / "prices.csv").read_text() == "kept"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in workspace.stage_as_parquet(spark.range(3), "numbers").inputFiles()
    )
    assert OutputFolder(spark).root.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(fake_spark)


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2]
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
