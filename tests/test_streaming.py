"""Each `catch_up` call starts a new streaming query, so every delivery also tests checkpoint recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from galeray.domain import STUDY_WINDOW
from galeray.plans import ingest, sql, streams
from galeray.sources.grids import LAND
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import (
    ASSET_REGISTER,
    FORECASTS,
    GENERATION_PAYLOADS,
    LAND_GRID,
    PRICE_PAYLOADS,
)
from galeray.sources.tables import create_small_table
from galeray.streaming import loads
from galeray.streaming.landing import LandingZone
from galeray.streaming.upsert import UpsertTable
from tests.support import (
    make_yield_response,
    make_df,
    index_by_key,
    make_price_page,
    make_plant_row,
    store,
    to_sorted_tuples,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a factory for functions that land records, run a streaming load and return its output table."""

    def make_deliver(table, build_load, **options):
        landing = LandingZone(spark, f"{tmp_path}/landing", table.schema)
        delivery_ids = iter(range(100))

        def deliver(*records):
            landing.deliver(
                f"delivery-{next(delivery_ids)}",
                create_small_table(spark, records, table.schema),
            )
            load = build_load(
                landing.stream(),
                output=OutputFolder(spark, tmp_path / "out"),
                **options,
            )
            load.catch_up()
            return load.read()

        return deliver

    return make_deliver


def test_only_valid_fetch_with_higher_id_replaces_asset_year(spark, tmp_path, feed):
    store(tmp_path, ASSET_REGISTER, [make_plant_row(1, "A"), make_plant_row(2, "B")])
    deliver = feed(
        GENERATION_PAYLOADS,
        loads.generation_load,
        assets=ingest.load_generation_assets(spark, tmp_path),
    )
    two_months = {"2020-01-01": 0.1, "2020-02-01": 0.2}
    one_month_fetch = make_yield_response(6, "A", 2020, {"2020-03-01": 0.3})

    def load_fetches(*fetches):
        return to_sorted_tuples(deliver(*fetches), "asset_id", "fetch_id")

    initial_rows = load_fetches(
        make_yield_response(4, "A", 2020, two_months),
        make_yield_response(5, "B", 2020, two_months),
    )
    assert initial_rows == [("A", 4)] * 2 + [("B", 5)] * 2
    assert load_fetches(
        one_month_fetch, make_yield_response(8, "B", 2020, {"1999-01-01": 0.1})
    ) == [("A", 6)]
    assert load_fetches(
        one_month_fetch,
        make_yield_response(7, "B", 2020, two_months),
        make_yield_response(9, "A", 2020, {}),
    ) == [("A", 6)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_deliveries.parquet")
    assert to_sorted_tuples(rejected_df, "fetch_id", "reason") == [(9, "no_data")]


def ticks(fetch_id, *times_and_prices):
    return make_price_page(
        fetch_id,
        [{"startTime": time, "price": price} for time, price in times_and_prices],
    )


def test_price_stream_deduplicates_across_restarts_and_accepts_late_ticks(feed):
    deliver = feed(PRICE_PAYLOADS, loads.price_load)
    deliver(ticks(1, ("2020-01-01", 10), ("2024-06-01", 50)))
    prices_df = deliver(ticks(2, ("2020-01-01", 10), ("2020-01-02", 20)))
    assert to_sorted_tuples(prices_df) == [
        (date(2020, 1, 1), 15, 2),
        (date(2024, 6, 1), 50, 1),
    ]


def test_watermark_evicts_old_state_and_drops_late_ticks(spark, tmp_path, feed):
    deliver = feed(PRICE_PAYLOADS, loads.price_load, max_delay="10 days")
    deliver(ticks(1, ("2020-01-01", 10), ("2020-01-02", 20), ("2020-06-15", 50)))
    prices_df = deliver(
        ticks(
            2,
            ("2020-01-01", 10),
            ("2020-01-03", 99),
            ("2020-06-15", 50),
            ("2020-06-10", 70),
        )
    )
    assert to_sorted_tuples(prices_df) == [
        (date(2020, 1, 1), 15, 2),
        (date(2020, 6, 1), 60, 2),
    ]
    checkpoint_path = f"{tmp_path}/out/checkpoints/prices_current"
    dedupe_operator = (
        spark.read.format("state-metadata")
        .load(checkpoint_path)
        .filter("operatorName = 'dedupe'")
        .first()
    )
    assert (
        spark.read.format("statestore")
        .option("operatorId", dedupe_operator.operatorId)
        .load(checkpoint_path)
        .count()
        == 2
    )


def test_bounded_state_tick_counts_never_exceed_batch_counts(spark, sample):
    batch_prices = index_by_key(ingest.build_monthly_prices(spark, sample), "date")
    stream_prices = index_by_key(
        streams.stream_prices_bounded_state(spark, sample, period=STUDY_WINDOW), "date"
    )
    assert all(
        row.ticks <= batch_prices[month_start].ticks
        for month_start, row in stream_prices.items()
    )
    assert sum(row.ticks for row in stream_prices.values()) > 0.9 * sum(
        row.ticks for row in batch_prices.values()
    )


def test_late_time_step_updates_monthly_aggregate(spark, feed):
    schema = "asset_id string, source_dataset string, selected_grid_lat double, selected_grid_lon double"
    selection_df = make_df(spark, schema, [("A", LAND, 1, 1), ("B", LAND, 1, 1)])
    deliver = feed(LAND_GRID, loads.weather_load, selection=selection_df)

    def make_grid_row(month, day, radiation):
        return {
            "valid_time": datetime(2020, month, day),
            "latitude": 1,
            "longitude": 1,
            "ssrd": radiation,
        }

    deliver(
        make_grid_row(1, 1, 10),
        make_grid_row(2, 1, 7),
        {**make_grid_row(1, 1, 99), "latitude": 2},
    )
    weather_df = deliver(make_grid_row(1, 15, 20), make_grid_row(1, 16, float("nan")))
    assert to_sorted_tuples(
        weather_df, "asset_id", "solar_radiation_j_m2", "source_rows"
    ) == [
        ("A", 7, 1),
        ("A", 15, 3),
        ("B", 7, 1),
        ("B", 15, 3),
    ]


def make_prediction_row(model, error):
    return {
        "scenario": "s",
        "model": model,
        "stage": "test",
        "generation_per_mw": 1,
        "prediction": 1 + error,
    }


def test_batch_replay_after_post_merge_failure_is_idempotent(feed, monkeypatch):
    deliver = feed(FORECASTS, loads.forecast_error_load)
    deliver(make_prediction_row("A", 1), make_prediction_row("B", 5))
    original_merge = UpsertTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        deliver(make_prediction_row("A", 3))
    assert to_sorted_tuples(
        deliver(make_prediction_row("A", 2)), "model", "n", "mae"
    ) == [("A", 3, 2), ("B", 1, 5)]


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def make_batch_df(*rows):
        return make_df(spark, "key string, value int, part int", rows)

    table = UpsertTable(
        spark,
        f"{tmp_path}/table",
        f"{tmp_path}/staging",
        make_batch_df().schema,
        ["key"],
        "part",
    )
    table.merge(make_batch_df(("a", 1, 0), ("b", 1, 0), ("c", 1, 1)), 0)
    untouched_files = sorted((tmp_path / "table" / "part=1").iterdir())
    original_write = DataFrameWriter.parquet

    def truncate_partition_then_fail(writer, path, *args):
        if path != table.path:
            return original_write(writer, path, *args)
        original_write(
            make_batch_df().drop("part").write, f"{path}/part=0", "overwrite"
        )
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(DataFrameWriter, "parquet", truncate_partition_then_fail)
        table.merge(make_batch_df(("a", 2, 0)), 1)
    table.merge(make_batch_df(("a", 2, 0)), 1)
    assert to_sorted_tuples(table.read()) == [("a", 2, 0), ("b", 1, 0), ("c", 1, 1)]
    assert sorted((tmp_path / "table" / "part=1").iterdir()) == untouched_files


def test_single_asset_batch_is_append_only_and_snapshots_preserve_results(
    spark, tmp_path, feed
):
    store(tmp_path, ASSET_REGISTER, [make_plant_row(1, "A"), make_plant_row(2, "B")])
    assets_df = ingest.load_generation_assets(spark, tmp_path)
    deliver = feed(
        GENERATION_PAYLOADS,
        loads.generation_load,
        assets=assets_df,
        batches_per_snapshot=3,
    )
    table_path = tmp_path / "out" / "generation_current"
    power = {"2020-01-01": 0.1}

    def get_file_mtimes():
        return {
            (path, path.stat().st_mtime_ns) for path in table_path.rglob("*.parquet")
        }

    deliver(
        make_yield_response(1, "A", 2020, power),
        make_yield_response(2, "B", 2020, power),
    )
    initial_mtimes = get_file_mtimes()
    deliver(make_yield_response(5, "A", 2020, power))
    assert initial_mtimes < get_file_mtimes()
    assert to_sorted_tuples(
        spark.read.parquet(f"{table_path}/batch-1").select("asset_id").distinct()
    ) == [("A",)]

    deliver(make_yield_response(5, "A", 2020, power))
    current_df = deliver(
        make_yield_response(3, "A", 2020, power),
        make_yield_response(4, "B", 2020, power),
    )
    assert to_sorted_tuples(current_df, "asset_id", "fetch_id") == [("A", 5), ("B", 4)]
    assert {path.split("/")[-2] for path in current_df.inputFiles()} == {
        "snapshot-2",
        "batch-3",
    }


def test_table_directory_is_streamed_in_place_with_rocksdb_state_and_no_end_date(
    spark, tmp_path
):
    def append_and_stream(*pages):
        create_small_table(spark, pages, PRICE_PAYLOADS.schema).write.parquet(
            f"{tmp_path}/price_payloads.parquet", "append"
        )
        return to_sorted_tuples(
            streams.stream_prices_bounded_state(spark, tmp_path, tmp_path / "out")
        )

    assert append_and_stream(ticks(1, ("2031-01-01", 10))) == [
        (date(2031, 1, 1), 10, 1)
    ]
    assert append_and_stream(ticks(2, ("2031-01-01", 10), ("2031-01-02", 20))) == [
        (date(2031, 1, 1), 15, 2)
    ]
    assert not (tmp_path / "out" / "landing").exists()
    assert (
        "RocksDB"
        in (
            tmp_path / "out" / "checkpoints" / "prices_current" / "offsets" / "0"
        ).read_text()
    )
