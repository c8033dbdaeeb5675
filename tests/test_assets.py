from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from galeray.errors import MissingColumnsError, MissingTableError
from galeray.operators import assets
from galeray.plans import ingest
from galeray.sources.schemas import ASSET_REGISTER, GENERATION_PROGRESS
from tests.support import make_df, index_by_key, make_plant_row, store, to_sorted_tuples


def test_deduplication_keeps_first_row_per_asset_id_even_if_invalid(spark, tmp_path):
    rows = [
        make_plant_row(5, "A"),
        make_plant_row(2, " A\t", capacity_mw="n/a"),
        make_plant_row(3, "a"),
        make_plant_row(1, "  "),
        make_plant_row(4, None),
    ]
    store(tmp_path, ASSET_REGISTER, rows)
    assets_df = ingest.register_assets(spark, tmp_path)
    actual = to_sorted_tuples(
        assets_df, "asset_id", "line_id", "line_count", "capacity_mw"
    )
    assert actual == [("A", 2, 2, None), ("a", 3, 1, 10)]


def test_generation_assets_require_exact_technology_and_default_to_full_ownership(
    spark, tmp_path
):
    rows = [
        make_plant_row(1, "part", ownership_pct="33.5%"),
        make_plant_row(2, "unknown", ownership_pct="tbc", capacity_mw="-1"),
        make_plant_row(3, "none", ownership_pct="0%"),
        make_plant_row(4, "capitalised", technology="Solar"),
        make_plant_row(5, "nowhere", latitude="NaN"),
    ]
    store(tmp_path, ASSET_REGISTER, rows)
    eligible_df = ingest.load_generation_assets(spark, tmp_path)
    assert to_sorted_tuples(eligible_df, "asset_id", "ownership_fraction") == [
        ("none", 0),
        ("part", 0.335),
        ("unknown", 1),
    ]


def test_reads_register_from_spreadsheet_csv_export(spark, tmp_path):
    lines = [
        "﻿asset_id,asset_name,technology,latitude,longitude,capacity_mw,start_of_operations,,Unnamed: 8",
        'A,"Fell, ""North""\nside",solar,55.5,-1,12,5/3/2015,x,y',
        ",,,,,,,,",
        "A,Again,solar,0,0,1,,,",
        "B,Øst,onshore_wind,56,2,30,,,",
    ]
    (tmp_path / "asset_register.csv").write_bytes("\r\n".join(lines).encode())
    assets_by_id = index_by_key(ingest.register_assets(spark, tmp_path), "asset_id")
    assert assets_by_id["A"].asset_name == 'Fell, "North"\nside'
    assert (assets_by_id["A"].line_count, assets_by_id["A"].start_of_operations) == (
        2,
        date(2015, 3, 5),
    )
    assert (
        assets_by_id["B"].asset_name,
        assets_by_id["B"].line_id,
        assets_by_id["B"].country,
    ) == ("Øst", 4, None)
    assert to_sorted_tuples(
        ingest.load_generation_assets(spark, tmp_path), "ownership_fraction"
    ) == [(1,), (1,)]


def test_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "asset_register.csv").write_text(
        "asset_id,asset_name,latitude,longitude\nA,a,1,2\n"
    )
    with pytest.raises(MissingColumnsError, match="technology, capacity_mw"):
        ingest.register_assets(spark, tmp_path)


def test_error_names_missing_register_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="asset_register"):
        ingest.register_assets(spark, tmp_path)


def test_single_checkpoint_row_marks_asset_complete(spark, tmp_path):
    store(tmp_path, ASSET_REGISTER, [make_plant_row(1, "A"), make_plant_row(2, "B")])
    assert to_sorted_tuples(ingest.pending_assets(spark, tmp_path), "asset_id") == [
        ("A",),
        ("B",),
    ]
    store(
        tmp_path,
        GENERATION_PROGRESS,
        [
            {"asset_id": asset_id, "date": date(2001, 1, 1)}
            for asset_id in (" A ", "b", "C")
        ],
    )
    assert to_sorted_tuples(ingest.pending_assets(spark, tmp_path), "asset_id") == [
        ("B",)
    ]


def test_detects_percent_columns_from_values(spark):
    values = ["50%", "25", " NaN ", None, "%", "tbc"]
    df = make_df(
        spark,
        "line_id int, `stake.now` string, share_pct string",
        [(i, x, "7") for i, x in enumerate(values)],
    )
    assert to_sorted_tuples(
        assets.parse_percent_cells(df), "line_id", "column_name", "fraction", "status"
    ) == [
        (0, "stake.now", 0.5, "ok"),
        (1, "stake.now", 0.25, "ok"),
        (2, "stake.now", None, "missing"),
        (3, "stake.now", None, "missing"),
        (4, "stake.now", None, "missing"),
        (5, "stake.now", None, "invalid"),
    ]
    assert assets.parse_percent_cells(df.select("line_id", "share_pct")).count() == 0


def test_convert_percent_columns_raises_on_invalid_values(spark):
    valid_df = make_df(spark, "stake string, name string", [("50%", "a"), ("", "b")])
    assert to_sorted_tuples(assets.convert_percent_columns(valid_df)) == [
        (None, "b"),
        (0.5, "a"),
    ]
    with pytest.raises(SparkRuntimeException, match="stake holds no percentage: tbc"):
        assets.convert_percent_columns(
            make_df(spark, "stake string", [("50%",), ("tbc",)])
        ).collect()
