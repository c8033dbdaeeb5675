import json
from datetime import date
from pathlib import Path

import pytest

from galeray.errors import InputError
from galeray.plans import ingest
from galeray.sources.output import OutputFolder
from galeray.sources.schemas import (
    ASSET_REGISTER,
    GENERATION_PAYLOADS,
    GENERATION_PROGRESS,
)
from tests.support import (
    assert_same_rows,
    make_yield_response,
    index_by_key,
    make_plant_row,
    store,
    to_sorted_tuples,
)


def document(*entries):
    return json.dumps(
        {
            "data": {
                f"2020-{index + 1:02d}-01": entry for index, entry in enumerate(entries)
            }
        }
    )


def test_validates_payloads_and_detects_output_field(spark, tmp_path):
    # The malformed payloads are synthetic test data.
    cases = [
        (document({"power": 1}, {"OUTPUT": None}), ("ok", "output", 2)),
        (
            document({"Yield": "0.5", "unit": "kW", "local_time": 7}, {"yield": None}),
            ("ok", "yield", 2),
        ),
        (document({"a": 1, "b": 1}, {"b": "n/a"}, {}), ("ok", "a", 3)),
        (document({"east": 1, "west": 2}), ("no_output_field", None, 1)),
        (document({"a": None, "flag": True}), ("no_output_field", None, 1)),
        (document({}), ("no_output_field", None, 1)),
        ('{"data": {}}', ("no_data", None, 0)),
        ('{"data": [{"power": 1}]}', ("no_data", None, 0)),
        ('{"data": "none"}', ("no_data", None, 0)),
        ('{"Data": {"2020-01-01": {"power": 1}}}', ("no_data", None, 0)),
        (document({"power": 1})[:-1], ("unreadable", None, 0)),
        (document({"power": 1}) + " trailing", ("unreadable", None, 0)),
        (f"[{document({'power': 1})}]", ("unreadable", None, 0)),
        ("", ("unreadable", None, 0)),
        (None, ("unreadable", None, 0)),
    ]
    rows = [
        {"fetch_id": index, "year": 2020, "payload": payload}
        for index, (payload, _) in enumerate(cases)
    ]
    store(tmp_path, GENERATION_PAYLOADS, rows * 2)
    actual = to_sorted_tuples(ingest.check_generation_payloads(spark, tmp_path))
    assert actual == [(index, *expected) for index, (_, expected) in enumerate(cases)]


def test_missing_output_value_does_not_fall_back_to_other_fields(spark, tmp_path):
    data = {
        "2019-12-31T23:00": {"Electricity": " 0.5 "},
        "2020-01-01": {"power": 0.9},
        "2020-02-01": {"electricity": "NaN"},
        "total": {"electricity": 3},
    }
    store(
        tmp_path,
        GENERATION_PAYLOADS,
        [{"fetch_id": 1, "year": 2020, "payload": json.dumps({"data": data})}],
    )
    assert to_sorted_tuples(
        ingest.parse_generation_payloads(spark, tmp_path),
        "date",
        "asset_id",
        "mean_power",
    ) == [
        (date(2019, 12, 1), None, 0.5),
        (date(2020, 1, 1), None, None),
        (date(2020, 2, 1), None, None),
    ]


@pytest.fixture
def landed(tmp_path):
    store(
        tmp_path,
        ASSET_REGISTER,
        [
            make_plant_row(1, "A", capacity_mw="40", ownership_pct="50%"),
            make_plant_row(2, "B"),
        ],
    )
    fetches = [
        make_yield_response(1, "A", 2020, {"2020-01-01": 0.9, "2020-02-01": 0.9}),
        *[make_yield_response(2, " A", 2020, {"2020-02-01": 0.25})] * 2,
        {**make_yield_response(3, "A", 2020, {}), "payload": '{"error": 500}'},
        make_yield_response(4, "A", 2021, {"2021-02-01": 0.25}),
        make_yield_response(
            5, "B", 2018, {"2017-12-01": 0.1, "2018-01-01": 0.1, "2018-01-02": None}
        ),
        make_yield_response(6, "stranger", 2020, {"2020-01-01": 0.1}),
    ]
    store(tmp_path, GENERATION_PAYLOADS, fetches)
    return tmp_path


def test_latest_valid_fetch_is_scaled_by_hours_capacity_and_ownership(spark, landed):
    rows_by_time_key = index_by_key(
        ingest.build_generation(spark, landed, landed / "out"), "time_key"
    )
    assert {key: row.fetch_id for key, row in rows_by_time_key.items()} == {
        "2020-02-01": 2,
        "2021-02-01": 4,
        "2018-01-01": 5,
        "2018-01-02": 5,
    }
    assert rows_by_time_key["2020-02-01"].generation_mwh_per_mw == pytest.approx(0.174)
    assert rows_by_time_key["2021-02-01"].generation_mwh_per_mw == pytest.approx(0.168)
    assert rows_by_time_key["2020-02-01"].generation_mwh_est_owned == pytest.approx(
        3.48
    )
    assert rows_by_time_key["2018-01-02"].generation_mwh_est is None

    output = OutputFolder(spark, landed / "out")
    assert to_sorted_tuples(
        output.read(ingest.REJECTED_TABLE), "fetch_id", "reason"
    ) == [(3, "no_data")]
    assert to_sorted_tuples(output.read(ingest.COMPLETED_ASSETS_TABLE)) == [
        ("A", 2),
        ("B", 2),
    ]
    assert ingest.pending_assets(spark, landed, built_in=output.root).isEmpty()


def test_strict_mode_fails_before_writing_generation(spark, landed):
    with pytest.raises(InputError, match=r"fetch 3 is unusable \(no_data\)"):
        ingest.build_generation(spark, landed, landed / "out", strict=True)
    assert not OutputFolder(spark, landed / "out").has("generation_monthly")


def test_resume_without_checkpoint_runs_full_load(spark, landed):
    assert (
        to_sorted_tuples(ingest.resume_generation(spark, landed), "origin")
        == [("loaded",)] * 4
    )


def test_resume_is_idempotent(spark, landed):
    checkpoint_row = {
        "asset_id": "A ",
        "date": date(2019, 5, 1),
        "generation_mwh_per_mw": float("nan"),
    }
    store(
        landed,
        GENERATION_PROGRESS,
        [
            checkpoint_row,
            checkpoint_row,
            {**checkpoint_row, "asset_id": "gone", "date": date(2010, 1, 1)},
        ],
    )
    original_bytes = (landed / "generation_progress.parquet").read_bytes()

    first_run = ingest.resume_generation(spark, landed, landed / "out").toArrow()
    assert sorted(
        zip(*first_run.select(["asset_id", "origin"]).to_pydict().values(), strict=True)
    ) == [
        *[("A", "checkpoint")] * 2,
        *[("B", "loaded")] * 2,
    ]
    second_run = ingest.resume_generation(spark, landed, landed / "out")
    assert to_sorted_tuples(second_run, "origin") == [("checkpoint",)] * 4
    assert_same_rows(second_run.drop("origin"), first_run.drop_columns("origin"))
    assert (landed / "generation_progress.parquet").read_bytes() == original_bytes


def test_resume_ignores_partially_written_checkpoint_segment(spark, landed):
    partial_segment_dir = Path(landed, "out", ingest.CHECKPOINT_FOLDER, "run-stopped")
    partial_segment_dir.mkdir(parents=True)
    store(
        partial_segment_dir,
        GENERATION_PROGRESS,
        [{"asset_id": "B", "date": date(2018, 1, 1)}],
    )
    assert (
        to_sorted_tuples(
            ingest.resume_generation(spark, landed, landed / "out"), "origin"
        )
        == [("loaded",)] * 4
    )


def test_payload_with_trailing_text_is_unreadable_and_does_not_supersede_valid_fetch(
    spark, tmp_path
):
    valid_fetch, malformed_fetch = (
        make_yield_response(fetch_id, "A", 2020, {"2020-01-01": 0.1})
        for fetch_id in (1, 2)
    )
    # This corruption is synthetic test data.
    malformed_fetch["payload"] += ', "metadata": {"a": 1}'
    store(tmp_path, ASSET_REGISTER, [make_plant_row(1, "A")])
    store(tmp_path, GENERATION_PAYLOADS, [valid_fetch, malformed_fetch])
    status_df = ingest.check_generation_payloads(spark, tmp_path)
    assert to_sorted_tuples(status_df, "fetch_id", "status") == [
        (1, "ok"),
        (2, "unreadable"),
    ]
    assert to_sorted_tuples(
        ingest.load_generation_rows(spark, tmp_path), "fetch_id"
    ) == [(1,)]


def test_resume_reuses_assets_completed_by_previous_build(spark, tmp_path):
    store(tmp_path, ASSET_REGISTER, [make_plant_row(1, "A"), make_plant_row(2, "B")])
    store(
        tmp_path,
        GENERATION_PAYLOADS,
        [make_yield_response(1, "A", 2020, {"2020-01-01": 0.1})],
    )
    ingest.build_generation(spark, tmp_path, tmp_path / "out")
    store(
        tmp_path,
        GENERATION_PAYLOADS,
        [
            make_yield_response(fetch_id, asset_id, 2020, {"2020-02-01": 0.2})
            for fetch_id, asset_id in enumerate("AB", 2)
        ],
    )
    for origin in ("loaded", "checkpoint"):
        actual = to_sorted_tuples(
            ingest.resume_generation(spark, tmp_path, tmp_path / "out"),
            "asset_id",
            "date",
            "origin",
        )
        assert actual == [
            ("A", date(2020, 1, 1), "checkpoint"),
            ("B", date(2020, 2, 1), origin),
        ]
