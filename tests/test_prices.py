from datetime import date, datetime

import pytest

from galeray.errors import InputError
from galeray.plans import ingest
from galeray.sources.schemas import PRICE_PAYLOADS
from tests.support import make_price_page, store, to_sorted_tuples

NOON = "2024-01-15T12:00:00Z"


def test_deduplicates_records_regardless_of_payload_shape_or_field_order(
    spark, tmp_path
):
    pages = [
        make_price_page(
            7,
            {
                "data": [{"startTime": NOON, "price": 61.5, "volume": None}],
                "metadata": {"page": 1},
            },
        ),
        make_price_page(3, [{"price": 61.5, "startTime": NOON}]),
        make_price_page(
            9, {"volume": [None, 4], "price": [61.5, 61.5], "startTime": [NOON, NOON]}
        ),
    ]
    store(tmp_path, PRICE_PAYLOADS, pages)
    noon = datetime(2024, 1, 15, 12)
    assert to_sorted_tuples(ingest.parse_price_ticks(spark, tmp_path)) == [
        (noon, 61.5, 3),
        (noon, 61.5, 9),
    ]


def test_drops_malformed_records_and_pages(spark, tmp_path):
    records = [
        {
            "startTime": None,
            "settlementDate": "2024-01-02",
            "price": None,
            "midPrice": "-3",
        },
        {"startTime": "pending", "settlementDate": "2024-01-03", "price": 1},
        {"startTime": NOON, "price": "n/a", "midPrice": 2},
        {"starttime": NOON, "price": 3},
    ]
    # These malformed pages are synthetic.
    malformed_pages = [
        make_price_page(2, {"startTime": [NOON, NOON], "price": [4]}),
        make_price_page(3, {"startTime": [NOON], "price": [5], "status": "ok"}),
        {
            **make_price_page(4, None),
            "payload": f'{{"data": [{{"startTime": "{NOON}", "price": 6}}, {{"sta',
        },
        {
            **make_price_page(5, None),
            "payload": f'[{{"startTime": "{NOON}", "price": 7}}',
        },
        make_price_page(6, {}),
        {"fetch_id": 7},
    ]
    store(tmp_path, PRICE_PAYLOADS, [make_price_page(1, records), *malformed_pages])
    assert to_sorted_tuples(ingest.parse_price_ticks(spark, tmp_path)) == [
        (datetime(2024, 1, 2), -3, 1)
    ]


def test_monthly_prices_use_utc_and_include_corrections(spark, tmp_path):
    ticks = [
        ("2024-02-01T00:30:00+01:00", 10),
        ("2024-02-01T00:30:00Z", 20),
        ("2024-02-01T00:30:00Z", -10),
        ("2025-01-01T00:00:00Z", 99),
    ]
    store(
        tmp_path,
        PRICE_PAYLOADS,
        [
            make_price_page(
                1, [{"startTime": time, "price": price} for time, price in ticks]
            )
        ]
        * 2,
    )
    assert to_sorted_tuples(ingest.build_monthly_prices(spark, tmp_path)) == [
        (date(2024, 1, 1), 10, 1),
        (date(2024, 2, 1), 5, 2),
    ]


@pytest.mark.parametrize(
    ("record", "role"),
    [({"when": NOON, "price": 1}, "time"), ({"date": NOON, "cost": 1}, "price")],
)
def test_feed_without_known_fields_raises(spark, tmp_path, record, role):
    store(tmp_path, PRICE_PAYLOADS, [make_price_page(1, [record])])
    with pytest.raises(InputError, match=f"has a {role} field"):
        ingest.build_monthly_prices(spark, tmp_path)


def test_valid_records_outside_date_range_return_empty_table(spark, tmp_path):
    store(
        tmp_path,
        PRICE_PAYLOADS,
        [make_price_page(1, [{"date": "2001-01-01", "price": 1}])],
    )
    assert ingest.build_monthly_prices(spark, tmp_path).count() == 0


def test_drops_page_with_trailing_text_after_json(spark, tmp_path):
    valid_page = make_price_page(1, [{"startTime": "2020-01-01", "price": 1}])
    # The malformed payload is synthetic.
    store(
        tmp_path,
        PRICE_PAYLOADS,
        [{"fetch_id": 0, "payload": valid_page["payload"] + ', "next": 2'}, valid_page],
    )
    assert to_sorted_tuples(
        ingest.parse_price_ticks(spark, tmp_path), "first_fetch_id"
    ) == [(1,)]
