import numpy as np
import pyarrow as pa
import pytest

from galeray.llm.parcels import PAYLOAD_SCHEMA, ShuffleRouter, deserialize_payloads


def make_routed_records(router, seed):
    keys = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, 2000)
    return pa.table({"stop": router.stops_of(keys), "key": keys})


@pytest.mark.parametrize("fan_out", [4, 8, 64])
def test_routes_every_record_to_its_partition_within_fan_out_limit(spark, fan_out):
    router = ShuffleRouter(64, fan_out)
    input_tables = [
        make_routed_records(router, sender_id) for sender_id in range(router.stops)
    ]
    sent_payloads = pa.concat_tables(map(router.pack, input_tables))
    received_payloads = router.delivered(
        spark.createDataFrame(sent_payloads.combine_chunks(), PAYLOAD_SCHEMA)
    ).toArrow()
    assert (
        max(len(sent_payloads), len(received_payloads)) <= len(input_tables) * fan_out
    )
    for partition_id, payload in zip(
        received_payloads["stop"].to_pylist(), received_payloads["parcel"], strict=True
    ):
        assert set(deserialize_payloads([payload])["stop"].to_pylist()) == {
            partition_id
        }
    assert deserialize_payloads(received_payloads["parcel"]).sort_by(
        "key"
    ) == pa.concat_tables(input_tables).sort_by("key")


def test_empty_input_produces_no_payloads():
    router = ShuffleRouter(5)
    assert sum(map(len, router.post([make_routed_records(router, 1)[:0]]))) == 0
    assert not list(router.post([]))
