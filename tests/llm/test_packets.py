import numpy as np
import pyarrow as pa

from duetide.llm import packets
from duetide.llm.runtime import store
from tests.support import collect_sorted_rows


def test_large_and_small_packets_are_grouped_by_shard_in_sender_order(session):
    def send(_, chunk):
        values = np.arange(*map(int, chunk["span"][0].as_py().split()))
        return packets.partition_by_shard(
            "numbers", values % 4, value=values * 2**40, half=values // 2
        )

    def receive(shard, shard_data):
        values = shard_data["numbers"]["value"] // 2**40
        assert len(shard_data["other"]["value"]) == 0 and len(
            shard_data["numbers"]["sender"]
        ) == len(values)
        assert (shard_data["numbers"]["half"] == values // 2).all()
        return pa.table({"shard": [shard], "values": [values]})

    spans_df = session.createDataFrame(
        [("-10 0",), ("0 5000",), ("5000 5003",)], "span string"
    )
    packets_df = store(
        packets.map_chunks(spans_df.coalesce(1), "span", 1, send), "packets"
    )
    assert collect_sorted_rows(packets_df.selectExpr("plain IS NULL").distinct()) == [
        (False,),
        (True,),
    ]
    received = collect_sorted_rows(
        packets.apply_per_shard(
            [packets_df], receive, "shard bigint, values array<bigint>"
        )
    )
    assert received == [
        (shard, [v for v in range(-10, 5003) if v % 4 == shard]) for shard in range(4)
    ]
