"""Streaming tests. Each query is stopped and restarted between batches, which may arrive out of event-time order."""

import json
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyforge import streaming
from tallyforge.plans.activity.trades import daily_bars, trade_position_replay
from tallyforge.runtime import create_local_dataframe
from tallyforge.sources.stores import UpsertTable
from tallyforge.sources.tables import read_table
from tallyforge.streaming.messages import MESSAGE_SCHEMA, topic_matches
from tests.support import area_under_roc, assert_same_rows, to_pandas, load, write_table


def run_on_micro_batches(spark, job, table, batches, base_dir):
    for batch_index, rows in enumerate(batches):
        result = job(
            spark,
            write_table(base_dir / "data", table, rows, batch_index),
            str(base_dir / "output"),
        )
    return result


def split_into_two_batches(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    return rows[: len(rows) * 3 // 4], rows[len(rows) * 3 // 4 :]


def make_packets(*seconds):
    common = {"capture": "clean", "src_ip": "a", "dst_ip": "b", "frame_bytes": 1}
    return [
        {
            "packet_id": s,
            "captured_at": datetime(2023, 2, 14) + timedelta(seconds=s),
            **common,
        }
        for s in seconds
    ]


def test_late_packets_merge_flows_and_update_flow_id(spark, tmp_path):
    batches = [make_packets(0, 7250, 7450, 9000), make_packets(7150, 7350)]
    flows = run_on_micro_batches(
        spark, streaming.stream_flow_meter, "packets", batches, tmp_path
    )
    assert_same_rows(
        flows.select("flow_id", "packet_count"), [(0, 1), (7150, 4), (9000, 1)]
    )


def corrupt_files(paths):
    """Overwrite files with invalid bytes so any job that reads them fails, and return their original contents."""
    contents = {path: path.read_bytes() for path in paths}
    for path in contents:
        path.write_bytes(b"junk")
    return contents


def test_merge_reads_only_affected_partition(spark, tmp_path):
    df = spark.range(60).selectExpr("id", "0 AS amount", "id % 30 AS part")
    table = UpsertTable(spark, str(tmp_path / "table"), df.schema, ["id"], "part")
    table.merge(df, 0)
    corrupted = corrupt_files(
        path
        for path in tmp_path.glob("table/*/*.parquet")
        if path.parent.name != "part=7"
    )
    table.merge(df.where("id = 7").withColumn("amount", F.lit(5)), 1)
    assert len(corrupted) == 29
    assert_same_rows(table.read().where("part = 7"), [(7, 5, 7), (37, 0, 7)])


def test_late_packet_reprocesses_past_hours_only_for_its_bucket(spark, tmp_path):
    other_packets = [
        {**make_packets(60)[0], "packet_id": -i, "src_ip": f"host{i}"}
        for i in range(1, 30)
    ]
    data_dir = write_table(
        tmp_path / "data", "packets", [*make_packets(0, 20_000), *other_packets]
    )
    streaming.stream_flow_meter(spark, data_dir, str(tmp_path))
    log_files = tmp_path.glob("packet_log/*/*/*.parquet")
    assert corrupt_files(
        path
        for path in log_files
        if max(pq.ParquetFile(path).read()["packet_id"].to_pylist()) < 0
    )

    on_time_packets = [
        {**make_packets(20_000)[0], "packet_id": -100 - i, "src_ip": f"host{i}"}
        for i in range(1, 30)
    ]
    write_table(
        tmp_path / "data", "packets", [*make_packets(30), *on_time_packets], part=1
    )
    flows = streaming.stream_flow_meter(spark, data_dir, str(tmp_path))
    assert_same_rows(flows.groupBy("packet_count").count(), [(2, 1), (1, 59)])


def test_each_request_gets_one_reply_from_same_model(spark, medium, tmp_path):
    first, second = split_into_two_batches(medium, "loans")
    loan_copy = {**first[0], "loan_id": -1}
    result = to_pandas(
        run_on_micro_batches(
            spark,
            streaming.stream_score_and_reply,
            "loans",
            [first, [*second, loan_copy]],
            tmp_path,
        )
    )
    assert [json.loads(reply) for reply in result["reply"]] == result[
        ["loan_id", "prediction", "score"]
    ].to_dict("records")
    scores = result.set_index("loan_id", verify_integrity=True)["score"]
    assert (
        len(scores) == len(first) + len(second) + 1
        and scores[-1] == scores[first[0]["loan_id"]]
    )
    labels = load(medium, "loans").set_index("loan_id")["bad"].dropna()
    assert area_under_roc(labels, scores[labels.index]) >= 0.7


def test_position_state_persists_across_batches(spark, rough, tmp_path):
    bars = daily_bars(read_table(spark, rough, "events"))
    feed_dir = str(tmp_path / "feed")
    is_early = F.col("bar_day") < "2024-01-15"
    for batch in (bars.where(is_early), bars.where(~is_early)):
        batch.write.mode("append").parquet(feed_dir)
        trades = streaming.follow_price_bars(spark, feed_dir, str(tmp_path / "output"))
    assert_same_rows(trades, trade_position_replay(spark, rough).collect())


def test_stores_only_valid_subscribed_messages_once_per_delivery(spark, tmp_path):
    # The truncated JSON payload is intentional test data.
    batches = [
        [
            (1, "hello/a", None, '{"k": 5}'),
            (2, "system/error", None, "{}"),
            (3, "hello/a", None, '{"k": '),
        ],
        [
            (1, "hello/a", None, '{"k": 5}'),
            (4, "hello/b/c", None, '{"k": "5"}'),
            (5, None, None, "{}"),
        ],
    ]
    for batch in batches:
        create_local_dataframe(spark, batch, MESSAGE_SCHEMA).write.mode(
            "append"
        ).parquet(str(tmp_path / "feed"))
        stored = streaming.follow_message_feed(
            spark, str(tmp_path / "feed"), str(tmp_path / "output")
        )
    assert_same_rows(stored.select("event_id", "k"), [(1, 5), (1, 5), (4, None)])


def test_single_level_wildcard(spark):
    topics = create_local_dataframe(
        spark, zip(["a.b/x/c", "a.b/x/y/c", "aXb/x/c"]), "topic string"
    )
    assert_same_rows(topics.where(topic_matches("a.b/+/c")), [("a.b/x/c",)])


def test_watermark_drops_late_packets_for_closed_windows(spark, tmp_path):
    job = partial(streaming.stream_traffic_minutes, lateness="10 minutes")
    result = run_on_micro_batches(
        spark,
        job,
        "packets",
        [make_packets(0, 1500, 1800), make_packets(0, 1500)],
        tmp_path,
    )
    assert_same_rows(
        result.select(F.minute("minute_start"), "packet_count"),
        [(0, 1), (25, 2), (30, 1)],
    )


def test_sessions_are_emitted_after_watermark_passes(spark, tmp_path):
    batches = [make_packets(0, 200, 320), make_packets(100, 9000)]
    job = partial(streaming.follow_closed_sessions, lateness="1 hour")
    sessions = run_on_micro_batches(spark, job, "packets", batches, tmp_path)
    assert_same_rows(
        sessions.select(F.minute("first_at"), "packet_count"), [(0, 3), (5, 1)]
    )
