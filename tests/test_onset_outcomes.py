"""Test that burst detector configurations with identical onsets for a host are scored together."""

from datetime import timedelta

from tallyforge.plans import network
from tests.support import assert_same_rows, day, write_table


def test_identical_onsets_are_stored_and_matched_once(spark, tmp_path, stored_rows):
    timestamps = [day(0) + timedelta(minutes=30 * i) for i in range(100)]
    packets = (
        {"src_ip": "a", "protocol": "TCP", "captured_at": ts, "frame_bytes": 9000}
        for ts in timestamps
    )
    annotations = [{"src_ip": "a", "onset_at": ts} for ts in timestamps[:50]] + [
        {"src_ip": "silent", "onset_at": day(0)}
    ]
    write_table(tmp_path, "packets", packets)
    result = network.onset_parameter_search(
        spark, write_table(tmp_path, "onset_annotations", annotations)
    )
    scores = result.select(
        "detections", "matches", "mean_precision", "mean_recall", "mean_f"
    )
    assert_same_rows(scores, [(100, 50, 0.75, 0.5, 1 / 3)] * 72)
    assert max(stored_rows) <= len(timestamps) + 2 * len(annotations)
