"""Fetching through an injected transport, snapshots and publishing (all answers are made up)."""

import json
import uuid

from messages import payload, records
from skyledger.sources import publish, topic


def test_payload_shuffle_grows_with_the_records(spark, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert topic.shuffle_partitions(spark, 0) == usual
    assert topic.shuffle_partitions(spark, 10**9) == 4000
    monkeypatch.setattr(topic, "RECORDS_PER_TASK", 2)
    sent = records(spark, [json.dumps(payload(id=i)).encode() for i in range(4 * usual)])
    read = topic.read_messages(sent.union(sent))
    assert read.rdd.getNumPartitions() == 4 * usual
    assert read.count() == 4 * usual
