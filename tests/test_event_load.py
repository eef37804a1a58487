"""Tests for task sizing when loading daily event shards."""

from unittest.mock import Mock

from appgauge import Store
from appgauge.jobs import event_load
from appgauge.settings import DEMO_SETTINGS
from tests.builders import event, write_export_shards, march_date, values


def test_shard_load_limits_input_size_per_sort_task(spark, tmp_path, monkeypatch):
    # Simulate a large load, where Spark would pack each partition up to the default split size.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr("appgauge.execution.SMALL_TASK_BYTES", 4096, raising=False)
    writer_spy = Mock(wraps=event_load.replace_shards)
    monkeypatch.setattr(event_load, "replace_shards", writer_spy)
    days = [march_date(day) for day in (1, 2, 3)]
    store = Store(session, tmp_path / "store")
    exports_dir = write_export_shards(
        tmp_path / "exports", [event(at=day) for day in days]
    )
    event_load.load_event_shards(store, exports_dir, DEMO_SETTINGS)
    assert writer_spy.call_args.args[2].rdd.getNumPartitions() >= len(days)
    assert values(event_load.read_event_table(store), "table_date") == days
