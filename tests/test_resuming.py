"""Jobs called again with the same output folder."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tradewire.operators import sinks
from tradewire.plans import jobs, kafka_queries


def land(spark, data_dir, folder, part):
    """One of two halves of the landed envelopes, as a file of its own."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/envelopes.parquet").where(f"crc32(guid) % 2 = {part}")
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/envelopes.parquet")


def test_a_job_stopped_between_two_sinks_goes_on(spark, data_dir, scratch, monkeypatch):
    land(spark, data_dir, scratch, 0)
    whole = {r.sink: r.records for r in jobs.run_full_ingest(spark, scratch).collect()}

    def stop(*args, **settings):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_rolling_archive", stop)
        with pytest.raises(StreamingQueryException):
            jobs.run_full_ingest(spark, scratch, output=f"{scratch}/out")
    assert sinks.read_tables(spark, f"{scratch}/out", "outbox").count() == whole["republish"]
    for _ in range(2):
        assert {r.sink: r.records for r in jobs.run_full_ingest(spark, scratch, output=f"{scratch}/out").collect()} == whole

    land(spark, data_dir, scratch, 1)
    both = {r.sink: r.records for r in jobs.run_full_ingest(spark, scratch).collect()}
    assert both["republish"] > whole["republish"]
    assert {r.sink: r.records for r in jobs.run_full_ingest(spark, scratch, output=f"{scratch}/out").collect()} == both


@pytest.mark.parametrize(
    "job",
    [jobs.ingest_landing_batch, jobs.throughput_by_window, jobs.replay_safe_ingest, jobs.republish_by_path, kafka_queries.read_kafka_records],
)
def test_a_second_call_gives_the_same_rows(spark, data_dir, scratch, job):
    first, second = (Counter(map(str, job(spark, f"{data_dir}/sf0.001", output=f"{scratch}/out").collect())) for _ in range(2))
    assert first == second and first
