"""Streaming jobs: results equal the batch job, and a restart from the
checkpoint adds nothing.  The landing folder is filled in several files, the
way a feed lands over time."""

from collections import Counter

from pyspark.sql import functions as F

from tradewire.operators import sinks
from tradewire.operators.normalize import decode_envelopes, parse_envelopes
from tradewire.schemas import OUTCOME_COLUMNS
from tradewire.sources.landing import read_envelopes
from tradewire.streaming import ingest as streaming


def land_in_files(spark, data_dir, folder, files=4):
    env = spark.read.parquet(f"{data_dir}/sf0.01/envelopes.parquet")
    env.repartition(files).write.mode("overwrite").parquet(folder)
    return env


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    env = land_in_files(spark, data_dir, landing)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    stream = read_envelopes(spark, landing, streaming=True, max_files_per_trigger=1)
    streaming.ingest_envelope_stream(stream, out, ckpt)
    assert spark.read.parquet(f"{out}/OUTCOMES").select("batch_id").distinct().count() > 1
    got = rows(sinks.read_tables(spark, out, "OUTCOMES"), OUTCOME_COLUMNS)
    want = rows(parse_envelopes(env), OUTCOME_COLUMNS)
    assert got == want
    # A second run over the same checkpoint finds nothing new.
    again = read_envelopes(spark, landing, streaming=True, max_files_per_trigger=1)
    streaming.ingest_envelope_stream(again, out, ckpt)
    assert rows(sinks.read_tables(spark, out, "OUTCOMES"), OUTCOME_COLUMNS) == want
    fix = sinks.read_tables(spark, out, "FIX").count()
    assert fix == sum(v for k, v in want.items() if k[3] == "FIX")


def test_retried_batch_rewrites_its_own_folder(spark, data_dir, scratch):
    env = spark.read.parquet(f"{data_dir}/sf0.001/envelopes.parquet")
    out = f"{scratch}/out"
    for _ in range(2):
        sinks.ingest_batch(decode_envelopes(env), out, batch_id=7)
    assert sinks.read_tables(spark, out, "OUTCOMES").count() == env.count()


def test_window_partials_count_late_rows(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    env = land_in_files(spark, data_dir, landing)
    stream = read_envelopes(spark, landing, streaming=True, max_files_per_trigger=1)
    streaming.windowed_partials(stream, f"{scratch}/partials", f"{scratch}/ckpt", streaming.throughput_partials)
    totals = streaming.throughput_totals(spark.read.parquet(f"{scratch}/partials").drop("batch_id"))
    want = env.groupBy(F.window("received_at", "1 minute").start.alias("window_start"), "path").count()
    assert rows(totals, ["window_start", "path", "messages"]) == rows(want, ["window_start", "path", "count"])


def test_full_pipeline_sink_counts(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    env = land_in_files(spark, data_dir, landing, files=2)
    stream = read_envelopes(spark, landing, streaming=True, max_files_per_trigger=1)
    out = f"{scratch}/out"
    streaming.run_pipeline(stream, out, f"{scratch}/ckpt", bulk_size=5, max_records=300)
    outcomes = Counter(r["outcome"] for r in parse_envelopes(env).select("outcome").collect())
    records = outcomes["FIX"] + outcomes["XML_TXT"]
    assert sinks.read_tables(spark, out, "outbox").count() == records
    assert sinks.read_rolling_archive(spark, f"{out}/archive").count() == records
    assert sinks.read_index_bulk(spark, f"{out}/index").count() == records
    assert sinks.read_tables(spark, out, "DEAD").count() == outcomes["DEAD"]


def test_normalization_plan_has_no_exchange(spark, data_dir):
    env = read_envelopes(spark, f"{data_dir}/sf0.01/envelopes.parquet")
    plan = parse_envelopes(env).select("outcome", "stage")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_kafka_ingest_resumes_from_saved_offsets(spark, data_dir, scratch):
    from tradewire.sources.kafka import read_kafka_records

    topic = f"{scratch}/topic"
    records = spark.read.parquet(f"{data_dir}/sf0.01/kafka_records.parquet")
    records.repartition(3).write.mode("overwrite").parquet(topic)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for _ in range(2):
        stream = read_kafka_records(spark, path=topic, streaming=True, max_files_per_trigger=1)
        streaming.ingest_kafka_stream(stream, out, ckpt)
    outcomes = sinks.read_tables(spark, out, "OUTCOMES")
    keys = outcomes.select("topic", "partition", "offset")
    assert keys.count() == records.count() == keys.distinct().count()
    assert outcomes.filter(F.col("guid").isNull() & (F.col("outcome") != "DEAD")).count() == 0
