"""Plan shape at scale: messages are parsed where they are read (no extra
shuffle), and the per-sender count shuffles only
map-side partial aggregates."""

from tradewire.plans import fix_queries
from tradewire.plans.tables import envelopes, parsed_envelopes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_splits_are_parsed_without_a_shuffle(spark, data_dir, scratch):
    cores = spark.sparkContext.defaultParallelism
    envelopes(spark, f"{data_dir}/sf0.01").repartition(cores * 2).write.parquet(f"{scratch}/envelopes.parquet")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    previous_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "64k")
    try:
        parsed = parsed_envelopes(spark, scratch)
        assert parsed.rdd.getNumPartitions() >= cores
        assert "Exchange" not in _plan(parsed)

        counts = fix_queries.fix_counts_by_sender_type_date(spark, scratch)
        plan = _plan(counts)
        assert plan.count("Exchange") == 1
        assert "hashpartitioning(tag49" in plan
        assert "partial_count" in plan
        assert "RoundRobinPartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.set("spark.sql.files.openCostInBytes", previous_cost)


def test_rows_are_dealt_over_tasks_only_where_set(spark, data_dir):
    assert parsed_envelopes(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions() == 1
    spark.conf.set("spark.tradewire.parsePartitions", "3")
    try:
        assert parsed_envelopes(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.tradewire.parsePartitions")
