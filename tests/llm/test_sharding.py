import zlib

from tradewire.llm.queries import document_shards
from tradewire.llm.sharding import least_loaded, write_shards


def test_largest_first_to_the_least_loaded():
    assert least_loaded({"a": 7, "b": 6, "c": 5, "d": 4, "e": 2}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}
    assert least_loaded({}, 3) == {}


def test_every_row_gets_one_place(spark, documents, scratch):
    found = write_shards(spark, documents.withColumnRenamed("token", "Slot"), f"{scratch}/shards", shards=3)
    assert found.columns == ["doc_id", "text", "n_tokens", "shard", "slot"]
    rows = found.collect()
    count = lambda xs: sorted(map(repr, xs))
    assert count((r.doc_id, r.text) for r in rows) == count((r.doc_id, r.text) for r in documents.collect())
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_sizes_are_near_equal(spark, scratch):
    # Made-up texts: 1,500 of different lengths, and one text that a third of the rows repeat.
    texts = ["x" * (i * 7919 % 400) + str(i) for i in range(1500)] + ["copy"] * 750
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7).write.parquet(f"{scratch}/documents.parquet")
    rows = document_shards(spark, scratch).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(t) + 1, zlib.crc32(t.encode())) for i, t in enumerate(texts)]
    loads = [sum(r.size for r in rows if r.shard == shard) for shard in range(8)]
    # The last text that each shard gets is one of the smallest, and no gap is larger.
    assert max(loads) - min(loads) <= sorted(map(len, texts))[16]
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy"}) == 1


def test_no_documents(spark, no_documents, scratch):
    assert write_shards(spark, no_documents, f"{scratch}/shards").collect() == []
