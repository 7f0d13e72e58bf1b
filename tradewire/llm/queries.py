"""The operations of this package applied to a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.decontamination import contaminated_documents
from tradewire.llm.jaccard import near_duplicates
from tradewire.llm.packing import pack_documents
from tradewire.llm.pii import find_personal_data
from tradewire.llm.quality import quality_scores
from tradewire.llm.sharding import text_size, write_shards
from tradewire.llm.token_counts import token_counts
from tradewire.llm.token_files import read_token_files, write_token_files
from tradewire.llm.toxicity import TOXIC, with_severity
from tradewire.llm.whitening import fit_whitening, with_whitened
from tradewire.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles:
    ``(doc_id, n_shingles, component_id)``."""
    return near_duplicates(spark, _table(spark, tables_dir, "documents"), words=3, similarity="0.9").select("doc_id", "n_shingles", "component_id")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: ``(doc_id, start,
    n_tokens, ids_crc32)`` with a checksum of the ids as 32-bit numbers."""
    path = run_dir(spark, "token-files")
    write_token_files(spark, _table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    4096 tokens."""
    return token_counts(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    packed = pack_documents(spark, _table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside passages of 13 words or more that a
    benchmark item holds too, and the items found: ``(doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated)``."""
    found = contaminated_documents(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a checksum for what is
    written in full, and all spans as ``kind:start:end``."""
    found = find_personal_data(spark, _table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document.  A quarter of the ids, by checksum, is
    held out: their labels are never learned from, so they can test the score."""
    held_out = lambda: (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2).alias("held_out")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality", held_out()).where("not held_out")
    scores = quality_scores(spark, _table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out(), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    scored = with_severity(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC).alias("toxic"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into eight shards of nearly equal bytes, equal texts
    together, and read them back: where each document went, with a checksum of its
    text.  ``grown_shard`` is null: under this law a further shard moves any row."""
    rows = write_shards(spark, _table(spark, tables_dir, "documents"), run_dir(spark, "shards"), shards=8)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return rows.select(
        "doc_id", text_size().alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every usable embedding, a row each."""
    embeddings = _table(spark, tables_dir, "embeddings")
    fit = fit_whitening(spark, embeddings, components=4)
    explained = F.array(*map(F.lit, fit.explained.tolist() if fit else [])).cast("array<double>")
    rows = with_whitened(embeddings, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(fit.error if fit else 0.0).alias("identity_error"),
    )
