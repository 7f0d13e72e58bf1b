"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and returns them with the
same columns; the last returns the pieces of the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.decontamination import without_contaminated
from tradewire.llm.jaccard import one_of_each
from tradewire.llm.packing import pack_documents
from tradewire.llm.pii import redact_personal_data
from tradewire.llm.staging import stage
from tradewire.llm.toxicity import TOXIC, with_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose expected severity is that of toxic text."""
    scored = with_severity(spark, docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored.where(F.col("severity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return one_of_each(spark, docs, words=5, similarity="0.8")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return without_contaminated(spark, docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; every document stays."""
    redacted = redact_personal_data(spark, docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, related documents next to each other."""
    return pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and reread."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
