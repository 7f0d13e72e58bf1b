"""Benchmark passages inside training documents, found by a positional inverted
index built and searched with DataFrame operations only.

The index lists, for every word that any benchmark item uses, the documents and
positions where it stands.  A phrase is found from its rarest word: each posting
of that word gives one possible place for the item in a document, and the other
words' postings, shifted by their offsets, must meet there.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.staging import broadcast_if_small, stage

#: Everything in ASCII that is neither a digit nor a letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _lower_ascii(word: Column) -> Column:
    """A-Z in lower case and nothing else; ``lower`` would change É too, so it
    serves only the words that are plain ASCII."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


class PhraseIndex:
    """Postings of a benchmark's words in a corpus.

    ``documents(doc_id, text)`` and ``benchmark(item_id, text)`` may have nulls,
    repeated ids and further columns.  Each row is a document or an item of its
    own; null and empty texts have no words.
    """

    def __init__(self, spark: SparkSession, documents: DataFrame, benchmark: DataFrame):
        self.spark = spark
        items = benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", _words(F.col("text")).alias("words"))
        items = items.select("item", "item_id", F.size("words").alias("item_words"), F.posexplode("words").alias("at", "word"))
        items = stage(spark, items.withColumn("word", _lower_ascii(F.col("word"))), "benchmark-words")
        terms = stage(spark, items.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "benchmark-terms")
        self.items = stage(spark, items.join(terms, "word").drop("word"), "benchmark-postings")

        words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
        words = words.select("row", "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
        found = words.withColumn("word", _lower_ascii(F.col("word"))).join(broadcast_if_small(terms), "word", "left")
        # A document's first row stays even without a term: it carries n_words.
        stored = stage(spark, found.where("term is not null or at is null or at = 0").select("row", "doc_id", "text_key", "n_words", "at", "term"), "postings")
        self.documents = stored.where("at is null or at = 0").select("row", "doc_id", "text_key", "n_words")
        self.postings = stored.where("term is not null").select("row", "at", "term")

    def _rarest(self, window: int) -> DataFrame:
        """The rarest word of every window of an item, as (item, at, term).  A
        window with a word that no document has can't occur and is left out."""
        frequency = self.postings.groupBy("term").count()
        last = F.greatest(F.col("item_words") - window, F.lit(0))
        starts = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), F.least(F.col("at"), last))
        windows = self.items.join(frequency, "term").select("item", "item_words", "at", "term", "count", F.explode(starts).alias("start"))
        rarest = windows.groupBy("item", "item_words", "start").agg(F.count("*").alias("present"), F.min(F.struct("count", "at", "term")).alias("rarest"))
        whole = rarest.where(F.col("present") == F.least(F.col("item_words"), F.lit(window)))
        return whole.select("item", "rarest.at", "rarest.term").distinct()

    def phrase_matches(self, window: int = 13) -> DataFrame:
        """Every longest run of words that a document and an item share, of at
        least ``window`` words (a shorter item: all its words), as
        ``(row, item, item_id, start, end)`` with word positions, end exclusive."""
        rarest = stage(self.spark, self._rarest(window), "benchmark-rarest")
        anchors = rarest.withColumnRenamed("at", "item_at")
        places = self.postings.join(broadcast_if_small(anchors), "term").select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        places = stage(self.spark, places, "benchmark-places")
        rows = stage(self.spark, places.select("row").distinct(), "benchmark-rows")
        nearby = self.postings.join(broadcast_if_small(rows), "row", "left_semi")
        expected = places.join(self.items, "item").select("row", "item", "item_id", "item_words", "shift", (F.col("shift") + F.col("at")).alias("at"), "term")
        met = expected.join(nearby, ["row", "at", "term"])
        run = F.col("at") - F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("at"))
        runs = met.withColumn("run", run).groupBy("row", "item", "item_id", "item_words", "shift", "run").agg(F.min("at").alias("start"), (F.max("at") + 1).alias("end"))
        return runs.where(F.col("end") - F.col("start") >= F.least(F.col("item_words"), F.lit(window))).select("row", "item", "item_id", "start", "end")

    def proximity_matches(self, within: int = 20) -> DataFrame:
        """Documents where an item's two rarest words stand at most ``within``
        words apart, in any order: ``(row, item_id, at, distance)``.  It finds
        reworded passages; an item of fewer than two different words has none."""
        frequency = self.postings.groupBy("term").count()
        terms = self.items.select("item", "item_id", "term").distinct().join(frequency, "term")
        ranked = terms.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("count", "term")))
        pairs = ranked.where("rank = 1").select("item", "item_id", F.col("term").alias("first")).join(ranked.where("rank = 2").select("item", F.col("term").alias("other")), "item")
        one = self.postings.join(broadcast_if_small(pairs), F.col("term") == F.col("first")).select("row", "item", "item_id", "at", "other")
        # Blocks of positions make the distance an equality, so no document's
        # postings are paired in full.
        blocks = F.explode(F.array(*[F.floor(F.col("at") / within) + d for d in (-1, 0, 1)]))
        two = self.postings.select("row", F.col("term").alias("other"), F.col("at").alias("other_at"), F.floor(F.col("at") / within).alias("block"))
        near = one.withColumn("block", blocks).join(two, ["row", "other", "block"])
        distance = F.abs(F.col("at") - F.col("other_at"))
        return near.where(distance <= within).groupBy("row", "item_id", "at").agg(F.min(distance).alias("distance"))


def contaminated_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (``xxhash64(text)``),
    ``n_words``, ``n_hit`` (words inside any shared phrase), ``items`` (ids of the
    items found, sorted as strings) and ``contaminated``: at least one word in
    ``one_in`` is hit.  Without benchmark items nothing is contaminated."""
    index = PhraseIndex(spark, documents, benchmark)
    found = stage(spark, index.phrase_matches(window), "benchmark-matches")
    positions = found.select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
    hits = positions.groupBy("row").agg(F.count("*").alias("n_hit"))
    items = found.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    result = index.documents.join(hits.join(items, "row"), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return result.select(
        "doc_id", "text_key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated rows; all others stay as they are."""
    found = contaminated_documents(spark, documents, benchmark).where("contaminated")
    found = stage(spark, found.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(), "contaminated")
    same = documents["doc_id"].eqNullSafe(F.col("id")) & (F.xxhash64(documents["text"]) == F.col("key"))
    return documents.join(broadcast_if_small(found), same, "left_anti")
