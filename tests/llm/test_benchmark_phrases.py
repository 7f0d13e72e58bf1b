import re
import string
from collections import Counter

from tradewire.llm.decontamination import PhraseIndex, contaminated_documents, without_contaminated

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(rows, items, window):
    found = Counter()
    for doc_id, text, *_ in rows:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            x = words(item)
            n = min(window, len(x))
            windows = {tuple(x[i : i + n]) for i in range(len(x) - n + 1)} if x else set()
            for i in range(len(w) - n + 1):
                if windows and tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids.add(str(item_id))
        found[doc_id, len(w), len(hit), tuple(sorted(ids)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    return found


def test_hits_match_brute_force(spark, documents, rows):
    long = rows[168][1].split(" ")
    items = [
        (1, " ".join(long[100:140])), (2, ", ".join(long[5000:5013]).upper().replace("É", "é")), (3, "one"), (10, " ".join(rows[7][1].split(" ")[:6])),
        (4, None), (5, "..."), (2, "another text of the same id"), (None, "a text without an id"), (6, "words that no document has"), (7, "an an an an an an an an an an an an an an an"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated_documents(spark, documents, benchmark)
    want = brute_force(rows, [i for i in items if i[0] is not None], 13)
    named = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got.where("text_key != xxhash64('a text without an id')").collect())
    assert named == Counter({k: v for k, v in want.items() if k[:2] != (None, 5)})
    kept = without_contaminated(spark, documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == got.where("not contaminated").count()


def test_near_words_are_found_in_any_order(spark):
    docs = spark.createDataFrame([(1, "zebra x x quartz"), (2, "quartz " + "x " * 50 + "zebra")], "doc_id long, text string")
    index = PhraseIndex(spark, docs, spark.createDataFrame([(9, "quartz zebra")], "item_id long, text string"))
    assert [(r.item_id, r.distance) for r in index.proximity_matches(within=10).collect()] == [(9, 3)]


def test_no_rows(spark, documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(spark, no_documents, none).count() == 0
    assert contaminated_documents(spark, documents, none).where("contaminated").count() == 0
