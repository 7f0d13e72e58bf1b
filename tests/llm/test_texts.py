import random
import re
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tradewire.llm.chat import format_conversations, parse, read_conversations, render
from tradewire.llm.fingerprints import GRAM, WINDOW, fingerprint, fingerprints_of, likeness, read_fingerprint
from tradewire.llm.pii import Tagger, all_spans, find_personal_data, pattern_spans, redact_personal_data, train_tagger
from tradewire.llm.pii_examples import labelled_lines
from tradewire.llm.quality import quality_scores
from tradewire.llm.toxicity import TOXIC, with_severity
from tradewire.llm.words import words_of, words_per_text


def test_shared_passages_share_a_hash():
    r = random.Random(1)
    text = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        shared = text(GRAM + WINDOW - 1)
        a, b = fingerprints_of(pa.array([text(r.randint(0, 300)) + shared + text(80), text(r.randint(0, 300)) + shared]))
        assert set(read_fingerprint(a)[0].tolist()) & set(read_fingerprint(b)[0].tolist())


def test_windows_keep_their_rightmost_minimum():
    text = "abcab" * 60  # few different grams, so many ties
    hashes, positions = read_fingerprint(fingerprints_of(pa.array([text]))[0])
    assert (np.diff(positions) <= WINDOW).all() and positions[-1] >= len(text) - GRAM - WINDOW
    of_gram = {text[p : p + GRAM]: h for h, p in zip(hashes.tolist(), positions.tolist())}
    least = min(of_gram, key=of_gram.get)
    want = {text.rindex(least, at, at + WINDOW + GRAM - 1) for at in range(len(text) - GRAM - WINDOW + 2)}
    assert set(positions.tolist()) == want


@cache
def gram_hash(gram: str) -> int:
    """The hash that a text of this gram alone keeps."""
    return int(read_fingerprint(fingerprints_of(pa.array([gram]))[0])[0][0])


def winnowed(text: str) -> dict[int, int]:
    """Positions and hashes by the definition, for ASCII: each window's smallest
    hash, the rightmost of equal ones."""
    hashes = [gram_hash(text[i : i + GRAM]) for i in range(max(1, len(text) - GRAM + 1))] if text else []
    windows = [range(i, min(i + WINDOW, len(hashes))) for i in range(max(1, len(hashes) - WINDOW + 1))] if text else []
    return {i: hashes[i] for i in (min(w, key=lambda i: (hashes[i], -i)) for w in windows)}


def test_texts_of_every_length():
    text = "the cat sat on that cat's mat; the hat that the cat had was flat, and so on and on and on, it sat and sat."
    long = text * 30
    for n in range(len(text)):
        want = winnowed(text[:n])
        for column in ([text[:n]], [long, text[:n]], [text[:n], None, long]):
            found = fingerprints_of(pa.array(column))[column.index(text[:n])]
            hashes, positions = read_fingerprint(found)
            assert dict(zip(positions.tolist(), hashes.tolist())) == want


def test_fingerprints_of_odd_texts(spark, documents):
    marked = documents.withColumn("f", fingerprint("text"))
    assert marked.where("text is null or text = ''").select("f").distinct().collect()[0].f == ""
    assert marked.groupBy("text").agg({"f": "approx_count_distinct"}).where("`approx_count_distinct(f)` > 1").count() == 0
    assert marked.where(likeness("f", "f") != 1).count() == 0


def test_turns_survive_formatting():
    r = random.Random(2)
    # Made-up turns from pieces that could be mistaken for the template's marks.
    pieces = ["\\", "### ", "</turn>", "</turn>\n", "### user: ", ":", "#", "<", "\n", "x", "é", ""]
    for _ in range(3000):
        turns = [tuple("".join(r.choices(pieces, k=r.randint(0, 5))) for _ in range(2)) for _ in range(3)]
        assert [t[:2] for t in parse("".join(render(*t) for t in turns))] == turns
    assert render("user", "plain # text < here") == "### user: plain # text < here</turn>\n"
    with pytest.raises(ValueError):
        parse("### user: cut off")


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (1, 2, None, None), (None, 0, "assistant", "c"), (2, None, "assistant", ""), (2, None, "assistant", "")]
    got = read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in got} == {1: (3, 8), None: (1, 1), 2: (2, 0)}
    assert read_conversations(format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_patterns_match_plain_expressions():
    email, phone = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(3)
    pieces = ["a", "@", "b.c", ".", "1", "12", "256", " ", "-", "+", "(", ")", "_", "é", "\n", "000", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(r.choices(pieces, k=r.randint(0, 12)))
        want = [("email", *m.span()) for m in email.finditer(text)] + [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in pattern_spans(text) if s[0] != "card"] == want


def test_personal_data_is_found_and_redacted(spark, documents):
    # Made-up contact data; the card is the well-known test number.
    texts = [
        ("mail ana.b@mail.example now", "mail <email> now"), ("call +1 (212) 555-0199.", "call <phone>."), ("card 4111 1111 1111 1111 is due", "card <card> is due"),
        ("call 030 555 1234 today", "call <phone> today"), ("In 1999, 12 dogs ran 5 km.", "In 1999, 12 dogs ran 5 km."), ("number 4111 1111 1111 1112 here", "number 4111 1111 1111 1112 here"),
    ]
    found = redact_personal_data(spark, spark.createDataFrame(texts, "text string, want string")).collect()
    assert [r.text for r in found] == [r.want for r in found]
    assert redact_personal_data(spark, documents).columns == documents.columns
    assert find_personal_data(spark, documents).count() == documents.count()
    assert redact_personal_data(spark, documents).where("text is null").count() == 2


def test_quality_ranks_held_out_texts(spark, data_dir, documents, no_documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(spark, docs, labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    right = (scored["score"] >= 0.5) == (scored["quality"] == 1)
    assert right.mean() > 0.97 and right[scored["quality"] == 0].mean() > 0.9
    none = spark.createDataFrame([(None, None)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(spark, documents, none).collect()} == {0.5}
    assert quality_scores(spark, no_documents, labels).count() == 0


def test_severity_finds_held_out_toxic_texts(spark, data_dir, documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = with_severity(spark, docs, labels.where("doc_id % 3 != 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    flagged = scored["severity"] >= TOXIC
    assert flagged[scored["toxic"] == 1].mean() > 0.8 and flagged[scored["toxic"] == 0].mean() < 0.01
    clean = with_severity(spark, documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert clean.columns == [*documents.columns, "severity"] and clean.where(clean.severity >= TOXIC).count() == 0


def test_severity_holds_for_very_long_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").where("text != ''").orderBy("doc_id").select("text", "toxic").toPandas()
    rows = []
    for toxic in (0, 1):  # made up by joining labelled texts
        words = " ".join(held_out["text"][held_out["toxic"] == toxic]).split(" ")
        for at, n in ((0, 20_000), (9_000, 20_000), (0, 60_000)):
            rows.append((-len(rows) - 1, " ".join((words * 9)[at : at + n]), toxic))
    long = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    both = docs.select("doc_id", "text").union(long.select("doc_id", "text"))
    scored = with_severity(spark, both, labels.where("doc_id % 3 != 0")).where("doc_id < 0").select("doc_id", "severity").collect()
    assert {r.doc_id: int(r.severity >= TOXIC) for r in scored} == {i: toxic for i, _, toxic in rows}


def test_cards_match_a_plain_check():
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    r = random.Random(4)
    pieces = ["4111", "1111", "1", "0", " ", "-", "  ", "x", "4111 1111 1111 1111"]  # the well-known test number and parts of it
    for _ in range(5000):
        text = "".join(r.choices(pieces, k=r.randint(0, 14)))
        runs = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        assert [s[1:] for s in pattern_spans(text) if s[0] == "card"] == [span for span, digits in runs if 16 <= len(digits) <= 19 and luhn(digits)]


def test_decoding_finds_the_best_of_all_labellings():
    r = np.random.default_rng(1)
    labels = 4
    tagger = Tagger(r.normal(size=(30, labels)), r.normal(size=(labels, labels)))
    chains = [r.integers(0, 30, (n, 3)) for n in (1, 2, 5, 3, 5, 1)]
    for chain, found in zip(chains, tagger.decode(chains)):
        def score(path):
            steps = [0, *path, 0]
            return sum(tagger.emit[f, l] for row, l in zip(chain, path) for f in row) + sum(tagger.move[a, b] for a, b in zip(steps, steps[1:]))
        assert tuple(found) == max(product(range(labels), repeat=len(chain)), key=score)


def test_data_is_known_by_the_words_around_it():
    # Made-up addresses, passwords and account numbers.
    tagger = train_tagger(labelled_lines())
    found = {
        "Write to jane at example dot org, please.": [("email", "jane at example dot org")],
        "ask tom [at] mailhost [dot] co [dot] uk": [("email", "tom [at] mailhost [dot] co [dot] uk")],
        "the password: correcthorsebattery works": [("secret", "correcthorsebattery")],
        "her ssn 219-09-9999 is on file": [("secret", "219-09-9999")],
        "Look at the dot below.": [], "The password: see the next page.": [], "A token of thanks: bread.": [], "dot dot dot": [], "password:": [], "at dot ": [],
    }
    for text, (_, spans) in zip(found, all_spans(list(found), tagger)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == found[text], text
    for piece in ("token=", "dot ", "(dot)", "x", "a=1:", " at x dot y", "password: "):
        all_spans([piece * 10_000], tagger)


def test_word_beginnings_and_counts_without_whole_hashes():
    texts = pa.array(["alphabet Zebra-crossings é", None, "", "a  bcdefghijk\tl", "xy"])
    words, hasher = words_of(texts, hasher_too=True)
    assert words_per_text(texts).tolist() == [3, 0, 0, 3, 1] == np.bincount(words.row, minlength=5).tolist()
    for n, (longer, hashes) in zip((2, 4, 9), hasher.beginnings(words.start, words.end, (2, 4, 9))):
        assert longer.tolist() == np.flatnonzero(words.end - words.start > n).tolist()
        assert (hashes == hasher.of(words.start[longer], words.start[longer] + n)).all()
