import random
import re
from collections import Counter
from itertools import combinations

from tradewire.llm.spelling import near_words, signatures, spelling_variants, word_counts
from tradewire.llm.staging import stage


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    r = random.Random(8)
    letters = "abcdeéÿ"
    words = {"".join(r.choice(letters) for _ in range(r.randint(6, 9))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    for word in sorted(words)[:120]:
        i = r.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + r.choice(letters) + word[i:], word[:i] + r.choice(letters) + word[i + 1 :]}
    return {w: r.choice([5, 5, 6, 30, 30, 200, 1500]) for w in sorted(words)}


def test_near_words_meet_on_a_signature():
    words = list(made_up_words())
    found, folded = signatures(words)
    for (i, a), (j, b) in combinations(enumerate(words), 2):
        if one_edit(a, b):
            assert (found[i] == found[j]).any()
            assert bin((int(folded[i]) ^ int(folded[j])) % 2**64).count("1") <= 2


def test_signatures_stay_off_the_driver(spark):
    words = spark.createDataFrame(list(made_up_words().items()), "word string, n long")
    stored = stage(spark, words, "stored-words")
    assert "Broadcast" not in near_words(stored)._jdf.queryExecution().executedPlan().toString()


def test_variants_against_comparing_all_words(spark):
    words = made_up_words()
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = sorted((w, n, len(near[w]), form[w] or "", words.get(form[w]), root(w)) for w, n in words.items())
    assert any(form[w] and form[form[w]] for w in words)  # chains occur
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)
    got = sorted((r.word, r.n, r.n_near, r.form or "", r.form_n, r.root) for r in spelling_variants(spark, table).collect())
    assert got == want
    assert near_words(table).count() * 2 == sum(map(len, near.values()))


def test_words_are_whole_runs_of_letters(spark, documents, rows):
    want = Counter()
    for _, text, *_ in rows:
        want.update(w for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if len(w) >= 3)
    assert {r.word: r.n for r in word_counts(documents, 3, 2).collect()} == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark, no_documents):
    assert spelling_variants(spark, word_counts(no_documents)).collect() == []
