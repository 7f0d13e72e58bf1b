import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Made-up documents with odd rows: nulls, blanks, repeats, near copies, one
    very long text."""
    r = random.Random(4)
    words = ["".join(r.choice(["an", "Er", "é", "tion", "st", "wh", "ou"]) for _ in range(r.randint(1, 3))) for _ in range(400)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(1, 120))) for _ in range(120)]
    for i in range(40):  # copies with a few words changed
        changed = texts[i % 5 + 10].split(" ")
        for _ in range(i % 4):
            changed[r.randrange(len(changed))] = r.choice(words)
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t ", "one", "One", "one two", texts[3], texts[3], " ".join(r.choice(words) for _ in range(30_000)), "a b  c\r\n <|endoftext|> d's", "日本語のテキスト。"]
    found = list(enumerate(texts)) + [(5, texts[5]), (5, "another text of the same id"), (None, "a text without an id"), (None, None)]
    return [(i, t, "clash", 1) for i, t in found]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The documents with extra columns whose names the operations use too."""
    return spark.createDataFrame(rows, "doc_id long, text string, token string, n_tokens int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, token string, n_tokens int")
