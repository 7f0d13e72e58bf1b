import re
import string
from collections import Counter, defaultdict

import pytest

from tradewire.llm import jaccard
from tradewire.llm.jaccard import near_duplicates, one_of_each

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, k, percent):
    """Compare every pair of documents.  Returns the rows of the join and the
    number of groups, texts without words not counted."""
    nodes = []
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        nodes.append((doc_id, frozenset(tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()))
    group = list(range(len(nodes)))
    for i, (_, a) in enumerate(nodes):
        for j, (_, b) in enumerate(nodes[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for (doc_id, _), g in zip(nodes, group):
        if doc_id is not None:
            least[g].append(doc_id)
    return Counter((d, len(s), min(least[g], default=None)) for (d, s), g in zip(nodes, group)), len({g for (_, s), g in zip(nodes, group) if s})


@pytest.mark.parametrize("k, similarity", [(3, "0.9"), (5, "0.8")])
def test_components_match_brute_force(spark, documents, rows, k, similarity):
    got = near_duplicates(spark, documents, k, similarity).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == brute_force(rows, k, int(float(similarity) * 100))[0]


def test_large_cells_are_compared_in_blocks(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_BLOCK", 3)
    got = near_duplicates(spark, documents, 3, "0.6").select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == brute_force(rows, 3, 60)[0]


def test_one_document_of_each_group_stays(spark, documents, rows):
    kept = one_of_each(spark, documents, 5, "0.8")
    assert kept.columns == documents.columns
    _, groups = brute_force(rows, 5, 80)
    wordless = sum(not (r[1] or "").split() for r in rows)
    assert kept.count() == groups + wordless


def test_no_documents(spark, no_documents):
    assert near_duplicates(spark, no_documents).count() == 0
    assert one_of_each(spark, no_documents).count() == 0
