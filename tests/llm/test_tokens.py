import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewire.llm import packing
from tradewire.llm.packing import hilbert_key, pack_documents
from tradewire.llm.token_counts import token_counts
from tradewire.llm.token_files import decode, encode, read_token_files, write_token_files
from tradewire.llm.tokenizing import ChunkedTokenizer, tokenizer_path


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ids_of(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_numbers_of_every_length_survive():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    counts = np.array([3, 0, 5])
    control, data = encode(ranks, counts)
    back = [decode(np.frombuffer(c.as_py(), np.uint8), np.frombuffer(d.as_py(), np.uint8), n) for c, d, n in zip(control, data, counts)]
    assert np.concatenate(back).tolist() == ranks.tolist()


def test_token_files_round_trip(spark, documents, rows, scratch):
    write_token_files(spark, documents, f"{scratch}/tokens")
    got = read_token_files(spark, f"{scratch}/tokens").withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    want = ids_of("word_bpe_49k.json", [r[1] for r in rows], 2)
    assert Counter((r.doc_id, r.n_tokens, r.crc) for r in got) == Counter((r[0], len(i), checksum(i)) for r, i in zip(rows, want))
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_counts_match_the_library(documents, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    counts = [len(model.encode(r[1] or "")) for r in rows]
    want = Counter((r[0], len((r[1] or "").encode()), n, n > 4096) for r, n in zip(rows, counts))
    assert Counter(map(tuple, token_counts(documents).collect())) == want
    want = [len(i) - 1 for i in ids_of("byte_bpe_50k.json", [r[1] for r in rows], 0)]
    assert sorted(r.n_tokens for r in token_counts(documents, tokenizer_path("byte_bpe_50k.json")).collect()) == sorted(want)


def test_packing_places_every_id_once(spark, documents, rows):
    got = pack_documents(spark, documents, length=64).withColumn("crc", F.crc32("ids")).collect()
    want = defaultdict(list)
    for r, ids in zip(rows, ids_of("byte_bpe_50k.json", [r[1] for r in rows], 0)):
        want[r[0]].append(ids)
    at = 0
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == at and p.offset + p.length <= 64
        assert any(len(ids) == p.doc_tokens and checksum(ids[p.start : p.start + p.length]) == p.crc for ids in want[p.doc_id])
        at += p.length
    assert at == sum(len(ids) for found in want.values() for ids in found)


def test_curve_visits_every_cell_next_to_the_one_before():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_no_documents(spark, no_documents, scratch):
    write_token_files(spark, no_documents, f"{scratch}/tokens")
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
    assert token_counts(no_documents).count() == pack_documents(spark, no_documents).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_the_library(name):
    """Made-up strings full of contractions, digits, marks and white space."""
    draw = random.Random(2)
    letters = "aabcdestTlvrmion éüßñµª²¼\x85\xa0\n\t\x1c\x00\x7f.,'’0123  -_#$中👍"
    texts = ["".join(draw.choices(letters[: draw.choice([20, 40, len(letters)])], k=draw.randint(0, 60))) for _ in range(5000)]
    texts += ["".join(map(chr, draw.choices(range(256), k=8))) for _ in range(5000)]
    texts += ["a" * 100_000, "ab " * 50_000]
    tokenizer = ChunkedTokenizer(tokenizer_path(name))
    got = [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in tokenizer.encode(texts)]
    assert got == [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]


def test_packing_holds_one_python_worker_per_task(spark, documents, monkeypatch):
    plans, stage = {}, packing.stage

    def noted(session, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(session, df, name)

    monkeypatch.setattr(packing, "stage", noted)
    pack_documents(spark, documents)
    assert plans["packing-ids"].count("MapInArrow") == 1
