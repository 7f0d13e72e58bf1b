"""Personal data and secrets in whole texts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that are written in full.  A linear-chain conditional random field adds
what they miss, such as local phone numbers, spelled credentials and addresses
with a word for the at sign.  It reads word shapes and neighbouring words.

Only some words can be personal data: those with a digit or an at sign, the one after
``password:`` and the like, and those of an address such as ``ana at mail dot org``.  All
others are fixed as ordinary words, and a chain that passes through a fixed label splits
there, so decoding just the runs of possible words gives the best labelling of a whole text.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.pii_examples import labelled_lines
from tradewire.llm.staging import by_value, release_memory
from tradewire.llm.words import slices, text_bytes

by_value(__name__)

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = ["", *KINDS]
FEATURES = 1 << 13

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
#: A match can only begin at the start of a run of digits; saying so keeps long
#: runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
TELLING = re.compile(r"[0-9@]")
EDGES = "\"'.,;:!?()[]{}<>"


def _emails(text: str):
    low, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        low = found.end() if found else at + 1
        at = text.find("@", low)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans written in full, by kind and start, in characters."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return spans


def _shape(word: str) -> str:
    """``+49`` -> ``+0``, ``AKIA12ab`` -> ``A0a``: one character per run."""
    kinds = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64])
    return "".join(k for k, _ in groupby(kinds))[:12]


def _features(word: str, before: str, after: str) -> list[int]:
    core = word.strip(EDGES)
    digits = sum(map(str.isdigit, core))
    facts = [
        "any", "shape " + _shape(core), "edge " + _shape(word)[:2], f"length {min(len(core) // 4, 8)}", f"digits {min(digits, 20)}",
        f"mixed {digits > 2 and len(core) - digits > 2}", "before " + before.strip(EDGES).lower()[-12:], "before shape " + _shape(before)[-3:], "after shape " + _shape(after)[:3],
    ]
    # A plain, repeatable hash: Python's own differs between processes.
    return [int.from_bytes(fact.encode()[-24:], "little") % 1_000_003 * 7919 % FEATURES for fact in facts]


class Tagger:
    """A linear-chain conditional random field with one label per word."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move  # features x labels, labels x labels

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[features].sum(-2)

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each chain (words x features), by Viterbi over
        all chains of similar length at once."""
        found = [None] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        for _, same in groupby(order, key=lambda i: len(chains[i])):
            same = list(same)
            score = self.scores(np.stack([chains[i] for i in same]))
            # Chains begin and end at ordinary words.
            best, back = score[:, 0] + self.move[0], []
            for t in range(1, score.shape[1]):
                paths = best[:, :, None] + self.move
                back.append(paths.argmax(1))
                best = paths.max(1) + score[:, t]
            labels = [(best + self.move[:, 0]).argmax(1)]
            for step in reversed(back):
                labels.append(step[np.arange(len(same)), labels[-1]])
            for i, path in zip(same, np.stack(labels[::-1], 1)):
                found[i] = path
        return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def train_tagger(lines: list[tuple[list[str], list[str]]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> Tagger:
    """Fit on labelled lines (words, labels) by the gradient of the likelihood,
    with expected counts from the forward and backward sums."""
    emit, move = np.zeros((FEATURES, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
    seen = [np.full_like(emit, 1e-6), np.full_like(move, 1e-6)]
    chains = []
    for words, labels in lines:
        for run in _runs(words):
            chains.append((np.array([_features(*_around(words, i)) for i in run]), np.array([LABELS.index(labels[i]) for i in run])))
    for _ in range(rounds):
        d_emit, d_move = -decay * emit, -decay * move
        for features, gold in chains:
            score = emit[features].sum(1)
            n = len(score)
            ahead, behind = np.empty_like(score), np.empty_like(score)
            ahead[0], behind[-1] = score[0] + move[0], move[:, 0]
            for t in range(1, n):
                ahead[t] = _log_sum(ahead[t - 1][:, None] + move, 0) + score[t]
                behind[-1 - t] = _log_sum(move + score[n - t] + behind[n - t], 1)
            total = _log_sum(ahead[-1] + move[:, 0], 0)
            error = -np.exp(ahead + behind - total)
            error[np.arange(n), gold] += 1
            np.add.at(d_emit, features, error[:, None, :] / len(chains))
            for t in range(1, n):
                d_move -= np.exp(ahead[t - 1][:, None] + move + score[t] + behind[t] - total) / len(chains)
                d_move[gold[t - 1], gold[t]] += 1 / len(chains)
            d_move[0] += error[0] / len(chains)
            d_move[:, 0] += error[-1] / len(chains)
        for value, step, past in ((emit, d_emit, seen[0]), (move, d_move, seen[1])):
            past += step**2
            value += rate * step / np.sqrt(past)
    return Tagger(emit.astype(np.float32), move.astype(np.float32))


def _around(words: list[str], i: int) -> tuple[str, str, str]:
    return words[i], words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else ""


def _runs(words: list[str]) -> list[list[int]]:
    """Neighbouring words that can be personal data."""
    ends = np.cumsum([len(word) + 1 for word in words])
    return [[int(np.searchsorted(ends, start, "right")) for start, _ in run] for run in _possible_words(" ".join(words))]


WORD = re.compile(r"\S+")
#: The word before a possible one, that word, and the one after, without scanning
#: the words between.
BEFORE = 200
ASSIGNED = re.compile(r"[:=]\s*(?=\S)")
SECRET_NAMES = ("password", "passwd", "passphrase", "secret", "token", "api_key", "api-key", "apikey", "api key")
AT_WORDS = frozenset(["at", *(f"{a}at{b}" for a, b in ("[]", "()", "{}", "<>"))])
DOT_WORDS = frozenset(word.replace("at", "dot") for word in AT_WORDS)
#: A word of its own, in brackets or not.
SPELLED_DOT = re.compile(r"(?:(?<=\s)|(?<=\s[\[({<]))[Dd][Oo][Tt][\])}>]?(?=\s)")
#: What every text with such words contains.
CUES = "(?i)dot|pass|secret|token|api.?key"


def _word_at(text: str, at: int) -> tuple[int, int]:
    start = at
    while start and not text[start - 1].isspace():
        start -= 1
    return start, WORD.match(text, at).end()


def _words_with_digits(text: str):
    end, hit = 0, TELLING.search(text)
    while hit:
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, hit.start()).end()
        yield start, end
        hit = TELLING.search(text, end)


def _assigned_secrets(text: str):
    """The word that a colon or an equals sign gives to a password or the like."""
    end = 0
    for sign in ASSIGNED.finditer(text):
        if sign.end() >= end and text[max(0, sign.start() - 12) : sign.start()].rstrip(" \"'").lower().endswith(SECRET_NAMES):
            start, end = _word_at(text, sign.end())
            yield start, end


def _spelled_addresses(text: str):
    """The words of ``name at host dot domain``, with further ``dot`` parts."""
    for hit in SPELLED_DOT.finditer(text):
        words, at = [], hit.start()
        while len(words) < 4:  # dot, host, at, name
            words.append(_word_at(text, at))
            at = words[-1][0] - 1
            while at >= 0 and text[at].isspace():
                at -= 1
            if at < 0:
                break
        after = WORD.search(text, words[0][1])
        link = text[slice(*words[2])].lower() if len(words) == 4 and words[2][1] - words[2][0] <= 5 else ""
        if after and (link in AT_WORDS or link in DOT_WORDS):
            yield from (*words, after.span())


def _possible_words(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words that can be personal data, as (start, end)."""
    runs = []
    for start, stop in sorted({*_words_with_digits(text), *_assigned_secrets(text), *_spelled_addresses(text)}):
        if runs and not text[runs[-1][-1][1] : start].strip():
            runs[-1].append((start, stop))
        else:
            runs.append([(start, stop)])
    return runs


def _neighbour(text: str, at: int, back: bool) -> str:
    words = (text[max(0, at - BEFORE) : at] if back else text[at : at + BEFORE]).split()
    return (words[-1] if back else words[0]) if words else ""


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    chains, places = [], []
    for t, text in enumerate(texts):
        for run in _possible_words(text):
            words = [_neighbour(text, run[0][0], True), *(text[a:b] for a, b in run), _neighbour(text, run[-1][1], False)]
            chains.append(np.array([_features(words[i], words[i - 1], words[i + 1]) for i in range(1, len(words) - 1)]))
            places.append((t, run))
    found = [[] for _ in texts]
    for (t, run), labels in zip(places, tagger.decode(chains)):
        for label, part in groupby(zip(labels, run), key=lambda x: x[0]):
            if label:
                part = [place for _, place in part]
                start, end = part[0][0], part[-1][1]
                while start < end and texts[t][start] in "\"'([{<=,;:":
                    start += 1
                while end > start and texts[t][end - 1] in EDGES:
                    end -= 1
                if end > start:
                    found[t].append((LABELS[label], start, end))
    return found


def _plausible(kind: str, value: str) -> bool:
    """What word shapes can't tell: a card's check digit, the range of an address."""
    if kind == "card":
        return _luhn(DIGITS.sub("", value))
    return kind != "ip" or all(len(p) < 4 and int(p or 0) < 256 for p in DIGITS.split(value))


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text the pattern's spans, and those with the tagger's: it adds a
    span where it touches none of the pattern's."""
    result = []
    for text, more in zip(texts, _tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        taken = sorted(s[1:] for s in base)
        starts = [s for s, _ in taken]
        added = []
        for kind, start, end in more:
            if not _plausible(kind, text[start:end]):
                continue
            i = np.searchsorted(starts, end) if taken else 0
            if not any(b > start for _, b in taken[max(0, i - 4) : i]):
                added.append((kind, start, end))
        result.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return result


SPAN = "array<struct<kind:string,start:long,end:long>>"


def _find(weights, redact: bool):
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def find(batches):
        tagger = Tagger(*weights.value)
        telling = np.zeros(256, bool)
        telling[list(b"0123456789@")] = True
        for batch in batches:
            at = 0
            for _, part in slices(batch.column("text")):
                data, offsets = text_bytes(part)
                hits = np.diff(np.concatenate([[0], np.cumsum(telling[data])])[offsets]) > 0
                hits |= pc.match_substring_regex(part, CUES).fill_null(False).to_numpy(zero_copy_only=False)
                rows = np.flatnonzero(hits)
                spans = dict(zip(rows.tolist(), all_spans(part.take(pa.array(rows)).to_pylist(), tagger)))
                rest = batch.slice(at, len(part))
                at += len(part)
                if redact:
                    texts = part.to_pylist()
                    for i, (_, found) in spans.items():
                        texts[i] = redacted(texts[i], found)
                    yield rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
                else:
                    both = [spans.get(i, ([], [])) for i in range(len(part))]
                    rest = rest.drop_columns(["text"])
                    yield rest.append_column("base", pa.array([as_rows(b) for b, _ in both], span)).append_column("spans", pa.array([as_rows(s) for _, s in both], span))
        release_memory()

    return find


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with ``<kind>`` in place of each span; of spans that overlap, the
    first gives its name to all of them."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _trained_weights(spark: SparkSession):
    tagger = train_tagger(labelled_lines())
    return spark.sparkContext.broadcast((tagger.emit, tagger.move))


def find_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, base, spans)``: arrays of ``kind``,
    ``start`` and ``end`` in characters, by kind and start.  ``base`` has the
    pattern's spans, ``spans`` the tagger's too.  Null and empty texts have none."""
    return documents.select("doc_id", "text").mapInArrow(_find(_trained_weights(spark), redact=False), f"doc_id long, base {SPAN}, spans {SPAN}")


def redact_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """All rows and columns, with ``<kind>`` in place of personal data in ``text``.
    Null texts stay null."""
    return documents.mapInArrow(_find(_trained_weights(spark), redact=True), documents.schema)
