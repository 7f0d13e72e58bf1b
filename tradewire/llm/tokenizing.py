"""Token ids of whole texts from public tokenizer files, a chunk at a time.

A tokenizer never merges across the boundaries used here, so a text's ids are
those of its chunks, one after another.  Most chunks are words that the worker
has met before: it encodes each different chunk once, in batches, and keeps the
result for its later tasks.

Plain Latin texts skip the chunks where the vocabulary allows it: a second, faster
library with the same merges encodes them whole.
"""

import json
import os
import re
from array import array

import numpy as np

from tradewire.llm.staging import by_value, release_memory, worker_state

by_value(__name__)

#: With this many chunks, or this many characters, a worker's chunks become its
#: older ones, which it forgets the next time unless they are met again.
KEPT_CHUNKS, KEPT_CHARACTERS = 250_000, 8 << 20
#: White space as the tokenizers' own patterns see it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

LATIN_SPACES = "\t\n\v\f\r \x85\xa0"
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
WORD_END = "</w>"
#: How vocabularies with word ends split a text, after lower-casing it.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the
    others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}


def _plain_encoder(stored: dict, tokenizer):
    """Encodes texts in which no two white spaces meet, or None where the
    vocabulary does not allow it.

    ``tiktoken`` joins whatever two neighbours form the earliest token, whichever
    pair the merge list names.  That is the same when the merged tokens have
    ascending ids and each comes out whole when encoded alone.
    """
    before = stored["pre_tokenizer"] or {}
    if stored["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
        return None
    byte = {chr(b): b for b in range(256)} | {chr(c): b for b, c in _byte_letters().items()}
    vocabulary = stored["model"]["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
    order = [vocabulary[token] for token in merged]
    if any(a >= b for a, b in zip(order, order[1:])) or any(len(tokenizer.model.tokenize(token)) != 1 for token in merged):
        return None
    import tiktoken

    single = [token for token in vocabulary if len(token) == 1]
    ranks = {bytes(map(byte.get, token)): vocabulary[token] for token in [*single, *merged]}
    words = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
    return tiktoken.Encoding("plain", pat_str=words, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _word_encoder(stored: dict, tokenizer):
    """The same for a lower-case vocabulary whose words have their own last letters
    (``o</w>``).  A space after every word stands for its end: no word holds one,
    and joining it to the last letter comes first, before all merges."""
    steps = [step["type"] for step in (stored["normalizer"] or {}).get("normalizers", [])]
    splits = (stored["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("pattern") != {"Regex": WORD_PATTERN} or stored["model"]["end_of_word_suffix"] != WORD_END:
        return None
    import tiktoken
    from tokenizers.models import BPE

    vocabulary = stored["model"]["vocab"]
    merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
    merged = [a.removesuffix(WORD_END) + b for a, b in merges]
    inside = BPE(vocabulary, [m for m in merges if not m[1].endswith(WORD_END)]).tokenize
    whole = lambda token: len(tokenizer.model.tokenize(token.removesuffix(WORD_END)) if token.endswith(WORD_END) else inside(token)) == 1
    first = [token for token in vocabulary if len(token.removesuffix(WORD_END)) == 1]
    order = [max(map(vocabulary.get, first)), *(vocabulary[token] for token in merged)]
    if any(a >= b for a, b in zip(order, order[1:])) or not all(map(whole, merged)):
        return None
    byte = {chr(b): b for b in range(256)} | {chr(c): b for b, c in _byte_letters().items()}
    as_bytes = lambda token: bytes(map(byte.get, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END)
    # Tokens of one byte need ranks for all bytes; the space alone never comes out.
    ranks = {as_bytes(token): vocabulary[token] for token in [*first, *merged]}
    ranks[b" "] = len(vocabulary) + 1
    encode = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    words = re.compile(f"{CONTRACTIONS}|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^{SPACE}{LATIN_LETTERS}{LATIN_NUMBERS}]+").findall
    return lambda text: encode(" ".join([*words(text.lower()), ""]))


class ChunkedTokenizer:
    """``encode`` gives each text's ids, as the ``tokenizers`` library does
    without added special tokens, as little-endian bytes of ``dtype``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: A word with the space before it; white space that ends before a
        #: word's own space; other white space.
        self.pattern = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
        self.unplain = re.compile(f"[{SPACE}] |^ | $").search
        #: Special strings are cut out of a text before anything else, which can
        #: join the white space around them; such texts are encoded whole.
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)").search
        #: Letters followed by punctuation: always separate tokens.  Apostrophes
        #: are left out, since contractions join them to letters.
        self.two_parts = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]+)").fullmatch
        self.folds_case = "Lowercase()" in str(self.tokenizer.normalizer)
        self.drops_spaces = self.tokenizer.encode(" a").ids == self.tokenizer.encode("a").ids
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        #: Letters, perhaps after a space, are one word to every step before the
        #: merges, so the merge model alone can encode them, several times faster.
        self.letters = re.compile(" ?([A-Za-zÀ-ÖØ-öø-ÿ]+)").fullmatch
        self.byte_letters = _byte_letters()
        self.merges = self.tokenizer.model
        probe = ["a", " Ab", " Élan", "THE", " straße"]
        self.merges_alone = [self._merge(p) for p in probe] == self._encode(probe)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.encode_words = _word_encoder(stored, self.tokenizer)
        self.encode_plain = self.encode_words or _plain_encoder(stored, self.tokenizer)
        del stored
        release_memory()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.characters = 0

    def chunks(self, text: str) -> list[str]:
        """In plain text every space belongs to the word after it."""
        if self.unplain(text) or "\0" in text:
            return self.pattern(text)
        return text.split(" ") if self.drops_spaces else text.replace(" ", "\0 ").split("\0")

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> bytes:
        word = word.lower() if self.folds_case else word
        word = (word.lstrip(" ") if self.drops_spaces else word).encode().decode("latin-1").translate(self.byte_letters)
        return array(self.code, [t.id for t in self.merges.tokenize(word)]).tobytes()

    def _learn(self, new: set[str]) -> None:
        """Add chunks to those known; a word with punctuation is put together from
        the two."""
        known, merge, letters = self.known, self._merge, self.letters
        rest = new
        if self.merges_alone:
            rest = []
            for chunk in new:
                if letters(chunk):
                    known[chunk] = merge(chunk)
                else:
                    rest.append(chunk)
        whole = []
        for chunk in rest:
            parts = self.merges_alone and self.two_parts(chunk)
            if parts:
                word, marks = parts.groups()
                if marks not in known:
                    known[marks] = self._encode([marks])[0]
                known[chunk] = (known.get(word) or merge(word)) + known[marks]
            else:
                whole.append(chunk)
        for i in range(0, len(whole), 20_000):
            known.update(zip(whole[i : i + 20_000], self._encode(whole[i : i + 20_000])))

    def _is_plain(self, text: str) -> bool:
        """Latin-1 only, whose letters no Unicode version changes; no special
        strings, and no two white spaces in a row where those are encoded too."""
        try:
            text.isascii() or text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        if self.encode_words:
            return not self.special(text)
        spaces = [s for s in LATIN_SPACES if s in text]
        return not any(a + b in text for a in spaces for b in spaces) and not self.special(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.encode_plain:
            return self._encode_chunks(texts)
        found = [array(self.code, self.encode_plain(t)).tobytes() if self._is_plain(t) else None for t in texts]
        others = iter(self._encode_chunks([t for t, ids in zip(texts, found) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _encode_chunks(self, texts: list[str]) -> list[bytes]:
        chunks = [None if self.special(t) else self.chunks(t) for t in texts]
        if len(self.known) > KEPT_CHUNKS or self.characters > KEPT_CHARACTERS:
            self.older, self.known, self.characters = self.known, {}, 0
        new = set().union(*filter(None, chunks)).difference(self.known)
        self.characters += sum(map(len, new))
        again = new.intersection(self.older)
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        self._learn(new - again)
        known = self.known.__getitem__
        return [self._encode([t])[0] if found is None else b"".join(map(known, found)) for t, found in zip(texts, chunks)]


def chunked_tokenizer(path: str) -> ChunkedTokenizer:
    return worker_state(f"tokenizer {path}", lambda: ChunkedTokenizer(path))
