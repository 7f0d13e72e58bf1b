"""The labelled lines that the tagger of personal data learns from.

All values are made up by rule; none belongs to anyone.
"""

import random

from tradewire.llm.staging import by_value

by_value(__name__)

#: A line with slots; a slot's words carry its kind as their label.
LINES = [
    "call {phone} before noon", "phone {phone} or fax", "tel: {phone} .", "my number is {phone} thanks", "{phone}", "mobile {phone} , ask for the desk",
    "write to {email} today", "e-mail {email} .", "contact {email} or visit", "{email}",
    "from host {ip} at night", "address {ip} was blocked", "server {ip} ,",
    "card {card} expires soon", "paid with {card} .", "the {card} was charged",
    "password={secret} in the file", "password: {secret} .", "token = {secret} and more", "api_key={secret}", "the key {secret} leaked", "secret {secret} here", "{secret}",
    "in {year} we moved", "chapter {small} of the book", "Version {version} applies", "about {small} people and {small} dogs", "on {date} it rained", "at {time} sharp",
    "costs {price} each", "see page {small} , line {small}", "from {year} to {year}", "order {small} pieces for {price}", "{small} . {small}", "room {room} upstairs", "released {version} in {year}",
    "section {version} , item {small}", "the {ordinal} time", "{large} readers saw it", "isbn {isbn} in print", "follow {handle} there", "under the {licence} license",
]

#: Data without a digit or an at sign, which only the words around it give away, and
#: numbers that look like phone numbers; with ordinary words in the same places.
CUED_LINES = [
    "write to {spelled} today", "{spelled}", "ask {spelled} for it", "mail {spelled} .",
    "password: {phrase} .", "password = {phrase} in the file", "secret: {phrase}", "token: {phrase} and more", "password={phrase} was set", "the passphrase: {phrase} is old",
    "ssn {account} on file", "social security {account} .", "number {card} here", "number {card} .", "iban {iban} is due", "pay to {iban}", "account {iban} was closed",
    "look at the dot below", "aim at each dot on screen", "stare at one dot then rest", "point at a dot and wait",
    "password: required for all", "token = a word or sign", "secret: he never wrote", "password: see below", "token: none given", "the secret: the last chapter", "password: yes",
]
#: What the words of a slot are labelled; other slots hold ordinary words.
LABEL_OF = {kind: kind for kind in ("phone", "email", "ip", "card", "secret")} | {"spelled": "email", "phrase": "secret", "account": "secret", "iban": "secret"}


def _digits(r: random.Random, n: int) -> str:
    return "".join(r.choice("0123456789") for _ in range(n))


def _value(r: random.Random, slot: str) -> str:
    d, name = lambda n: _digits(r, n), lambda n: "".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(n))
    mixed = lambda letters, n: "".join(r.choice(letters + "0123456789") for _ in range(n - 2)) + r.choice(letters) + d(1)
    return r.choice(
        {
            "phone": [f"({d(3)}) 555-{d(4)}", f"{d(3)}-555-{d(4)}", f"+{d(2)} {d(3)} {d(4)} {d(2)}", f"0{d(3)} 555 {d(4)}", f"+1 ({d(3)}) 555-{d(4)}"],
            "email": [f"{name(5)}.{d(2)}@{name(4)}.example", f"{name(6)}@{name(5)}", f"{name(4)}{d(2)}@mail{d(1)}.example.org"],
            "ip": [".".join(str(r.randint(1, 255)) for _ in range(4)) for _ in range(2)],
            "card": [f"4{d(15)}", f"5{d(3)} {d(4)} {d(4)} {d(4)}", f"4{d(3)}-{d(4)}-{d(4)}-{d(4)}"],
            "secret": [mixed("abcdef", r.randint(18, 40)), "AKIA" + mixed("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 16), '"' + mixed("abcdef", 32) + '"', mixed("abcdefghijkLMNOPQRSTU", 24)],
            "year": [f"19{d(2)}", f"20{d(2)}"],
            "small": [str(r.randint(0, 999))],
            "large": [f"{r.randint(1, 999)},{d(3)}", f"{r.randint(1, 99)},{d(3)},{d(3)}", str(r.randint(1000, 99999))],
            "version": [f"{d(1)}.{d(1)}", f"{d(1)}.{d(2)}.{d(1)}", f"v{d(1)}"],
            "date": [f"20{d(2)}-0{d(1)}-1{d(1)}", f"1{d(1)}/0{d(1)}/20{d(2)}", f"1{d(1)}.0{d(1)}.19{d(2)}"],
            "time": [f"1{d(1)}:{d(2)}", f"{d(1)}pm"],
            "price": [f"${d(2)}.{d(2)}", f"{d(2)}%", f"€{d(3)}"],
            "room": [f"{r.choice('ABC')}{d(3)}", f"{d(1)}b"],
            "ordinal": ["1st", "2nd", "3rd", f"{d(1)}4th"],
            "isbn": [f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}"],
            "handle": [f"@{name(6)}", f"@{name(4)}{d(2)}"],
            "licence": ["MIT-0", "GPL-3.0", "BSD-3-Clause"],
        }[slot]
    )


def _cued_value(r: random.Random, slot: str) -> str:
    d, name = lambda n: _digits(r, n), lambda n: "".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(n))
    at, dot = r.choice([("at", "dot"), ("[at]", "[dot]"), ("(at)", "(dot)"), ("at", "dot")])
    return r.choice(
        {
            "spelled": [f"{name(5)} {at} {name(7)} {dot} {end}" for end in ("org", "com", "net", f"{name(4)} {dot} org")],
            "phrase": [name(r.randint(12, 28)) for _ in range(2)],
            "account": [f"{d(3)}-{d(2)}-{d(4)}"],
            "iban": [f"{r.choice(['DE', 'FR', 'GB'])}{d(2)} {d(4)} {d(4)} {d(4)} {d(4)} {d(2)}"],
        }[slot]
    )


def labelled_lines(copies: int = 8) -> list[tuple[list[str], list[str]]]:
    """(words, labels) of every line with ``copies`` sets of values; the label of
    an ordinary word is the empty string."""
    r, found = random.Random(5), []
    for line in (LINES + CUED_LINES) * copies:
        words, labels = [], []
        for part in line.split(" "):
            head, brace, rest = part.partition("{")
            kind = rest.rstrip("}")
            value = head + (_cued_value if kind in ("spelled", "phrase", "account", "iban") else _value)(r, kind) if brace else part
            for word in value.split(" "):
                words.append(word)
                labels.append(LABEL_OF.get(kind, ""))
        found.append((words, labels))
    return found
