"""A plain-Python model of the message rules, one message at a time.

It is written from the rules, not from the Spark code, and serves as the
brute-force answer the Spark queries are compared with.
"""

import gzip
import re
import zlib

SOH = "\x01"
HEADER = {
    "8", "9", "35", "34", "43", "49", "50", "52", "56", "57", "90", "91", "97", "115", "116", "122", "128",
    "129", "142", "143", "144", "145", "212", "213", "347", "369", "627", "628", "629", "630",
}
TRAILER = {"10", "89", "93"}
TAGS = ["35", "49", "52", "60", "75", "600", "609"]


def jtrim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def decode(type_, raw):
    """(compressed, text) where text is None when the row cannot be decoded."""
    compressed = type_ is not None and type_.startswith("COMP_")
    if type_ is None or raw is None:
        return compressed, None
    data = bytes(raw)
    if compressed:
        try:
            d = zlib.decompressobj(wbits=31)
            out = d.decompress(data)
            if not d.eof:
                return compressed, None
            rest = d.unused_data
            if rest:
                out += gzip.decompress(rest)
            data = out
        except Exception:
            return compressed, None
    return compressed, data.decode("utf-8", errors="replace")


def route(type_):
    if type_ is None:
        return None
    t = jtrim(type_)
    if t.endswith("FIX"):
        return "FIX"
    if t.endswith("TXT"):
        return "TXT"
    return "XML"


def fix_pieces(text):
    if text.endswith(SOH):
        text = text[:-1]
    return text.split(SOH)


def fix_well_formed(text):
    p = fix_pieces(text)
    if len(p) < 3:
        return False
    if not all(re.match(r"[0-9]+=", x) for x in p):
        return False
    return p[0].startswith("8=") and p[1].startswith("9=") and p[2].startswith("35=")


def fix_fields(text):
    out, seen = [], {}
    for i, piece in enumerate(fix_pieces(text)):
        tag, value = piece.split("=", 1)
        seen[tag] = seen.get(tag, 0) + 1
        section = "header" if tag in HEADER else "trailer" if tag in TRAILER else "body"
        out.append((i + 1, section, tag, seen[tag], value))
    return out


def fix_tags(text, last=False):
    vals = {}
    for _, _, tag, _, value in fix_fields(text):
        if tag in TAGS and (last or tag not in vals):
            vals[tag] = value
    return tuple(vals.get(t, "") for t in TAGS)


def fix_checks(text):
    b = text.encode("utf-8")
    body = b[:-1] if b.endswith(b"\x01") else b
    pieces = body.split(b"\x01")
    if not pieces[-1].startswith(b"10="):
        return False, False
    before = body[: len(body) - len(pieces[-1])]
    value = pieces[-1][3:]
    checksum = len(value) == 3 and value.isdigit() and int(value) == sum(before) % 256
    start = len(pieces[0]) + 1 + len(pieces[1]) + 1
    declared = pieces[1][2:]
    length = declared.isdigit() and int(declared) == len(before) - start
    return checksum, length


NAME_START = (
    ":A-Z_a-zÀ-ÖØ-öø-˿Ͱ-ͽͿ-῿‌-‍⁰-↏"
    "Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000effff"
)
NAME_RE = re.compile(f"[{NAME_START}][{NAME_START}\\-.0-9·̀-ͯ‿-⁀]*")


def stv_lines(text):
    if text == "":
        return [""]
    lines = text.split("\n")
    while lines and lines[-1] == "":
        lines.pop()
    return lines


def stv_entries(text):
    """List of (line_no, kind, name, member, value, value_full), or None when
    the line test fails."""
    out = []
    for n, line in enumerate(stv_lines(text), 1):
        close = line.find("}")
        opening = line.find("{")
        if close < 0 or (opening >= 0 and close < opening):
            return None
        key = line[opening + 1: close]
        parts = line.split("=")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        value = parts[1] if len(parts) > 1 else None
        value_full = line[line.index("=") + 1:] if "=" in line else None
        if "[" in key:
            kind, name, member = "array", key[: key.index("[")], None
        elif "." in key:
            kind, name, member = "object", key[: key.index(".")], key[key.index(".") + 1:]
        else:
            kind, name, member = "property", key, None
        out.append((n, kind, name, member, value, value_full))
    return out


def esc(s):
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def stv_xml(text):
    """The XML form, or None when the message is rejected."""
    entries = stv_entries(text)
    if entries is None:
        return None
    arrays, objects = {}, {}
    props = []
    for _, kind, name, member, value, _ in entries:
        if kind == "property":
            if value is not None:
                props.append((name, value))
        elif kind == "array":
            if value is None or not NAME_RE.fullmatch(name):
                return None
            arrays.setdefault(name, []).append(value)
        else:
            if not NAME_RE.fullmatch(name):
                return None
            objects.setdefault(name, {})[member] = value
    for members in objects.values():
        if any(v is None for v in members.values()):
            return None
    out = ["<message><data>"]
    out += [f'<property name="{esc(k)}" value="{esc(jtrim(v))}"/>' for k, v in props]
    for name in sorted(arrays, key=lambda s: s.encode("utf-8")):
        out.append(f"<{name}>" + "".join(f'<entry value="{esc(jtrim(v))}"/>' for v in arrays[name]) + f"</{name}>")
    for name in sorted(objects, key=lambda s: s.encode("utf-8")):
        members = objects[name]
        body = "".join(
            f'<property name="{esc(m)}" value="{esc(jtrim(members[m]))}"/>'
            for m in sorted(members, key=lambda s: s.encode("utf-8"))
        )
        out.append(f"<{name}>{body}</{name}>")
    out.append("</data></message>")
    return "".join(out)


def outcome(type_, raw):
    """(outcome, stage) of one envelope."""
    _, text = decode(type_, raw)
    if text is None:
        return "DEAD", "decode"
    fmt = route(type_)
    if fmt == "FIX":
        return ("FIX", None) if fix_well_formed(text) else ("DEAD", "fix")
    if fmt == "TXT":
        return ("XML_TXT", None) if stv_xml(text) is not None else ("DEAD", "stv")
    return "XML_TXT", None
