"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URL schemes and words that
announce an account or a secret.  Around each anchor a small parser reads the
longest span of its kind and validates it.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE = KINDS[:4]
#: Words that announce an identifier, in lower case; they also count capitalised and in capitals.
CUES = {"account": "account", "acct": "account", "iban": "account", "passport": "account", "ssn": "account",
        "password": "secret", "passwd": "secret", "token": "secret", "secret": "secret", "api_key": "secret"}
SCHEMES = ("http://", "https://", "ftp://")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"']+")
#: What may stand between a cue and its value; a value is not itself a cue that announces the next word.
_GAP = (r"(?i:[\"']?(?: ?(?:no|nr|number|id)\b\.?)?\s{0,2}[:=#]?\s{0,2}"
        rf"(?![\"']?(?:{'|'.join(CUES)})(?![A-Za-z0-9_.-])))")
_VALUES = {
    "account": re.compile(_GAP + r"[\"']?([A-Za-z0-9][A-Za-z0-9-]{5,}+)"),
    # in quotes anything but blanks, otherwise the characters of keys, hashes and usual passwords
    "secret": re.compile(_GAP + r"(?![\"']?[A-Za-z]++://)(?:\"([^\s\"]{6,}+)\"|'([^\s']{6,}+)'|"
                         r"[\"']?((?:[A-Za-z0-9]|(?<=[\s:=#\"'])[_$/+!@%^~])[A-Za-z0-9_$/+!@%^~*.:=#?-]{5,}+))"),
}
_IBAN = re.compile(_GAP + r"[\"']?([A-Z]{2}[0-9]{2}(?:[ \xa0-]?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for c in "0123456789":
        found.add_word(c, ("digit", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for cue, kind in {**dict.fromkeys(SCHEMES, "url"), **CUES}.items():
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 % 9 if d != "9" else 9 for d in digits[-2::-2])) % 10 == 0


def _iban(text: str, at: int) -> tuple[int, int, bool] | None:
    """The longest valid IBAN after a cue that ends at ``at``, in groups of any length."""
    m = _IBAN.match(text, at)
    value = m[1] if m else ""
    while value:
        plain = re.sub("[^A-Z0-9]", "", value)
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return m.start(1), m.start(1) + len(value), True
        # the last group may be the next word of the text
        value = value[:max(value.rfind(c) for c in " \xa0-") + 1][:-1]
    return None


def _value(kind: str, text: str, at: int) -> tuple[int, int, bool] | None:
    """The value after a cue that ends at ``at``, and whether it has the digits of an identifier."""
    m = _VALUES[kind].match(text, at)
    if not m:
        return None
    value = m[m.lastindex]
    if m.lastindex == 3:
        value = value.rstrip(".:?")  # ends of sentences
    digits = sum(c in "0123456789" for c in value)
    long_key = kind == "secret" and len(value) >= 20 and digits > 0
    return m.start(m.lastindex), m.start(m.lastindex) + len(value), len(value) >= 6 and (digits >= 4 or long_key)


def find(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in ``KINDS``, end) in code points, sorted; none for null."""
    spans = []
    text = text or ""
    done = dict.fromkeys(("email", "ip", "card", "phone", "url", "value"), 0)
    for last, (kind, length) in _ANCHORS.iter(text):
        at = last + 1 - length
        if kind == "digit":
            if at >= done["card"]:
                m = _CARD.match(text, at)
                done["card"] = m.end() if m else at + 1
                if m:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, 2, m.end()))
            if at >= done["ip"]:
                m = _IP.match(text, at)
                done["ip"] = (m or _DIGITS.match(text, at)).end()
                if m and all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups()):
                    spans.append((at, 1, m.end()))
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append((start, 0, m.end()))
        elif kind == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((at, 3, m.end()))
        elif kind == "url":
            if at >= done["url"] and (m := _URL.match(text, last + 1)):
                done["url"] = m.end()
                end = last + 1 + len(m[0].rstrip(".,;:!?)"))
                if end > last + 1:
                    spans.append((at, 4, end))
        elif (at >= done["value"] or last + 2 >= done["value"]) and not (at and text[at - 1].isalnum()):
            if span := (kind == "account" and _iban(text, last + 1)) or _value(kind, text, last + 1):
                start, end, valid = span
                done["value"] = end
                if valid:
                    spans.append((start, KINDS.index(kind), end))
    return sorted(spans)


def _told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans`` and
    ``has_personal_data``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and then by kind.
    ``base_sha256`` is the digest of the same list of the four counted kinds alone.  Null counts as empty:
    no spans.  Repeated rows stay repeated.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find(t) for t in batch.pop("text")]
            for k, kind in enumerate(BASE):
                batch[f"n_{kind}"] = [sum(s[1] == k for s in spans) for spans in found]
            base = (_told([s for s in spans if s[1] < len(BASE)]) for spans in found)
            yield batch.assign(base_sha256=[hashlib.sha256(b.encode()).hexdigest() for b in base],
                               spans=[_told(s) for s in found], has_personal_data=[bool(s) for s in found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
        "has_personal_data boolean")
