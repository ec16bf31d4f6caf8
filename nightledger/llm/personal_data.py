"""Personal data in texts, found from anchors outwards.

One Aho-Corasick pass over a text finds the places where personal data can begin or be
recognised: at-signs, plus signs, digits, the ``://`` of addresses and the cues of account
identifiers. A small parser for each kind then finds the exact boundaries and validates.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value
from nightledger.llm.tables import table

ship_by_value(__name__)

# Kinds in the order they are reported. "address" is a web address that carries a login,
# "account" an account number (IBAN) or a credential that follows a cue.
KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_LOGIN = re.compile(r"://[^\s/:@\"'<>]+:[^\s/@\"'<>]+@[^\s\"'<>]+")
_SECRET = re.compile(r"[\"']?\s?[=:]\s?[\"']?([A-Za-z0-9_+/.-]{12,})")
_NAME = re.compile(r"[A-Za-z_]*")
_ACCESS_KEY = re.compile(r"[0-9A-Z]{16}(?![0-9A-Za-z])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])")

# Names of credentials, recognised in any mixture of upper and lower case.
_CUES = ("password", "passwd", "secret", "token", "api_key")
_ANCHORS = {"@": "email", "+": "phone", "://": "address", "AKIA": "key", "IBAN": "iban",
            **{"".join(letters): "secret" for cue in _CUES for letters in itertools.product(*zip(cue, cue.upper(), strict=True))},
            **dict.fromkeys("0123456789", "digit")}

Found = tuple[int, int, bool]  # start, end, valid


def _email(text: str, at: int, floor: int) -> Found | None:
    start = at
    while start > floor and _LOCAL.match(text[start - 1]):
        start -= 1
    domain = _DOMAIN.match(text, at) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, floor: int) -> Found | None:
    match = _IP.match(text, at)
    if not match:
        return None
    parts = [part.lstrip("0") for part in match.group().split(".")]
    return at, match.end(), all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _card(text: str, at: int, floor: int) -> Found | None:
    match = _CARD.match(text, at)
    if not match:
        return None
    digits = [int(c) for c in match.group() if c not in " -"] if match.end() - at <= 40 else []
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return at, match.end(), 16 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0


def _phone(text: str, at: int, floor: int) -> Found | None:
    match = _PHONE.match(text, at)
    return (at, match.end(), 8 <= sum(c.isdigit() for c in match.group()) <= 15) if match else None


def _address(text: str, at: int, floor: int) -> Found | None:
    match = _LOGIN.match(text, at)
    start = at
    while match and start > floor and text[start - 1].isalpha():
        start -= 1
    return (start, match.end(), start < at) if match else None


def _key(text: str, at: int, floor: int) -> Found | None:
    match = _ACCESS_KEY.match(text, at + 4)
    return (at, match.end(), True) if match else None


def _secret(text: str, at: int, floor: int) -> Found | None:
    match = _SECRET.match(text, _NAME.match(text, at).end())
    return (*match.span(1), any(c.isdigit() for c in match.group(1))) if match else None


def _iban(text: str, at: int, floor: int) -> Found | None:
    match = _IBAN.search(text, at + 4, at + 50)
    if not match:
        return None
    number = match.group().replace(" ", "")
    return (*match.span(), int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1)


# For each anchor: the kind it may begin, its parser, and whether a failed try rules out the rest of a digit run.
_PARSERS: dict[str, tuple[tuple[str, Callable[[str, int, int], Found | None]], ...]] = {
    "email": (("email", _email),), "phone": (("phone", _phone),), "address": (("address", _address),),
    "digit": (("ip", _ip), ("card", _card)),
    "key": (("account", _key),), "secret": (("account", _secret),), "iban": (("account", _iban),),
}


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, name in _ANCHORS.items():
        automaton.add_word(anchor, (len(anchor), name))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all personal data in a text, by kind, then start. Spans of one
    kind never overlap; those of different kinds may."""
    spans: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for end, (length, anchor) in automaton.iter(text):
        at = end + 1 - length
        for kind, parse in _PARSERS[anchor]:
            if at < free[kind]:
                continue
            found = parse(text, at, free[kind])
            if found:
                start, free[kind], valid = found
                if valid:
                    spans[kind].append((kind, start, free[kind]))
            elif anchor == "digit":
                free[kind] = _DIGITS.match(text, at).end()
    return [span for kind in KINDS for span in spans[kind]]


def _spans_of(texts: pa.Array) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    automaton = _automaton()
    for value in texts:
        text = value.as_py() or ""
        yield text, find_spans(text, automaton)


def personal_spans(text: Column | str) -> Column:
    """All spans of a text as ``array<struct<kind, start, end>>``, in code points, end exclusive.
    A text that is NULL or empty has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
                         for _, found in _spans_of(texts)], kind)

    return spans(text)


def redacted(text: Column | str) -> Column:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``.
    Where spans overlap, the whole stretch takes the kind of the first. NULL stays NULL."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        valid = texts.is_valid().to_pylist()
        return pa.array([_replace(t, found) if ok else None for ok, (t, found) in zip(valid, _spans_of(texts), strict=True)],
                        pa.string())

    return clean(text)


def _replace(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four base kinds and all spans."""
    found = table(spark, tables_dir, "documents").select("doc_id", personal_spans("text").alias("found"))
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
