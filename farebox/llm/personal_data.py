"""Personal data in texts, found by anchors.

An Aho-Corasick automaton runs over each text once and stops at anchors: at
signs, plus signs, digits, schemes and words that announce an identifier. A
small parser for each anchor then reads outwards to the exact boundaries and
checks what it has read, so no pattern is ever tried where it cannot match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Words that announce an account number or an identity document, and words that announce a credential.
NUMBER_CUES = ("account", "iban", "passport", "ssn")
CREDENTIAL_CUES = ("api_key", "apikey", "passwd", "password", "secret", "token")

_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HOST = re.compile(r"://[^\s\"'<>|]*[A-Za-z0-9/]")
_SCHEMES = ("http", "https", "ftp", "ssh")
_LEAD = r"[\s_]*(?:(?:number|no|id|key)\b\.?)?[\s:=#\"']{1,6}"
_ACCOUNT = re.compile(_LEAD + r"([A-Za-z0-9][A-Za-z0-9_-]{6,}[A-Za-z0-9])", re.IGNORECASE)
_IBAN = re.compile(_LEAD + r"([A-Z]{2}[0-9]{2}(?:[\s-]?[A-Z0-9]{4}){2,7}(?:[\s-]?[A-Z0-9]{1,3})?)(?![A-Z0-9])",
                   re.IGNORECASE | re.ASCII)
_SOCIAL = re.compile(_LEAD + r"([0-9]{3}[\s-][0-9]{2}[\s-][0-9]{4})(?![0-9])", re.IGNORECASE)
# What is assigned to a credential's name: a quoted string, or all up to the next white space but for closing marks.
_CREDENTIAL = re.compile(r"""(?:[_-]\w{1,40}+|\s++(?:number|no|id|key)\b)?+\s*+["']?+\s*+[:=]{1,2}+>?+\s*+
                         (?:"([^"\n]+)"|'([^'\n]+)'|["']?+(\S*[^\s.,;"']))""", re.IGNORECASE | re.VERBOSE)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL_CHARACTERS:
        start -= 1
    found = _DOMAIN.match(text, at) if start < at else None
    return (start, found.end(), True) if found else None


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _IP.match(text, at)
    return found and (at, found.end(), all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                           for p in found[0].split(".")))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 9 <= sum(c.isdigit() for c in found[0]) <= 15)


def _address(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and "a" <= text[start - 1].lower() <= "z":
        start -= 1
    found = _HOST.match(text, at)
    return found and (start, found.end(), text[start:at].lower() in _SCHEMES)


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _ACCOUNT.match(text, at)
    return found and (found.start(1), found.end(1), sum(c in "0123456789" for c in found[1]) >= 4)


def _is_iban(text: str) -> bool:
    """Whether the number, turned so that its country comes last and with letters read as 10 to 35, leaves 1 over 97."""
    signs = re.sub(r"[\s-]", "", text)
    return len(signs) >= 15 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def _number(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An IBAN or a social security number, in groups or not, or any other account number in one piece."""
    found = _IBAN.match(text, at)
    if found:
        start, end = found.span(1)
        # Short words after the number look like more groups of it.
        for last in [end, *(start + gap.start() for gap in reversed([*re.finditer(r"[\s-]", found[1])]))]:
            if _is_iban(text[start:last]):
                return start, last, True
    found = _SOCIAL.match(text, at)
    return (*found.span(1), True) if found else _account(text, at, free)


def _credential(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """Whatever is assigned to the credential's name; without a sign between them, only what looks like an account."""
    found = _CREDENTIAL.match(text, at)
    return (*found.span(found.lastindex), True) if found else _account(text, at, free)


# What each anchor may begin: kind and parser.
_Parser = Callable[[str, int, int], tuple[int, int, bool] | None]
_AT_SIGN: tuple[tuple[str, _Parser], ...] = (("email", _email),)
_DIGIT: tuple[tuple[str, _Parser], ...] = (("ip", _ip), ("card", _card))
_PLUS: tuple[tuple[str, _Parser], ...] = (("phone", _phone),)
_SCHEME: tuple[tuple[str, _Parser], ...] = (("address", _address),)
_NUMBER_CUE: tuple[tuple[str, _Parser], ...] = (("account", _number),)
_CREDENTIAL_CUE: tuple[tuple[str, _Parser], ...] = (("account", _credential),)


@lru_cache(maxsize=1)
def _anchors():
    """The automaton. A value says from where its parsers read, counted from the anchor's last character."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    automaton.add_word("@", (0, _AT_SIGN))
    automaton.add_word("+", (0, _PLUS))
    automaton.add_word("://", (-2, _SCHEME))
    for digit in "0123456789":
        automaton.add_word(digit, (0, _DIGIT))
    for cues, parsers in ((NUMBER_CUES, _NUMBER_CUE), (CREDENTIAL_CUES, _CREDENTIAL_CUE)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (1, parsers))
    automaton.make_automaton()
    return automaton


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and then by kind.

    Spans of one kind never overlap; a candidate that fails its check still
    blocks its characters for its kind.
    """
    spans, free = [], dict.fromkeys(KINDS, 0)
    for last, (shift, parsers) in _anchors().iter(text):
        at = last + shift
        if parsers is _DIGIT and at and text[at - 1] in "0123456789":
            continue  # a number is read from its first digit
        for kind, parse in parsers:
            if at < free[kind]:
                continue
            found = parse(text, at, free[kind])
            if found:
                start, end, valid = found
                free[kind] = end
                if valid:
                    spans.append((kind, start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of every text: ``doc_id`` and ``spans``, an array of kind, start and end.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null or empty text has no span; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def _masked(text: str | None) -> str | None:
    spans = personal_spans(text) if text else []
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; overlapping spans become one.

    Other columns stay, except that ``n_chars``, if there is one, follows the new text.
    """
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            masked = pa.array([_masked(text.as_py()) for text in batch.column(at)], pa.string())
            yield pa.record_batch([*batch.columns[:at], masked, *batch.columns[at + 1:]], names=names)

    masked = documents.mapInArrow(run, documents.schema)
    return masked.withColumn("n_chars", F.length("text").cast(masked.schema["n_chars"].dataType)) \
        if "n_chars" in names else masked
