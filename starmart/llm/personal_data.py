"""Finding and masking personal data in texts."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import column_ddl, id_and_text, map_rows

#: Kinds of spans, in the order that breaks ties between equal starts.
KINDS = ("email", "ip", "card", "phone", "url", "account")

#: Words that announce an identifier, which follows within a few signs.
CUES = ("account", "api_key", "apikey", "iban", "passport", "password", "passwd", "secret",
        "ssn", "token", "user_id", "username")
SCHEMES = ("http://", "https://", "ftp://", "mailto:")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
URL_REST = re.compile(r"[^\s<>\"'`|\\^{}]+")
#: What may stand between a cue and its identifier: filler words, then a sign or a space, and quotes.
LEAD = re.compile(r"(?:[ \t_-]{0,3}(?:number|num|nr|no|id|code|is|was)(?![A-Za-z0-9])\.?){0,3}"
                  r"[\"']?[ \t]{0,3}([:=#]{0,2})[ \t]{0,3}[\"']?", re.IGNORECASE)
#: An assigned identifier: 6 or more characters with a digit.
ASSIGNED = re.compile(r"(?=[^\s\"']*[0-9])[A-Za-z0-9_./+=-]{6,}")
#: A secret or user name after just a space, where prose is likely: letters and digits, 8 or more.
UNSIGNED = re.compile(r"(?=[^\s\"']*[0-9])(?=[^\s\"']*[A-Za-z])[A-Za-z0-9_+=-]{8,}")
#: An account number: 6 or more digits, or groups of equal length of which the last may differ.
NUMBER = re.compile(r"(?:(?:[0-9]{4}[ -]){1,7}[0-9]{2,4}|(?:[0-9]{3}[ -]){1,9}[0-9]{3,4}"
                    r"|(?:[0-9]{2}[ -]){2,}[0-9]{2,4}|[0-9]{6,34})(?![0-9A-Za-z])")
SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9A-Za-z])")
PASSPORT = re.compile(r"(?:[A-Za-z]{1,2}[ -][0-9]{6,8}|(?=[A-Za-z]*[0-9])[A-Za-z0-9]{6,9})"
                      r"(?![0-9A-Za-z])")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
#: Length of an IBAN by its country.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 "
    "DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 "
    "IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 "
    "MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 "
    "SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN that starts here ends, if its length and check digits are right."""
    m = IBAN.match(text, at)
    size = m and IBAN_LENGTHS.get(m[0][:2].upper())
    if not size:
        return None
    end = at
    for _ in range(size):
        end += text[end:end + 1] in (" ", "-")
        end += 1
    signs = re.sub("[ -]", "", text[at:end]).upper()
    if end > m.end() or len(signs) != size or text[end:end + 1].isalnum():
        return None
    return end if int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1 else None


def identifier(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """The identifier (start, end) that a cue which ends at `at` announces, if its format is right."""
    lead = LEAD.match(text, at)
    start = lead.end()
    if start == at or text[start - 1].isalnum():
        return None
    if cue in ("iban", "account") and (end := iban_end(text, start)):
        return start, end
    if cue == "iban":
        return None
    if cue in FORMATS:
        m = FORMATS[cue].match(text, start)
        if not m and cue == "account" and lead[1]:
            m = ASSIGNED.match(text, start)
    else:
        m = (ASSIGNED if lead[1] else UNSIGNED).match(text, start)
    return m and m.span()


FORMATS = {"account": NUMBER, "ssn": SSN, "passport": PASSPORT}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Finds where a span can be: signs, schemes, cues and digits, in one pass."""
    automaton = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789", *SCHEMES, *CUES):
        automaton.add_word(word, (word if len(word) == 1 else
                                  "scheme" if word in SCHEMES else word, len(word)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of personal data, in code points, ordered by start and kind.

    Each anchor is expanded by the parser of its kind.  Spans of one kind
    don't overlap; a match that fails its check isn't tried again in part.
    """
    spans = []
    ends = dict.fromkeys(KINDS, 0)

    def found(kind: str, start: int, end: int, valid: bool = True) -> None:
        ends[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (anchor, length) in anchors().iter(lowered(text)):
        at = last - length + 1
        if anchor == "@":
            start = at
            while start > ends["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                found("email", start, m.end())
        elif anchor == "+":
            if at >= ends["phone"] and (m := PHONE.match(text, at)):
                found("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "scheme":
            if at >= ends["url"] and (m := URL_REST.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)]*"))
                found("url", at, end, end > last + 1)
        elif length > 1:
            if at >= ends["account"] and (span := identifier(text, anchor, last + 1)):
                found("account", *span)
        elif at == 0 or text[at - 1] not in "0123456789" or at in (ends["ip"], ends["card"]):
            if at >= ends["ip"] and (m := ADDRESS.match(text, at)):
                found("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255
                                             for p in m.groups()))
            if at >= ends["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                found("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def lowered(text: str) -> str:
    """The text with A-Z in lower case, so cues match in any case and places stay the same."""
    return text.translate(LOWER)


LOWER = {c: c + 32 for c in range(65, 91)}


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            parts += text[done:start], f"[{kind}]"
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row's whole text: (doc_id, spans), spans as an array of structs.

    Null and empty texts have no spans.  Repeated rows and rows without an
    id each give a row.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def make():
        return lambda doc_id, text: (
            doc_id, [dict(zip(("start", "end", "kind"), s)) for s in find_spans(text)])

    return map_rows(texts, make, f"doc_id {id_type}, "
                                 "spans array<struct<start: bigint, end: bigint, kind: string>>")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text.

    A null text stays null.  Columns may have any names.
    """
    def make():
        def masked(row):
            if row[text_col] is not None:
                row[text_col] = mask(row[text_col])
            return (row,)
        return masked

    rows = docs.select(F.struct("*").alias("row"))
    return (map_rows(rows, make, column_ddl(rows, "row"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns)))
