"""Personal data in documents, also where it is disguised, as spans of the source text.

Plain email addresses, IPv4 addresses, card and phone numbers are found by their patterns. For the
rest a text is rewritten: look-alike letters of other scripts become ASCII, "(at)" and "dot" become
the signs they stand for, spelled digits become figures. The patterns run again on the rewritten
text, and a table of offsets maps what they find back to the characters of the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

LOCAL = "A-Za-z0-9._%+-"
ADDRESS = rf"[{LOCAL}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# The looks behind keep a long run of letters or digits from being tried from each of its characters.
EMAIL, EMAIL_HERE = re.compile(rf"(?<![{LOCAL}]){ADDRESS}"), re.compile(ADDRESS)
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")

# Letters of the Cyrillic and Greek scripts that look like ASCII ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅοαικνρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdqwABEKMHOPCTYXIJSoaikvpuABEZHIKMNOPTYX"))
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

INVISIBLE = "​‌‍⁠﻿­"
FOREIGN = re.compile(f"[Ͱ-ԯ！-～{INVISIBLE}]")
WORD_DIGIT = r"(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"
# What a disguise cannot do without, in lower case; most texts have none of it.
CLUE = re.compile(rf"[(\[{{<]\s?(?:at|dot|\.|@)\s?[)\]}}>]|[^a-z]{WORD_DIGIT}[\s,-]+{WORD_DIGIT}\b")
SPELLED_DOT = re.compile(r"\sdot\s")
# A host name whose last dot is spelled: the word "at" before it is a sign. After an article or the
# like, "dot" is a noun ("at the dot on the wall") unless a usual ending follows.
ENDING = "(?:com|org|net|edu|gov|info|biz|io|co|eu|de|fr|es|it|nl|ch|at|uk|us|ca|au)"
NOUN_NEXT = r"(?:the|an?|this|that|each|every|one|any|some|no|which|my|your|his|her|its|our|their|polka)\s"
LABELS = r"[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*"
SPELLED_HOST = rf"(?:{LABELS}\s+dot\s+{ENDING}\b|(?!{NOUN_NEXT}){LABELS}\s+dot\s+[A-Za-z]{{2,}}\b)"
REWRITES = re.compile(
    rf"(?i)(?P<at>\s?[(\[{{<]\s?(?:at|@)\s?[)\]}}>]\s?|(?<=[A-Za-z0-9])\s+at\s+(?={SPELLED_HOST}))"
    r"|(?P<dot>\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus\s+(?={WORD_DIGIT}\b|[0-9]))"
    rf"|(?P<digits>\b{WORD_DIGIT}(?:[\s,-]+{WORD_DIGIT})+\b)"
    rf"|(?P<nothing>[{INVISIBLE}]+)"
)
SPELLED = re.compile(rf"(?i){WORD_DIGIT}")
# An unusual ending may be a word of the sentence ("aimed at red dot sights"), so the address must be
# announced by one of these shortly before.
USUAL_HOST = re.compile(rf"(?i){LABELS}\s+dot\s+{ENDING}\b")
CONTACT = re.compile(r"(?i)\b(?:e-?mail|mail|write|contact|reach|address|message|send|reply|ask)")
CONTACT_WITHIN = 60
# Spelled digits in a row that make a phone number without a plus sign.
SPELLED_PHONE = range(7, 16)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while found := EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
        yield found
        at = found.end()


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written as such, leftmost first and without overlaps within a kind."""
    spans = [Span("email", *m.span()) for m in _emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return spans
    spans += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and _passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def _ascii_lookalike(char: str) -> str:
    return chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else LOOKALIKES.get(char, char)


def rewrite(text: str) -> tuple[str, np.ndarray, np.ndarray, list[Span]]:
    """The text without disguises, and where each of its characters starts and ends in the source.

    Also returns the phone numbers that are spelled out in full.
    """
    plain = FOREIGN.sub(lambda m: _ascii_lookalike(m[0]), text)
    parts, starts, ends, phones, at = [], [], [], [], 0

    def copy(to: int) -> None:
        parts.append(plain[at:to])
        starts.append(np.arange(at, to))
        ends.append(np.arange(at, to) + 1)

    for m in REWRITES.finditer(plain):
        bare_at = m.lastgroup == "at" and m[0].strip().isalpha()
        if bare_at and not (USUAL_HOST.match(plain, m.end()) or CONTACT.search(plain, max(0, m.start() - CONTACT_WITHIN), m.start())):
            continue
        copy(m.start())
        at = m.end()
        if m.lastgroup == "digits":
            said = [(DIGIT_WORDS[d[0].lower()], d.start(), d.end()) for d in SPELLED.finditer(plain, *m.span())]
            steps = {int(b[0]) - int(a[0]) for a, b in zip(said, said[1:])}
            # Counting up or down is no number to call.
            if len(said) in SPELLED_PHONE and steps not in ({1}, {-1}):
                phones.append(Span("phone", *m.span()))
        else:
            said = [(sign, *m.span()) for sign in {"at": "@", "dot": ".", "plus": "+", "nothing": ""}[m.lastgroup]]
        parts.append("".join(s for s, _, _ in said))
        starts.append(np.array([a for _, a, _ in said], int))
        ends.append(np.array([b for _, _, b in said], int))
    copy(len(plain))
    return "".join(parts), np.concatenate(starts), np.concatenate(ends), phones


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only in the rewritten text, as spans of the source."""
    lowered = " " + text.lower()
    if not (("dot" in lowered and SPELLED_DOT.search(lowered)) or CLUE.search(lowered) or (not text.isascii() and FOREIGN.search(text))):
        return []
    rewritten, starts, ends, phones = rewrite(text)
    if rewritten == text:
        return []
    found = [Span(s.kind, int(starts[s.start]), int(ends[s.end - 1])) for s in plain_spans(rewritten)] + phones
    taken, new = list(plain), []
    for span in found:
        if not any(span.start < t.end and t.start < span.end for t in taken):
            taken.append(span)
            new.append(span)
    return new


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start)))


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: the personal data in its whole text.

    The counts and ``base_sha256`` cover identifiers written as such; ``spans`` lists the disguised
    ones too, as kind:start:end in code points, and ``n_disguised`` counts these. A null text is
    empty and holds none. Rows with the same doc_id are searched apart.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                plain = plain_spans(text)
                disguised = disguised_spans(text, plain)
                counts = [sum(s.kind == k for s in plain) for k in KINDS]
                digest = hashlib.sha256(_listed(plain).encode()).hexdigest()
                rows.append((*counts, digest, _listed(plain + disguised), len(disguised)))
            columns = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised"]
            found = pd.DataFrame(rows, columns=columns, index=batch.index)
            found.insert(0, "doc_id", batch["doc_id"])
            yield found

    return documents.select("doc_id", "text").mapInPandas(search, FOUND)
