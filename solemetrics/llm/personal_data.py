"""Finding personal data, also where a text disguises it.

Detectors run on the text as it is. Texts with signs of a disguise are also rewritten by
transducers that undo look-alike characters, spelled digits and written-out "at" and "dot",
and that keep the source position of every character. What the detectors find there is
mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solemetrics.llm.common import LISTS, map_lists, texts
from solemetrics.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "с": "c", "ѕ": "s", "у": "y", "х": "x",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K",
    "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
}
SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"plus": "+"}

#: Characters beyond the Latin letters and the usual punctuation, and invisible ones.
FOREIGN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff\u0370-\u04ff\uff01-\uffee\U0001d400-\U0001d7ff]")
_DIGIT_WORD = "(?:zero|one|two|three|four|five|six|seven|eight|nine)"
NUMBER_WORDS = re.compile(rf"(?i)\b(?:plus[ -]+)?{_DIGIT_WORD}(?:[ ,-]+{_DIGIT_WORD})+\b")
#: Accepts every digit word and a few others; much faster than the exact patterns.
MAYBE_DIGIT_WORD = re.compile(r"(?i)\b[zotfsen](?:ero|ne|wo|hree|our|ive|ix|even|ight|ine)\b")
#: One spelled digit before or after a digit, a dot or a written-out "dot".
LONE_NUMBER_WORD = re.compile(
    rf"(?i)\b(?:plus[ -]+)?{_DIGIT_WORD}\b(?=[ ,-]{{1,2}}[0-9]|\.(?:[0-9]|{_DIGIT_WORD}\b)| ?[\[({{<]? ?dot\b)"
    rf"|(?:(?<=[0-9][ ,-])|(?<=[0-9a-z]\.)|(?<=\bdot[ \])}}>])|(?<=\bdot[\])}}>] )|(?<=\bdot [\])}}>])|(?<=\bdot [\])}}>] )){_DIGIT_WORD}\b"
)
WORD = re.compile(r"[a-z]+", re.I)
AT_SIGN = re.compile(r"(?i) ?[\[({<] ?at ?[\])}>] ?| at (?=[a-z0-9-]+(?: dot | ?[\[({<] ?dot))")
#: " at " before a plain domain, and words after which it is no address but says where.
AT_DOMAIN = re.compile(r"(?<=[A-Za-z0-9]) at (?=(?:[a-z0-9-]+\.)+[a-z]{2,}\b)")
PLACED = frozenset(
    "me us him her them it you we they this that these those here there now today online more details information available is are was were be been "
    "and or not only also free out up look looked looking see seen find found read visit visited shop store site website page blog article story "
    "post posted published hosted live based work works worked working order ordered buy bought sold sign register start started".split()
)
DOT_SIGN = re.compile(r"(?i) ?[\[({<] ?dot ?[\])}>] ?|(?<=[a-z0-9]) dot (?=[a-z0-9])")
DOT_WORD = re.compile(r"(?i)[ \[({<]dot[ \])}>]|[\[({<] ?at ?[\])}>]")


def emails(text: str) -> Iterator[Span]:
    """Runs of allowed characters before each @ that a domain follows."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def detect(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, leftmost first and without overlaps within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = list(emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found["phone"].append(m.span())
    return found


@dataclass
class Aligned:
    """A rewritten text and, for each of its characters, the source characters it stands for."""

    text: str
    starts: list[int]
    ends: list[int]

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> Aligned:
        out, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replace(m)
            out += [self.text[at : m.start()], new]
            starts += self.starts[at : m.start()] + [self.starts[m.start()]] * len(new)
            ends += self.ends[at : m.start()] + [self.ends[m.end() - 1]] * len(new)
            at = m.end()
        return Aligned("".join([*out, self.text[at:]]), starts + self.starts[at:], ends + self.ends[at:])


def plain_letter(m: re.Match) -> str:
    """The Latin letter, digit or sign that a character imitates; nothing for invisible ones."""
    c = m[0]
    if unicodedata.category(c) == "Cf":
        return ""
    return LOOKALIKES.get(c) or unicodedata.normalize("NFKC", c)


def at_sign(m: re.Match) -> str:
    """An @ for " at " after what may be a name."""
    before = WORD.findall(m.string, max(0, m.start() - 20), m.start())
    return m[0] if before and before[-1].lower() in PLACED else "@"


def digits_of(m: re.Match) -> str:
    return "".join(SPELLED[w.lower()] for w in WORD.findall(m[0]))


def undisguised(text: str) -> Iterator[Aligned]:
    """The rewritten text, if a transducer has anything to change.

    A lone digit word may belong to the number beside it or not, so such texts are given with
    it as a digit first and then as a word.
    """
    foreign = not text.isascii() and FOREIGN.search(text)
    numbers = MAYBE_DIGIT_WORD.search(text) and (NUMBER_WORDS.search(text) or LONE_NUMBER_WORD.search(text))
    if not (foreign or numbers or DOT_WORD.search(text) or AT_DOMAIN.search(text)):
        return
    out = Aligned(text, list(range(len(text))), list(range(1, len(text) + 1)))
    if foreign:
        out = out.rewrite(FOREIGN, plain_letter)
    out = out.rewrite(NUMBER_WORDS, digits_of)
    forms = [out.rewrite(LONE_NUMBER_WORD, digits_of), out] if LONE_NUMBER_WORD.search(out.text) else [out]
    for form in forms:
        yield form.rewrite(AT_SIGN, lambda m: "@").rewrite(AT_DOMAIN, at_sign).rewrite(DOT_SIGN, lambda m: ".")


def find_all(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans and disguised ones that overlap no plain span of their kind."""
    plain, hidden = detect(text), {kind: [] for kind in KINDS}
    for clear in undisguised(text):
        for kind, spans in detect(clear.text).items():
            taken = {i for a, b in plain[kind] + hidden[kind] for i in range(a, b)}
            for a, b in spans:
                start, end = clear.starts[a], clear.ends[b - 1]
                if taken.isdisjoint(range(start, end)):
                    hidden[kind].append((start, end))
    return plain, hidden


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: counts of plain finds, digest of them, and all spans.

    A span is written kind:start:end in code points of the source text, end exclusive.
    ``n_disguised`` counts the spans that only the rewritten text shows. Null and empty texts
    have none.
    """

    def run(rows: LISTS) -> LISTS:
        found = [find_all(text) for text in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            **{f"n_{kind}": [len(plain[kind]) for plain, _ in found] for kind in KINDS},
            "base_sha256": [hashlib.sha256(_listed(plain).encode()).hexdigest() for plain, _ in found],
            "spans": [_listed({k: plain[k] + hidden[k] for k in KINDS}) for plain, hidden in found],
            "n_disguised": [sum(map(len, hidden.values())) for _, hidden in found],
        }

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_lists(texts(docs), run, f"doc_id long, {counts}, base_sha256 string, spans string, n_disguised long")


def masked(text: str) -> str:
    """The text with each piece of personal data replaced by its kind in brackets."""
    found = sorted((a, b, kind) for spans in find_all(text) for kind in KINDS for a, b in spans[kind])
    out, at = [], 0
    for a, b, kind in found:
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with masked texts and their new ``n_chars``; null texts stay null."""
    mask = F.pandas_udf(lambda column: column.map(masked, na_action="ignore"), "string")
    changed = docs.withColumn("text", mask("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, folder, "documents"))
