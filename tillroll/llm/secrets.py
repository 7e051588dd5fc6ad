"""Find credentials in text: known forms, and strings too random to be words."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import code_points, map_texts, quoted

#: Known forms, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Searched in a copy with A-Z in lower case, which keeps all offsets.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGN_LENGTH = 12
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")

#: Strings whose randomness is measured.
WINDOW = 20
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")

#: Character classes, tried in this order, with the least bits per character of a window that count as random.
#: The last takes whatever is left, so every candidate is measured.
CLASSES = (
    (re.compile(rb"[0-9a-fA-F]+"), 2.9),
    (re.compile(rb"[A-Z]?[a-z]+|[A-Z]+"), 3.4),
    (re.compile(rb"[A-Za-z]+"), 3.6),
    (re.compile(rb"[a-z0-9]+|[A-Z0-9]+"), 3.4),
    (re.compile(rb"[A-Za-z0-9]+"), 3.6),
    (re.compile(rb"[0-9a-f+/_=-]+|[0-9A-F+/_=-]+"), 3.2),
    (re.compile(rb"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), 3.6),
    (re.compile(rb".+"), 3.8),
)

#: Random-looking strings that are no secrets: UUIDs, dates and times.
ALLOWED = re.compile(
    rb"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rb"|[0-9]{4}-[0-9]{2}-[0-9]{2}[-_T0-9]*"
)

#: What made-up keys have among their characters; as a word of its own, such as a folder's name, it excuses nothing.
PLACEHOLDER = re.compile(rb"EXAMPLE|example|xxxx|XXXX")
SEPARATOR = re.compile(rb"[/+=_-]+")

#: Upper and lower case as in words, names joined by capitals, and abbreviations.
WORD_CASE = re.compile(rb"[a-z]*(?:[A-Z][a-z]+)*[A-Z]?|[A-Z]+s?")
RUN = re.compile(rb"[A-Za-z]+|[0-9]+")
SWITCH = re.compile(rb"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
LOWER, VOWELS = bytes(range(ord("a"), ord("z") + 1)), b"aeiouAEIOU"
MAX_DIGITS, MAX_SWITCHES = 4, 2

#: c * log2(c) for the counts of a window.
TERMS = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]

RESULT = "spans array<struct<kind: string, start: int, end: int>>"


def random_stretch(text: bytes, least: float) -> tuple[int, int] | None:
    """From the first to the end of the last window with at least ``least`` bits per character.

    The window moves by one byte at a time; only the two counts that change
    enter the sum again.
    """
    counts = [0] * 256
    total, first, last = 0.0, None, 0
    for i, c in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            counts[gone] -= 1
            total += TERMS[counts[gone]] - TERMS[counts[gone] + 1]
        counts[c] += 1
        total += TERMS[counts[c]] - TERMS[counts[c] - 1]
        if i >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= least:
            first, last = (i - WINDOW + 1 if first is None else first), i + 1
    return None if first is None else (first, last)


def made_of_words(text: bytes) -> bool:
    """Whether a string is a word, or a path, slug or name put together from words and short numbers.

    Random strings have too few vowels, or change case or switch between
    letters and digits too often.
    """
    if text.isalnum() and not text.isalpha():
        return False
    letters = 0
    for run in RUN.findall(text):
        if run.isdigit():
            fits = len(run) <= MAX_DIGITS
        else:  # a capital for every three letters, or a few more in a short name
            letters += len(run)
            capitals = len(run.translate(None, LOWER))
            fits = WORD_CASE.fullmatch(run) and (3 * capitals <= len(run) + 4 or run[:-1].isupper())
        if not fits:
            return False
    vowels = len(text) - len(text.translate(None, VOWELS))
    return 4 * vowels >= letters and len(SWITCH.findall(text)) <= MAX_SWITCHES


def allowed(text: bytes) -> bool:
    """Whether the allow-list knows a string: by its whole form, or as a key that says it is made up."""
    if ALLOWED.fullmatch(text):
        return True
    return bool(PLACEHOLDER.search(text)) and any(PLACEHOLDER.search(part) and not made_of_words(part) for part in SEPARATOR.split(text))


def known_forms(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of assignments, access keys and hex strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text.lower()) if m.end() - m.start(1) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def find_in(text: bytes | None) -> list[dict]:
    """All spans of a text in code points, by start and then kind."""
    if not text:
        return []
    found = sorted(known_forms(text))
    starts, reach = [a for a, _, _ in found], [0, *accumulate((b for _, _, b in found), max)]
    for m in CANDIDATE.finditer(text):
        if reach[bisect_left(starts, m.end())] > m.start() or allowed(m[0]) or made_of_words(m[0]):
            continue
        least = next(least for kind, least in CLASSES if kind.fullmatch(m[0]))
        if stretch := random_stretch(m[0], least):
            found.append((m.start() + stretch[0], 3, m.start() + stretch[1]))
    out, at, chars = [], 0, 0
    for start, kind, end in sorted(found):
        chars += code_points(text[at:start])
        at = start
        out.append({"kind": KINDS[kind], "start": chars, "end": chars + code_points(text[start:end])})
    return out


def find_secrets(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None, name: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``name`` whose ``spans`` hold kind, start and end (exclusive).

    Offsets count code points of the whole text.  ``assign`` is a password,
    token or key given a value of 12 or more characters, ``access`` an access
    key id, ``hex`` 16 or more hex digits.  ``entropy`` is any other string of
    20 or more characters that has a window above its character class's limit
    of Shannon entropy, unless the allow-list knows its form.  NULL and empty
    texts have no spans.
    """
    return map_texts(docs, lambda: lambda texts: [(find_in(t),) for t in texts], RESULT, text_col, carry, name)


def redact(text: bytes | None, mark: str = "[secret]") -> str | None:
    """``text`` with its secrets replaced by ``mark``; overlapping ones become one mark."""
    if text is None:
        return None
    body, out, at = text.decode("utf-8", "replace"), [], 0
    for span in find_in(text):
        if span["start"] >= at:
            out += [body[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*out, body[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by a mark; all other columns and rows stay."""
    found = map_texts(docs, lambda: lambda texts: [(redact(t),) for t in texts], "text string", text_col, name="text without secrets")
    clean = F.col("`text without secrets`.text").alias(text_col)
    return found.select(*(clean if c == text_col else F.col(quoted(c)) for c in docs.columns))
