"""Find personal data in texts: strict patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.random_field import RandomField, fit_random_field

KINDS = ("email", "ip", "card", "phone")
LABELS = ["", *(f"{place}{kind}" for kind in KINDS for place in "BI")]  # none, then first and further words of each kind

Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive groups keep these linear in the text, whatever it holds.  The optional part
# lets a run of digits that starts no address be passed over at once.
_IP = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(digits: str) -> bool:
    """Whether 14 to 19 digits end with the right check digit."""
    if not 14 <= len(digits) <= 19:
        return False
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find, in order: e-mail and IP addresses, cards, phone numbers in international form."""
    found, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if m[1] is not None and all(map(_is_octet, m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and _is_card(_digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


_MARK = re.compile(r"[0-9@]")
_AT = re.compile(r"[(\[]at[)\]]")
_SPACE = re.compile(r"\s")
# Outer signs are left out, but for a plus and brackets around the first digits of a number.
_CORE = re.compile(r"(?:\+|\((?=\+?[0-9]{1,5}\)))*[^\W_](?:.*[^\W_])?", re.DOTALL)


def marked_words(text: str) -> list[tuple[int, int]]:
    """Start and end of every word with a digit, an @ or an (at); no other word is part of personal data."""
    found = set()
    for pattern in (_MARK, _AT):
        done = 0
        while m := pattern.search(text, done):
            start = m.start()
            while start > done and not text[start - 1].isspace():
                start -= 1
            end = _SPACE.search(text, m.end())
            done = end.start() if end else len(text)
            found.add((start, done))
    return sorted(found)


def _shape(word: str) -> str:
    """``word`` with a for letters and 4 for a run of four digits; long words end after 40 characters."""
    return re.sub(r"[^\W\d_]+|[0-9]+", lambda m: str(len(m[0])) if m[0][0] in "0123456789" else "a", word[:100])[:40]


def _beside(words: list[str]) -> str:
    return words[0].strip(".,:;()\"'").lower()[:20] if words else ""


def chains_of(text: str) -> list[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Runs of marked words on one line: the place of each word without outer signs, and its features.

    All other words are known to be no personal data, so the runs are independent.
    """
    chains, last = [], None
    for start, end in marked_words(text):
        core = _CORE.search(text, start, end)
        place = core.span() if core else (start, end)
        if last is None or not set(text[last:start]) <= {" ", "\t"}:
            chains.append(([], []))
        chains[-1][0].append(place)
        last = end
    for places, words in chains:
        shapes = ["", *(_shape(text[a:b]) for a, b in places), ""]
        before, after = text[max(0, places[0][0] - 30) : places[0][0]].split()[-1:], text[places[-1][1] : places[-1][1] + 30].split()[:1]
        for i, (a, b) in enumerate(places, 1):
            word = text[a : min(b, a + 400)]
            digits = _digits(word)
            features = [
                "any", f"is {shapes[i]}", f"like {re.sub('[0-9]+', '0', shapes[i])}", f"digits {min(len(digits), 20)}",
                f"after {shapes[i - 1]}", f"before {shapes[i + 1]}", f"word {_beside(before)}", f"next {_beside(after)}",
            ]
            if _is_card(digits) and len(digits) + 3 >= len(word):
                features.append("check digit")
            if digits and len(digits) < sum(map(str.isalnum, word)):
                features.append("a key" if len(word) > 15 and word.isalnum() else "letters and digits")
            if re.fullmatch(r"[^@()\[\]]+(@|[(\[]at[)\]])[^@()\[\]]+\.[^\W\d_]+", word):
                features.append("address")
            words.append(features)
    return chains


def fit_tagger(labelled: DataFrame, most_rows: int = 5000) -> RandomField:
    """Learn from a small table (text, spans with kind, start and end in characters).

    The rows are fitted on the driver; of a larger table, ``most_rows`` chosen by a hash of
    the text are taken.  Null texts and unknown kinds are left out; an empty table gives a
    tagger that finds nothing.
    """
    rows = labelled.where("text is not null").orderBy(F.xxhash64("text"), "text").limit(most_rows).collect()
    chains, labels = [], []
    for row in rows:
        spans = [(s.start, s.end, s.kind) for s in row.spans or [] if s.kind in KINDS]
        for places, words in chains_of(row.text):
            own, last = [], None
            for a, b in places:
                span = next((s for s in spans if s[0] < b and a < s[1]), None)
                own.append(LABELS.index(("I" if span == last else "B") + span[2]) if span else 0)
                last = span
            chains.append(words)
            labels.append(own)
    follows = np.array([[not b.startswith("I") or a[1:] == b[1:] for b in LABELS] for a in LABELS])
    return fit_random_field(chains, labels, follows)


def _tagged(texts: list[str], tagger: RandomField) -> list[list[Span]]:
    """What ``tagger`` finds in each text; all texts are decoded together."""
    chains = [(i, places, words) for i, text in enumerate(texts) for places, words in chains_of(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, places, _), labels in zip(chains, tagger.decode([c[2] for c in chains])):
        for (start, end), label in zip(places, labels):
            if label and LABELS[label][0] == "I" and found[i]:
                found[i][-1] = (*found[i][-1][:2], end)
            elif label:
                found[i].append((start, (label - 1) // 2, end))
    return found


def find_private_data(docs: DataFrame, tagger: RandomField, text: str = "text", name: str = "spans") -> DataFrame:
    """Add the personal data in every whole text as a column ``name``, which replaces one of that name.

    It is an array of (kind, start, end, strict), ordered by start, then kind as in
    ``KINDS``; places count characters and ``end`` is the first one after.  Strict spans are
    those of the patterns; the tagger adds only spans that touch none of them.  Null and
    empty texts have none.  Repeated rows are treated alike, and other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    docs = docs.drop(name)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() or "" for value in batch[text]]
            marked = [i for i, t in enumerate(texts) if _MARK.search(t) or _AT.search(t)]
            spans: list[list[dict]] = [[] for _ in texts]
            for i, added in zip(marked, _tagged([texts[i] for i in marked], shared.value)):
                strict = strict_spans(texts[i])
                taken, furthest = iter(strict), 0
                following = next(taken, None)
                free = []
                for start, kind, end in added:
                    while following and following[0] < end:
                        furthest = max(furthest, following[2])
                        following = next(taken, None)
                    if furthest <= start:
                        free.append((start, kind, end))
                both = sorted([(*s, True) for s in strict] + [(*s, False) for s in free])
                spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in both]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span))], [*batch.schema.names, name])

    kind = T.ArrayType(T.StructType.fromDDL("kind string, start int, end int, strict boolean"))
    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))
