"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what has a canonical form. Beyond them, generators propose every span that could be personal data
in another form (a number without its plus sign, an address written with "(at)"), with high recall and many overlaps.
One set of boosted trees per kind judges a span by its format and its surroundings. The trees learn from the spans that
the patterns settle, with the features hidden that would give the answer away, and each kind's threshold is calibrated
on documents left out of training: the lowest one at which `PRECISION` of the proposed spans are right.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.boosting import Boosting
from pacewise.llm.columns import add_columns, sample, unused_name

KINDS = ("email", "ip", "card", "phone")
#: Training reads at most so many documents that hold a digit or an at sign.
SAMPLE_DOCS = 5_000
PRECISION = 0.99
#: Fewer right spans than this among the left-out documents cannot support a threshold; the kind then adds nothing.
LEAST_RIGHT = 10
SPAN = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match starts where a run of digits starts; saying so keeps long runs from being tried at each digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBERS = re.compile(r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}")
_GROUPS = re.compile(r"(?<![0-9.-])[0-9]+(?:[.-]?[0-9]){6,}")
_LATER_GROUPS = re.compile(r"(?<=[0-9])[\x20.-]+([(0-9].*)", re.DOTALL)
_AT = re.compile(r"@|\x20?[\[(]\x20?at\x20?[\])]\x20?", re.IGNORECASE)
_BEFORE = re.compile(r"[\w.%+-]{1,64}\Z")
_AFTER = re.compile(r"[\w-]{1,64}(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[\w-]{1,64}){0,8}", re.IGNORECASE)
_DIGITS = re.compile("[0-9]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check-sum rule of payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def canonical(text: str) -> list[Span]:
    """Spans in canonical form, kind by kind, from left to right and without overlaps within a kind."""
    out, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[last : m.start()]
            if local := len(before) - len(before.rstrip(_LOCAL)):
                out.append(("email", m.start() - local, m.end()))
            last = m.end() if local else m.start() + 1
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
                out.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                out.append(("phone", *m.span()))
    return out


def proposals(text: str) -> list[tuple[int, int]]:
    """Every span that could be personal data in some form; spans may overlap.

    A number is also proposed without its first group, as many are written without a country code.
    """
    out = set()
    if _DIGITS.search(text):
        for m in (m for pattern in (_NUMBERS, _GROUPS) for m in pattern.finditer(text)):
            out.add(m.span())
            rest = _LATER_GROUPS.search(m[0])
            if rest and sum(map(len, _DIGITS.findall(rest[1]))) >= 7:
                out.add((m.start() + rest.start(1), m.end()))
    for m in _AT.finditer(text):
        before, after = _BEFORE.search(text[max(0, m.start() - 64) : m.start()]), _AFTER.match(text, m.end())
        if before and after:
            out.add((m.start() - len(before[0]), after.end()))
    return sorted(out)


def features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span. Plus and at signs are left out: they would tell canonical forms apart."""
    span = text[start:end]
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    count = [sum(c in kind for c in span) for kind in (".", "-", " ", "()")]
    last_word = re.split(r"[^A-Za-z]+", span)[-1]
    around = [text[start - 1 : start] if start else "", text[end : end + 1]]
    return [
        len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        *count, sum(c.isalpha() for c in span), len(last_word),
        float(bool(groups) and all(len(g) <= 3 and int(g) <= 255 for g in groups)),
        float(16 <= len(digits) <= 19 and luhn(digits)),
        *(float(c.isalnum()) for c in around), *(float(c in "\"'=/_#") and float(bool(c)) for c in around),
    ]


Model = dict[str, tuple[Boosting, float]]


def _answers(spans: list[tuple[int, int]], known: list[Span]) -> list[str]:
    """For each proposal, the kind of the canonical span that it mostly covers and that covers most of it, or ""."""
    of_kind = {k: [s[1:] for s in known if s[0] == k] for k in KINDS}
    out = []
    for start, end in spans:
        found = ""
        for kind, own in of_kind.items():
            at = bisect_right(own, ((start + end) / 2, len(own))) - 1  # only a span over the middle can cover most of it
            if not found and at >= 0:
                a, b = own[at]
                found = kind if min(b, end) - max(a, start) >= 0.8 * max(b - a, end - start) else ""
        out.append(found)
    return out


class _Taken:
    """Places of a text that are spoken for, as sorted intervals that don't overlap."""

    def __init__(self, spans: list[Span]) -> None:
        self.intervals: list[tuple[int, int]] = []
        for start, end in sorted(s[1:] for s in spans):
            if self.intervals and start < self.intervals[-1][1]:
                start, last = self.intervals.pop()
                end = max(end, last)
            self.intervals.append((start, end))

    def free(self, start: int, end: int) -> bool:
        at = bisect_left(self.intervals, (end,))
        return not at or self.intervals[at - 1][1] <= start

    def add(self, start: int, end: int) -> None:
        insort(self.intervals, (start, end))


def fit(docs: DataFrame) -> Model:
    """Trees and threshold for each kind that a bounded sample of `docs` can teach."""

    def examples(part: pa.RecordBatch) -> list[pa.Array]:
        xs, ys = [], []
        for text in part.column("text").to_pylist():
            known, spans = canonical(text), proposals(text)
            xs.append([v for s in spans for v in features(text, *s)])
            ys.append(_answers(spans, known))
        return [pa.array(xs, pa.list_(pa.float64())), pa.array(ys, pa.list_(pa.string()))]

    found = docs.where("text rlike '[0-9@]'").select("doc_id", "text")
    rows = add_columns(sample(found, SAMPLE_DOCS), "x array<double>, y array<string>", examples)
    rows = sorted(rows.where("size(y) > 0").select("doc_id", "x", "y").collect())
    if not rows:
        return {}
    x = np.concatenate([np.reshape(r.x, (len(r.y), -1)) for r in rows])
    kinds = np.array([k for r in rows for k in r.y])
    left_out = np.repeat(np.arange(len(rows)) % 3 == 0, [len(r.y) for r in rows])
    model = {}
    for kind in KINDS:
        y = (kinds == kind).astype(float)
        if y[~left_out].sum() < LEAST_RIGHT or y[left_out].sum() < LEAST_RIGHT:
            continue
        trees = Boosting(x[~left_out], y[~left_out])
        chance = trees.probability(x[left_out])
        order = np.argsort(-chance, kind="stable")
        right = np.cumsum(y[left_out][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        if len(good):
            model[kind] = trees, max(0.5, float(chance[order][good[-1]]))
    return model


def further(text: str, known: list[Span], model: Model) -> list[Span]:
    """Spans beyond the canonical ones, best first where proposals overlap."""
    taken = _Taken(known)
    spans = [s for s in proposals(text) if taken.free(*s)]
    if not spans or not model:
        return []
    x = np.array([features(text, *s) for s in spans])
    chances = {kind: (trees.probability(x), least) for kind, (trees, least) in model.items()}
    ranked = sorted((-c[i], k, *s) for k, (c, least) in chances.items() for i, s in enumerate(spans) if c[i] >= least)
    out = []
    for _, kind, start, end in ranked:
        if taken.free(start, end):
            taken.add(start, end)
            out.append((kind, start, end))
    return out


def _ordered(spans: list[Span]) -> list[dict]:
    return [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:]))]


def find(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with the `canonical` spans and all `spans` of each `text`, by kind and start, in code points.

    A null or empty text has none.
    """

    def spans(part: pa.RecordBatch) -> list[pa.Array]:
        base, full = [], []
        for text in part.column("text").to_pylist():
            known = canonical(text) if text else []
            base.append(_ordered(known))
            full.append(_ordered(known + further(text, known, model)) if text else [])
        return [pa.array(base, _SPANS), pa.array(full, _SPANS)]

    return add_columns(docs, f"canonical {SPAN}, spans {SPAN}", spans)


def _without(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind, such as ``[EMAIL]``; null stays null."""

    def redacted(part: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text in part.column("text").to_pylist():
            known = canonical(text) if text else []
            out.append(text and _without(text, known + further(text, known, model)))
        return [pa.array(out, pa.string())]

    new = unused_name(docs, "redacted")
    return add_columns(docs, f"{new} string", redacted).withColumn("text", F.col(new)).select(*docs.columns)


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = [
        F.expr(f"cast(size(filter(canonical, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS
    ]
    digest = F.sha2(_joined("canonical"), 256).alias("base_sha256")
    return find(docs, fit(docs)).select("doc_id", *counts, digest, _joined("spans").alias("spans"))
