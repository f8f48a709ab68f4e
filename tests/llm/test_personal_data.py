"""Personal data: canonical spans against the plain patterns, and what the trained trees add."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from pacewise.llm import personal_data as module
from pacewise.llm.boosting import Boosting
from tests.conftest import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and total % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                out.append((kind, *m.span()))
    return out


def test_canonical_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@x.y", "1", "255", "256", ".", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "é", "0", "%"]
    for _ in range(20_000):  # made-up strings of characters that matter to the patterns
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert module.canonical(text) == plain(text), text


def test_long_runs_of_digits_and_many_numbers():
    assert module.canonical("0" * 5000 + "1.2.3.4 " + "9" * 6000 + ".1.1.1") == [("ip", 0, 5007)]
    text = " ; ".join(f"+1 555 {i:07}" for i in range(100_000))  # made-up phone numbers
    start = time.monotonic()
    known = module.canonical(text)
    assert len(known) == 100_000 and set(module._answers(module.proposals(text), known)) >= {"phone"}

    class Sure:
        def probability(self, x):
            return np.ones(len(x))

    assert module.further(text, known, {"card": (Sure(), 0.5)}) == []
    assert len(module.further(text.replace("+", ""), [], {"phone": (Sure(), 0.5)})) == 100_000
    assert time.monotonic() - start < 60


def test_given_documents(spark):
    got = {r.doc_id: r for r in module.document_personal_data(spark, data_dir()).collect()}
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc, text in docs:
        base = plain(text)
        row, joined = got[doc], [":".join(map(str, s)) for s in base]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in base) for k in PLAIN]
        assert set(joined) <= set(row.spans.split(",")) | {""}


def test_trees_learn_other_forms_and_redaction_hides_them(spark):
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = []
    for i in range(400):  # invented numbers; every other document has an order number instead of a phone number
        phone = f"+1 ({digits(3)}) 555-{digits(4)}"
        rows.append((i, f"call me {phone if i % 2 else 'order ' + digits(12)} today {digits(9)}", "x"))
    odd = [(900, None, "x"), (901, "", None), (902, "reach me at (212) 555-0187 now, mail a.b@c.org", "y"), (903, "1" * 5000, "z")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, spans string")
    model = module.fit(docs)
    clean = {r.doc_id: r for r in module.redact(docs, model).collect()}
    assert clean[902].text == "reach me at [PHONE] now, mail [EMAIL]" and clean[902].spans == "y"
    assert clean[900].text is None and clean[901].text == "" and clean[903].text == "1" * 5000
    assert clean[0].text == rows[0][1]
    assert module.fit(docs.limit(0)) == {} and module.redact(docs.limit(0), {}).collect() == []


def test_boosting_fits_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    right = (Boosting(x[:2000], y[:2000]).probability(x[2000:]) > 0.5) == y[2000:]
    assert right.mean() > 0.95
