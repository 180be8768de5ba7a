import base64
import random
import re
import time

from hirescope.llm import secrets


def brute(text):
    """Spans of the fixed patterns by Python's own regular expressions."""
    out = []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for number, (kind, pattern, fits) in enumerate(kinds):
        out += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text or "") if fits(m)]
    return sorted(out)


def check(docs, model=None):
    for r in secrets.find_secrets(docs, model).collect():
        assert [tuple(s) for s in r.spans if s.kind != "random"] == brute(r.row.text)


def test_a_text_with_very_many_matches(spark):
    # Made-up credentials.
    model = [1.0 if chr(p // 128).isalnum() and chr(p % 128).isalnum() else 0.0 for p in range(128 * 128)]
    lines = [f"password=aX3kQ9zLm2T{i} aB3dE5gH7jK9mN1pQ3sT5vW7x{i}" for i in range(50_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    began = time.monotonic()
    spans = secrets.find_secrets(docs, model).first().spans
    assert time.monotonic() - began < 30
    at, expected = 0, []
    for line in lines:
        gap = line.index(" ")
        expected += [(at, at + gap, "assign"), (at + gap + 1, at + len(line), "random")]
        at += len(line) + 1
    assert [(s.start, s.end, s.kind) for s in spans] == expected


def test_rare_secrets_of_a_large_table_are_samples(spark):
    # Made-up passwords in one of 2000 documents.
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 2000 = 0, concat('password=aX3kQ9zLm2T', id), 'nothing') as text")
    assert secrets.labelled_samples(docs).where("secret").count() == 30
