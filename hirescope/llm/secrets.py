"""Secrets in texts: fixed patterns, and random strings found by character statistics.

Fixed patterns catch assigned passwords and tokens, access keys and long hex
strings. Other secrets are long strings without known form. Two Markov models
of neighbouring characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples; a string that the first one
explains better by a clear margin is reported as ``random``. Pairs with a sign
such as ``/`` count for neither, so keys may hold signs and paths stay ordinary.

Everything is made of DataFrame expressions, also the counting.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the least length of the pattern's first group where it has one.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
)
RANDOM = "random"
#: Runs of 16 or more characters as in base64 text, in which a digit or a change from lower to upper case occurs.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*(?:[0-9]|(?<=[a-z])[A-Z]))[A-Za-z0-9+/_-]{16,}={0,2}"
ALPHABET = 65
#: Least log-likelihood ratio of a whole string. Random keys of 20 characters reach about 50, words and paths stay below 0.
MARGIN = 24.0

SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def _pairs(word: Column) -> Column:
    """One number for each pair of neighbouring ASCII characters."""
    code = lambda i: F.ascii(F.substring(word, i, F.lit(1)))
    return F.when(F.length(word) > 1, F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: code(i) * 128 + code(i + 1))) \
        .otherwise(F.array().cast("array<int>"))


def train_secret_model(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """The log-likelihood ratio of every character pair (first * 128 + second).

    samples: token (ASCII text) and secret (boolean); rows with nulls are left
    out. Only pair counts reach the driver, at most 2 * 128 * 128 rows. Without
    samples of both sorts all ratios are 0, so nothing is reported.
    """
    counted = samples.where("token is not null and secret is not null") \
        .select("secret", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("secret", "pair").count().collect()
    pairs, firsts = ({}, {}), ({}, {})
    for secret, pair, n in counted:
        pairs[secret][pair] = n
        firsts[secret][pair // 128] = firsts[secret].get(pair // 128, 0) + n
    if not pairs[0] or not pairs[1]:
        return [0.0] * 128 * 128

    def chance(secret: bool, pair: int) -> float:
        return (pairs[secret].get(pair, 0) + smoothing) / (firsts[secret].get(pair // 128, 0) + smoothing * ALPHABET)

    plain = lambda p: chr(p // 128).isalnum() and chr(p % 128).isalnum()
    return [math.log(chance(True, p) / chance(False, p)) if plain(p) else 0.0 for p in range(128 * 128)]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """token, secret: long strings of all documents, labelled by the fixed patterns.

    Secrets are values that a pattern names; ordinary are words of letters alone.
    """
    found = [F.regexp_extract_all("text", F.lit(p), F.lit(0 if least is None else 1)) for _, p, least in PATTERNS]
    secrets = docs.select(F.explode(F.flatten(F.array(*found))).alias("token"), F.lit(True).alias("secret")).where("length(token) >= 12")
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b([A-Za-z_]{8,})\b"), F.lit(1))).alias("token"),
                         F.lit(False).alias("secret"))
    return secrets.unionByName(words)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in as many passes as the number of elements has binary digits."""
    steps = F.slice(F.array(*(F.lit(1 << i) for i in range(30))), F.lit(1), F.length(F.bin(F.size(values))))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x)))


def _found(text: Column, number: int, kind: str, pattern: str, least: int | None) -> Column:
    """Spans of a pattern in code points. The texts between matches tell where each match starts."""
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(words, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(words)), lambda w, gap: F.length(w) + F.length(gap))
    spans = F.zip_with(words, _running(lengths, lambda a, b: a + b), lambda w, end: F.struct(
        (end - F.length(w)).alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), w.alias("word")))
    if least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s.word, pattern, 1)) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN[:-1]},word:string>>"))


def _free_of_others(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap a span of a fixed pattern."""
    most = F.lit(2**31 - 1)
    edge = lambda name, none: F.transform(spans, lambda s: F.when(s.kind == RANDOM, none).otherwise(s[name]))
    ended = _running(edge("end", F.lit(0)), F.greatest)
    starts = F.reverse(_running(F.reverse(edge("start", most)), F.least))
    # Joined before they are compared, as an expression inside a lambda is computed for every element.
    ended = F.zip_with(spans, ended, lambda s, end: F.struct(s.alias("span"), ((s.kind != RANDOM) | (end <= s.start)).alias("free")))
    free = F.zip_with(ended, starts, lambda e, start: F.when(e.free & ((e.span.kind != RANDOM) | (start >= e.span.end)), e.span))
    return F.filter(free, lambda s: s.isNotNull())


def find_secrets(docs: DataFrame, model: list[float] | None = None, margin: float = MARGIN) -> DataFrame:
    """Every input row as the struct ``row`` with ``spans``, an array of start, kind_no, end and kind.

    Starts and ends (exclusive) count code points; spans are ordered by start,
    then kind. Random strings that overlap a span of the fixed patterns are
    not reported again. A null or empty text has no spans. Input columns keep
    their names inside ``row``, so they cannot clash with new ones.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_base", F.concat(*(_found(F.col("_text"), i, *p) for i, p in enumerate(PATTERNS))))
    spans = F.array_sort("_base")
    if model and any(model):
        ratios = F.split(F.lit(",".join(f"{x:.5g}" for x in model)), ",").cast("array<double>")
        total = lambda w: F.aggregate(_pairs(w), F.lit(0.0), lambda sum_, p: sum_ + F.element_at(ratios, p + 1))
        rows = rows.withColumn("_strange", F.filter(_found(F.col("_text"), len(PATTERNS), RANDOM, CANDIDATE, None),
                                                    lambda s: s.word.rlike("[A-Za-z]") & (total(s.word) >= margin))) \
            .withColumn("_all", F.array_sort(F.concat("_base", "_strange")))
        spans = F.when(F.size("_strange") > 0, _free_of_others(F.col("_all"))).otherwise(F.col("_all"))
    plain = F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind_no.alias("kind_no"),
                                                  s.end.alias("end"), s.kind.alias("kind")))
    return rows.select("row", plain.alias("spans"))


def redact_secrets(docs: DataFrame, model: list[float] | None = None, mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced; ``n_chars`` is renewed if it is there."""
    found = find_secrets(docs, model)
    text = F.col("row.text")
    ended = F.concat(F.array(F.lit(0)), _running(F.transform("spans", lambda s: s.end), F.greatest))
    parts = F.zip_with("spans", F.slice(ended, F.lit(1), F.size("spans")), lambda s, at: F.when(
        s.start >= at, F.concat(F.substring(text, at + 1, s.start - at), F.lit(mark))).otherwise(""))
    replaced = F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(ended, -1) + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, replaced).otherwise(text)
    rows = found.select("row", clean.alias("_text"))
    fresh = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*(fresh.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
