"""Filtering of URLs by written rules and by mined token combinations.

Written rules name a host and the start of a path; they decide for the pages
that they cover. For all others, frequent combinations of URL tokens are mined
with Spark's FP-growth from labelled URLs. Combinations that imply blocking
with enough confidence and support are kept, without those that contain a
shorter one. Where labels stem from written rules, a combination must name the
host as these do: else one bad host could condemn a folder name everywhere. Each is indexed by its rarest token, so a URL is compared only
with combinations that share that token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: Kinds of tokens that name the end of a host, as written rules do.
HOST_TOKENS = ("top:", "site:")
LABEL = "=block"
MIN_SUPPORT = 0.005
#: Labelled URLs that a combination must occur in, as a few may agree by chance.
LEAST_URLS = 30
MIN_CONFIDENCE = 0.95
#: Labelled URLs that combinations are mined from.
TRAIN_URLS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null where none fits.

    rules: verdict, host, start of the path. A rule fits its host and all subdomains.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, where, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == where) | host.endswith(f".{where}")) & path.startswith(start)
        text, verdict = F.when(fits, F.lit(where + start)).otherwise(text), F.when(fits, F.lit(what)).otherwise(verdict)
    return text, verdict


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: scheme, host endings, other host labels, folders, file type, argument names."""
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    named = lambda name, value: F.when(value != "", F.concat(F.lit(name), value))
    arguments = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda a: F.concat(F.lit("argument:"), a))
    parts = lambda name, values: F.transform(values, lambda v: F.when(v != "", F.concat(F.lit(name), v)))
    inner = F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 2, F.lit(0)))
    folders = F.regexp_extract_all(path, F.lit(r"/([^/]+)(?=/)"), F.lit(1))
    tokens = F.array(
        named("scheme:", F.regexp_extract(url, r"^([A-Za-z]+)://", 1)),
        named("top:", F.element_at(labels, -1)),
        named("site:", F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)),
        named("type:", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)))
    return F.array_distinct(F.array_compact(F.concat(tokens, parts("label:", inner), parts("folder:", folders), F.coalesce(arguments, F.array().cast("array<string>")))))


def mine_blocked_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                        urls: int = TRAIN_URLS, naming: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Token combinations that imply blocking, each with its rarest token first.

    With ``naming``, only combinations that hold a token of one of these kinds count.

    labelled: url, blocked (boolean); rows with nulls are left out. About
    ``urls`` of them are used, drawn by a hash of the URL. The support bounds
    how many combinations can exist, however many rows there are.
    """
    rows = labelled.where("url is not null and blocked is not null").select("url", "blocked")
    count = rows.count()
    if count > urls:
        rows = rows.where(F.pmod(F.xxhash64(F.lit(17), "url"), F.lit(1 << 30)) < F.lit(urls / count * (1 << 30)))
    if count < LEAST_URLS:
        return []
    min_support = max(min_support, LEAST_URLS / min(count, urls))
    label = F.when(F.col("blocked"), F.array(F.lit(LABEL))).otherwise(F.array().cast("array<string>"))
    baskets = rows.select(F.concat(url_tokens(F.col("url")), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    singles = {r["items"][0]: r["freq"] for r in model.freqItemsets.where("size(items) = 1").collect()}
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(LABEL))).select("antecedent").collect()
    kept: list[frozenset] = []
    for tokens in sorted({frozenset(r[0]) for r in found}, key=lambda t: (len(t), sorted(t))):
        if naming and not any(t.startswith(naming) for t in tokens):
            continue
        if not any(k <= tokens for k in kept):
            kept.append(tokens)
    return [tuple(sorted(k, key=lambda t: (singles[t], t))) for k in kept]


def has_blocked_tokens(tokens: Column, combinations: list[tuple[str, ...]]) -> Column:
    """Whether any combination is contained in the tokens."""
    if not combinations:
        return F.lit(False)
    index: dict[str, list] = {}
    for c in combinations:
        index.setdefault(c[0], []).append(F.array(*map(F.lit, c)))
    lists = F.create_map(*(x for token, own in index.items() for x in (F.lit(token), F.array(*own))))
    return F.exists(tokens, lambda t: F.coalesce(
        F.exists(F.try_element_at(lists, t), lambda c: F.size(F.array_except(c, tokens)) == 0), F.lit(False)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], combinations: list[tuple[str, ...]]) -> DataFrame:
    """Every input row as the struct ``row`` with host, path, rule and verdict.

    rule is the written rule that decided, or null where the mined
    combinations did. A URL that is null or has no ``://`` has an empty host
    and path and is allowed. Input columns keep their names inside ``row``.
    """
    rows = pages.select(F.struct("*").alias("row"), F.col("url").alias("_url")) \
        .select("row", "_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
    rule, verdict = written_rule(F.col("host"), F.col("path"), rules)
    mined = F.when(F.coalesce(has_blocked_tokens(url_tokens(F.col("_url")), combinations), F.lit(False)), BLOCK).otherwise(ALLOW)
    return rows.select("row", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"))
