"""Known skills that posting descriptions name, whatever the posting's own skill list says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import as_table

_WORD = r"[\p{L}\p{Nd}]+"
_EDGE = r"[\p{L}\p{Nd}]"
_GAP = r"(?:_|[\s\p{Z}]+)"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _pattern(skill: Column) -> Column:
    """A regular expression for the skill's text between non-letters; an underscore may also be white space."""
    literal = F.replace(F.replace(skill, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit("_"), F.lit(rf"\E{_GAP}\Q"))
    return F.concat(F.lit(rf"(?iu)(?<!{_EDGE})\Q"), literal, F.lit(rf"\E(?!{_EDGE})"))


def extract_description_skills(raw: DataFrame) -> DataFrame:
    """posting_id, found_skills (known skills in the description) and unlisted_skills (those missing in its own list).

    Known are all tokens of any posting's skill list. A skill starts and ends
    at the border of a word, so its first word stands in the description as a
    whole word. Descriptions are therefore joined to skills by single words;
    only skills of more than one plain word are then looked up in the text.

    Spark takes the exploded words for far smaller than they are, and would
    send them all to every task. Semi and left joins only ever send their right
    side, the known skills, which are stored first so that their size is known.
    """
    rows = raw.select("posting_id", "description", C.parse_token_list(F.col("description_tokens")).alias("listed"))
    known = rows.select(F.explode("listed").alias("skill")).where(F.trim(F.regexp_replace("skill", r"[\s\p{Z}]+", " ")) != "").distinct()
    # Skills made of signs alone share the empty word, which every description has.
    first = F.coalesce(F.get(_words(F.col("skill")), 0), F.lit(""))
    known = as_table(known.select("skill", first.alias("word"), F.when(F.lower("skill") != first, _pattern(F.col("skill"))).alias("pattern")), "known-skills")
    words = rows.where("description is not null").select(
        "posting_id", F.explode(F.array_distinct(F.concat(_words(F.col("description")), F.array(F.lit(""))))).alias("word"))
    likely = words.join(known, "word", "left_semi").join(known, "word", "left").groupBy("posting_id").agg(F.collect_set(F.struct("skill", "pattern")).alias("likely"))
    held = F.filter("likely", lambda s: s.pattern.isNull() | F.regexp_like("description", s.pattern))
    found = F.coalesce(F.array_sort(F.transform(held, lambda s: s.skill)), F.array().cast("array<string>"))
    none = F.array().cast("array<string>")
    return rows.join(likely, "posting_id", "left").select("posting_id", found.alias("found_skills"), "listed").select(
        "posting_id", "found_skills", F.array_except("found_skills", F.coalesce("listed", none)).alias("unlisted_skills"))
