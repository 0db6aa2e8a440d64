"""Find licenses in whole texts with ordered signature rules, in SQL functions only.

The lower-case words of every text are matched against the rules whose keyword
they contain. Where detections overlap, one that lies within another of the
same or higher priority is suppressed: "gnu general public license version 3"
hides "general public license", a notice hides the names within it.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.license_rules import license_rules

# Phrases whose every place is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Words are runs of ASCII letters and digits and of any other non-ASCII character.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_RULE = "array<struct<label:string,keyword:string,pattern:string,priority:int,certainty:double>>"


def _count_words(text: Column) -> Column:
    """Parts between separators, less the empty ones before the first and after the last."""
    ends = F.regexp_count(F.concat(F.left(text, F.lit(1)), F.lit("a"), F.right(text, F.lit(1))), F.lit(_BETWEEN))
    return F.when(F.length(text) > 0, F.greatest(F.size(F.split(text, _BETWEEN)) - ends, F.lit(0))).otherwise(0).cast(
        "long")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """(start, length, found) of each match, in words from 0."""
    matches = F.arrays_zip(F.regexp_extract_all(words, pattern, F.lit(0)).alias("found"),
                           F.split(words, pattern, -1).alias("before"))
    none = F.array().cast("array<struct<start:int,length:int,found:string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + _spaces(match["before"])
        length = _spaces(match["found"])
        place = F.struct(start.alias("start"), (length + 1).alias("length"), match["found"].alias("found"))
        return F.struct((start + length).alias("at"), F.concat(state["places"], F.array(place)).alias("places"))

    found = F.filter(matches, lambda match: match["found"].isNotNull())
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("places")), add, lambda state: state["places"])


def _present_keywords(words: Column, rules: list[dict]) -> Column:
    keywords = F.array(*(F.lit(f" {k}") for k in sorted({rule["keyword"] for rule in rules})))
    return F.filter(keywords, lambda keyword: F.contains(words, keyword))


def _detections(words: Column, present: Column, rules: list[dict]) -> Column:
    """What the rules with a present keyword find, containers before what lies within them."""
    table = F.from_json(F.lit(json.dumps(rules)), _RULE)
    tried = F.filter(table, lambda rule: F.array_contains(present, F.concat(F.lit(" "), rule["keyword"])))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(
        _places(words, rule["pattern"]), lambda place: F.struct(
            place["start"].alias("start"), (-place["start"] - place["length"]).alias("minus_end"),
            (-rule["priority"]).alias("minus_priority"), rule["label"].alias("label"),
            rule["certainty"].alias("certainty")))))
    return F.array_sort(found)


def _unsuppressed(detections: Column) -> Column:
    """Drop detections within an earlier one of the same or a higher priority.

    In this order only earlier detections can contain a later one, so the
    furthest end so far for each priority is all there is to compare with.
    """
    kept_type = "array<struct<start:int,minus_end:int,minus_priority:int,label:string,certainty:double>>"
    start = F.struct(F.array(F.lit(0), F.lit(0), F.lit(0)).alias("ends"), F.array().cast(kept_type).alias("kept"))

    def add(state: Column, found: Column) -> Column:
        end, priority = -found["minus_end"], -found["minus_priority"]
        reach = F.array_max(F.slice(state["ends"], priority, 3))
        ends = F.transform(state["ends"], lambda e, k: F.when(k + 1 == priority, F.greatest(e, end)).otherwise(e))
        return F.when(reach >= end, state).otherwise(
            F.struct(ends.alias("ends"), F.concat(state["kept"], F.array(found)).alias("kept")))

    return F.aggregate(detections, start, add, lambda state: state["kept"])


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses mentioned in each document, one row per input row.

    Returns id_column, n_words, n_base (places of PHRASES), first_word and
    last_word (smallest and largest such place in words from 0, or null),
    base_labels and labels (comma-joined; those of the phrases, and with those
    of the rules), score (the certainty of the surest detection, 0 without
    any) and detections (start and end in words, label, certainty). A null or
    empty text has no words and no labels. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.trim(F.regexp_replace(lower, _BETWEEN, " "))
    phrases = F.lit(f"(?<![^ ])(?:{'|'.join(PHRASES)})(?![^ ])")
    label = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))

    scanned = documents.select(F.col(id_column), _count_words(text).alias("n_words"),
                               words.alias("words"))
    rules = license_rules()
    gated = scanned.select("*", _present_keywords(F.concat(F.lit(" "), F.col("words")), rules).alias("present"))
    found = gated.select(
        id_column, "n_words",
        F.when(F.contains("words", F.lit("license")), _places(F.col("words"), phrases)).alias("base"),
        F.when(F.size("present") > 0, _detections(F.col("words"), F.col("present"), rules)).alias("found"))
    kept = found.select(id_column, "n_words", "base", _unsuppressed(F.col("found")).alias("found"))
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.array_distinct(F.transform("base", lambda place: label[place["found"]])), none)
    labels = F.array_union(base_labels, F.coalesce(F.transform("found", lambda x: x["label"]), none))
    starts = F.transform("base", lambda place: place["start"].cast("long"))
    return kept.select(
        id_column, "n_words", F.when(F.col("base").isNotNull(), F.size("base")).otherwise(0).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["certainty"])), F.lit(0.0)).alias("score"),
        F.transform("found", lambda x: F.struct(
            x["start"].alias("start"), (-x["minus_end"]).alias("end"), x["label"].alias("label"),
            x["certainty"].alias("certainty"))).alias("detections"))
