"""Find secrets in texts by regular expressions behind a trigram index.

Each rule's expression gives a Boolean query: sets of three-letter sequences, one of which must
stand in a text as a whole for the rule to match. An inverted index holds the documents of every such
trigram; the rules' postings are intersected, and only the documents that come out are searched.
A rule that can match without any fixed trigram searches every text. Built-in expressions only.
"""

from __future__ import annotations

from re import _parser  # the standard library's parser of regular expressions
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.line_dedup import let
from acctflow.llm.scratch import Scratch


class Rule(NamedTuple):
    """A kind of secret. Matches whose group `group` is shorter than `least` don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Further well-known formats: PEM private keys, JSON web tokens, chat and cloud API tokens.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
]


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams such that every match holds all of one set. An empty set: no condition."""
    def walk(states: set[tuple[frozenset, str]], items) -> set[tuple[frozenset, str]]:
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                longer = {(found, tail + chr(value).lower()) for found, tail in states}
                states = {(found | {tail[-3:]} if len(tail) > 2 else found, tail[-3:]) for found, tail in longer}
            elif name == "SUBPATTERN":
                states = walk(states, value[3])
            elif name == "BRANCH":
                states = set().union(*(walk(states, option) for option in value[1]))
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                states = states | walk(states, value[2])
            elif name == "MAX_REPEAT" and value[0]:
                states = {(found, "") for found, _ in walk(states, value[2])}
            else:
                states = {(found, "") for found, _ in states}
        return states

    sets = {found for found, _ in walk({(frozenset(), "")}, _parser.parse(pattern))}
    return {s for s in sets if not any(other < s for other in sets)}


def find_spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end) code points of the rule's leftmost non-overlapping matches."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    match, value = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    pieces = F.arrays_zip(F.transform(F.split(text, rule.pattern), F.length).alias("before"), F.transform(match, F.length).alias("match"), F.transform(value, F.length).alias("value"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["before"]
        end = start + F.coalesce(piece["match"], F.lit(0))
        counts = F.coalesce(piece["value"] >= max(1, rule.least), F.lit(False))
        found = F.when(counts, F.array_append(done["found"], F.struct(start.alias("start"), end.alias("end")))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def candidates(docs: DataFrame, queries: dict[str, set[frozenset[str]]], scratch: Scratch) -> DataFrame:
    """Rows (candidate, kinds): the documents whose postings satisfy each kind's trigram query."""
    wanted = sorted(set().union(*(s for query in queries.values() for s in query)))
    present = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, wanted)), lambda x: F.contains(t, x)))
    postings = scratch.save(docs.where("doc_id is not null").select("doc_id", F.explode(present).alias("trigram")), "postings")
    lists = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))

    def holds(query: set[frozenset[str]]) -> Column:
        met = F.lit(False)
        for trigrams in sorted(map(sorted, query)):
            met = met | (F.size(F.array_except(F.array(*map(F.lit, trigrams)), "trigrams")) == 0)
        return met

    kinds = F.array_compact(F.array(*[F.when(holds(query), kind) for kind, query in queries.items()]))
    return scratch.save(lists.select(F.col("doc_id").alias("candidate"), kinds.alias("kinds")).where(F.size("kinds") > 0), "candidates")


def find_secrets(spark: SparkSession, docs: DataFrame, rules: list[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Rows (doc_id, found), one for each row of docs (doc_id, text, ...).

    found is an array of (start, rule, end, kind) in order: code-point offsets, end exclusive, and the
    rule's place in `rules`. Null and empty texts have none. Texts without a doc_id are not in
    the index and are searched by every rule.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if all(query)}
    possible = candidates(docs, indexed, Scratch(spark, "secrets"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(possible, F.col("doc_id") == F.col("candidate"), "left")

    def spans(place: int, rule: Rule) -> Column:
        found = find_spans(F.col("text"), rule)
        if rule.kind in indexed:
            found = F.when(F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind), found).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("rule"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    return texts.select("doc_id", F.array_sort(F.concat(*[spans(i, r) for i, r in enumerate(rules)])).alias("found"))


def spans_text(found: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
