"""Quality rules for documents, tried in the order that rejects most for the least work.

Every rule is a built-in expression. Each one's cost and share of rejected texts are measured on a
sample; then rules are ordered by rejections per second and joined into one conditional expression,
so a text that fails an early rule never meets the later, dearer ones.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.line_dedup import let

SPACES = r"[\x20\x09-\x0D]"
#: Tasks that try the rules on the sample.
SAMPLE_TASKS = 4


def split_words(text: Column) -> Column:
    """The text's words: runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    return F.filter(F.split(text, SPACES + "+"), lambda w: w != "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words lie in a window of `size` words that occurs more than once among `words`.

    Window hashes are sorted, so equal ones are neighbours. Only texts that have some sort them
    again with their places.
    """
    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(size)]))

        def places(h: Column) -> Column:
            def covered(s: Column) -> Column:
                twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True))
                return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + j for j in range(size)])))))
            return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))

        return F.when(F.size(w) < size, 0).otherwise(let(windows, places))

    return let(words, count)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def base_counts(text: Column) -> dict[str, Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; zero for null."""
    text = F.coalesce(text, F.lit(""))
    words = let(split_words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("r")))
    return {
        "_words": words,
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACES)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": repeated_lines(text),
    }


class Rule(NamedTuple):
    """A named condition that is true for a text to reject."""

    name: str
    rejects: Column


def default_rules(text: Column) -> list[Rule]:
    """Rules on characters: each rejects what ordinary prose in any language stays far from."""
    def share(pattern: str, of: str, above: float) -> Column:
        return F.regexp_count(text, F.lit(pattern)) > above * F.regexp_count(text, F.lit(of))

    return [
        Rule("no letters", ~text.rlike(r"\p{L}")),
        Rule("symbols", share(r"[#*$%&|<>]", r"[^\x20\x09-\x0D]+", 0.5)),
        Rule("shouting", share(r"\p{Lu}", r"\p{L}", 0.6)),
        Rule("exclamations", share(r"!", r"[^\x20\x09-\x0D]+", 0.5)),
        Rule("digits", share(r"\p{Nd}", r"[^\x20\x09-\x0D]", 0.5)),
        Rule("long words", F.length(text) > 40 * F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))),
        Rule("same word again and again", share(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)(?:\x20\1(?![^\x20\x09-\x0D])){3}", r"[^\x20\x09-\x0D]+", 0.1)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejected share per second, both measured on about `sample_rows` of the texts.

    The sample is drawn evenly from the whole table and held in memory. A rule's cost is the time it takes beyond that
    of a rule that does nothing, each the lesser of two runs. The order changes the cost, never the verdict.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select("text").where("text is not null").sample(share, seed=1).repartition(SAMPLE_TASKS).cache()
    sample.count()

    def measure(rejects: Column) -> tuple[float, float]:
        rejected, seconds = 0.0, []
        for _ in range(2):
            start = time.perf_counter()
            rejected = sample.agg(F.avg(rejects.cast("double"))).first()[0] or 0.0
            seconds.append(time.perf_counter() - start)
        return rejected, min(seconds)

    _, idle = measure(F.length("text") < 0)
    value = {}
    for rule in rules:
        rejected, seconds = measure(rule.rejects)
        value[rule.name] = (rejected + 1e-6) / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda r: -value[r.name])


def first_failure(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects, null if none does. Later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return verdict


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Rows (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, failed_rule).

    base_failed: under min_words words, or over max_repeat_percent of them in repeated three-word
    windows. The other rules are tried on texts that pass this. Null texts count as empty. One row
    for each row of docs (doc_id, text, ...), whatever its doc_id.
    """
    rules = order_rules(docs, default_rules(F.col("text")))
    counted = docs.select("doc_id", "text", *[c.alias(name) for name, c in base_counts(F.col("text")).items()])
    n_words, repeated = F.col("_words.n"), F.col("_words.r")
    failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
    judged = counted.select("*", failed.alias("base_failed")).withColumn("failed_rule", F.when(~F.col("base_failed"), first_failure(rules)))
    return judged.select("doc_id", n_words.cast("long").alias("n_words"), *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
                         repeated.cast("long").alias("n_repeat_words"), "base_failed", (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")
