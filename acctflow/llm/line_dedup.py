"""Remove lines that repeat an earlier line, word for word or but for one word.

Near copies are found by a deletion-neighbourhood join: two lines within one word edit (a word
changed, added or left out) become equal when at most one word is deleted from each. So each
line is emitted under the hashes of all its one-word deletions and of itself, lines under one hash
are paired with the earliest of them, and each pair's edit distance is verified.

One edit leaves the first or the second half of a line as it was. Only lines that share a half with
another line can have a partner, and only those are expanded. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.scratch import Scratch

#: Words are what single spaces separate. Shorter lines are removed only as exact copies.
MIN_NEAR_WORDS = 8


def let(value: Column, body) -> Column:
    """body(value) with value computed once, also when a lambda inside body uses it for every element."""
    return F.transform(F.array(value), body)[0]


def half_keys(line: Column, words: Column) -> Column:
    """Hashes of the line's first and last w words, w the largest power of two up to half its words.

    A line whose partner with one word more would have a larger w gives the keys of both.
    """
    def both(w: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), w, F.call_function("substring_index", line, F.lit(" "), w * sign)) for side, sign in (("first", 1), ("last", -1))]

    def width(n: Column) -> Column:
        return F.pow(F.lit(2), F.floor(F.log2(n / 2 + 0.01))).cast("int")

    return F.array_distinct(F.array(*both(width(words)), *both(width(words + 1))))


def deletion_keys(line: Column) -> Column:
    """Hashes of what is left when one word is deleted, with its place, and of the line itself with every place.

    Lines that share a key are equal but for one word at that place, so any two of them are within one
    edit and pairing each with the earliest loses nothing. A line's hash is the sum of the hashes of its neighbouring word pairs, so each deletion changes
    three terms and all of them together cost one pass.
    """
    def pair(a: Column, b: Column) -> Column:
        return F.shiftright(F.xxhash64(a, b), 24)

    def keys(w: Column) -> Column:
        total = F.aggregate(F.transform(w, lambda x, i: pair(x, F.get(w, i + 1))), pair(F.lit(None).cast("string"), F.get(w, F.lit(0))), lambda s, x: s + x)

        def without(t: Column) -> Column:
            def one(x: Column, i: Column) -> Column:
                left = F.when(i > 0, F.get(w, i - 1))
                return F.xxhash64(t - pair(left, x) - pair(x, F.get(w, i + 1)) + pair(left, F.get(w, i + 1)), i)
            return F.concat(F.transform(w, one), F.transform(F.sequence(F.lit(0), F.size(w)), lambda i: F.xxhash64(t, i)))

        return F.array_distinct(let(total, without))

    return let(F.split(line, " "), keys)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words are at most one changed, added or missing word apart."""
    def from_first_difference(p: Column) -> Column:
        rest = F.greatest(F.size(a), F.size(b))
        return (p == 0) | F.when(F.size(a) == F.size(b), F.slice(a, p + 1, rest) == F.slice(b, p + 1, rest)).when(
            F.size(a) == F.size(b) + 1, F.slice(a, p + 1, rest) == F.slice(b, p, rest)
        ).when(F.size(b) == F.size(a) + 1, F.slice(b, p + 1, rest) == F.slice(a, p, rest)).otherwise(False)

    return let(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False), from_first_difference)


def near_copies(texts: DataFrame, firsts: DataFrame, scratch: Scratch) -> DataFrame:
    """Hashes (line) of the lines within one word of an earlier line that stays, given the first place of each line."""
    halves = firsts.where(F.col("words") >= MIN_NEAR_WORDS).select("doc_id", "pos", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    places = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(F.collect_set("pos").alias("places"))
    cut = let(F.split("text", "\n"), lambda all_lines: F.transform("places", lambda i: F.struct(i.alias("pos"), F.get(all_lines, i).alias("text"))))
    picked = texts.join(places, "doc_id").select("doc_id", F.inline(cut)).where("text is not null")
    lines = scratch.save(picked.select("doc_id", "pos", F.xxhash64("text").alias("line"), "text"), "prospects")

    place = F.struct("doc_id", "pos", "line").alias("place")
    variants = scratch.save(lines.select("doc_id", "pos", "line", F.explode(deletion_keys(F.col("text"))).alias("key")), "variants")
    earliest = variants.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    members = scratch.save(variants.join(earliest.select("key", F.col("first.line").alias("first")), "key").select("key", place, "first"), "members")
    scratch.drop("variants")

    pairs = members.select(F.col("place.line").alias("line"), "first").distinct().where("line <> first")
    written = lines.groupBy("line").agg(F.first("text").alias("text"))
    both = pairs.join(written, "line").join(written.toDF("first", "first_text"), "first")
    near = both.where(within_one_word(F.split("text", " "), F.split("first_text", " "))).select("line", F.col("first").alias("near_first"))
    sure = members.join(near, (F.col("place.line") == F.col("line")) & (F.col("first") == F.col("near_first")), "left").where("place.line = first or near_first is not null")
    return _later_lines(sure.select("key", "place"), scratch)


def _later_lines(members: DataFrame, scratch: Scratch) -> DataFrame:
    """The lines that go when lines are taken in order and one stays if no line under any of its keys has stayed.

    members has the lines (place, with its hash in place.line) under each key. In every round the lines that
    are first under all their keys stay, and the others under these keys go; what is left is looked at again.
    """
    gone, left, n = None, scratch.save(members, "undecided-0"), 0
    while not left.isEmpty():
        heads = left.groupBy("key").agg(F.min("place").alias("head"))
        judged = left.join(heads, "key").groupBy("place").agg(F.bool_and(F.col("place") == F.col("head")).alias("stays"))
        known = scratch.save(left.join(judged, "place"), f"judged-{n}")
        taken = known.where("stays").select("key").distinct()
        going = scratch.save(known.where("not stays").join(taken, "key", "left_semi").select("place").distinct(), f"going-{n}")
        gone = going if gone is None else gone.union(going)
        n += 1
        left = scratch.save(known.where("not stays").join(going, "place", "left_anti").select("key", "place"), f"undecided-{n}")
    return members.sparkSession.createDataFrame([], "line long") if gone is None else gone.select("place.line").distinct()


def dedup_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) with repeated lines removed, and columns lines, exact_copies, near_copies.

    Of equal lines the one in the least doc_id, then the least position, stays; a line within one
    word of an earlier line that stays goes too. Blank lines stay. Null texts stay null. Rows with a null
    doc_id pass unchanged and remove nothing; of rows that share a doc_id, each keeps the places where any
    of them has a line that stays. The three
    counts are of lines with a word: before, removed as exact copies, removed as near copies.
    """
    scratch = Scratch(spark, "line-dedup")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.trim("line") != "")
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    keyed = lines.select("doc_id", "pos", F.xxhash64("line").alias("a"), F.hash("line").alias("b"), words.alias("words"), F.when(words >= MIN_NEAR_WORDS, half_keys(F.col("line"), words)).alias("halves"))
    firsts = keyed.groupBy("a", "b").agg(F.min(F.struct("doc_id", "pos", "words", "halves")).alias("first")).select(F.col("a").alias("line"), "first.*")
    firsts = scratch.save(firsts, "firsts")
    near = near_copies(texts, firsts, scratch).withColumn("near", F.lit(True))
    stay = firsts.select("line", "doc_id", "pos").join(near, "line", "left").groupBy(F.col("doc_id").alias("_line_doc")).agg(
        F.collect_set(F.when(F.col("near").isNull(), F.col("pos"))).alias("_stay"), F.count("near").alias("near_copies"))

    def rebuild(all_lines: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(all_lines) - 1), lambda i: F.trim(F.get(all_lines, i)) == "")
        stay_all = F.array_sort(F.concat(F.coalesce("_stay", F.array().cast("array<int>")), blank))
        return F.struct(F.array_join(F.transform(stay_all, lambda i: F.get(all_lines, i)), "\n").alias("text"), (F.size(all_lines) - F.size(blank)).alias("lines"))

    joined = docs.join(stay, F.col("doc_id") == F.col("_line_doc"), "left")
    new = F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(), let(F.split("text", "\n"), rebuild))
    joined = joined.withColumn("_new", new)
    kept = F.coalesce(F.size("_stay"), F.lit(0))
    near_count = F.coalesce("near_copies", F.lit(0)).cast("int")
    return joined.select(
        *[F.coalesce("_new.text", "text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("lines", "exact_copies", "near_copies")],
        F.coalesce("_new.lines", F.lit(0)).alias("lines"),
        F.greatest(F.coalesce("_new.lines", F.lit(0)) - kept - near_count, F.lit(0)).alias("exact_copies"), near_count.alias("near_copies"))
