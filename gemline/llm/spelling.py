"""Spelling variants grouped by permuterm rotations.

A word with a terminator behind it is rotated in every way.  Rotated until the edited letter comes last, two words
that differ by one replaced letter are equal but for that last letter.  A word with one letter more than another is
equal to a rotation of the shorter word once its last letter is skipped.  So all words one edit apart meet in groups
that share a rotation, and no pair has to be guessed. A group holds one word for each letter at most, so it stays
small however large the vocabulary grows.

Each word then takes its most frequent neighbour as its form, if that one is much more frequent,
and following the forms leads to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemline.llm.rows import ascii_lower, stored

LETTERS = r"[A-Za-zÀ-ÿ]++"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times more frequent than a word its form is.
FORM_RATIO = 10
#: Words rotated in one task; each gives about twenty rows.
TASK_WORDS = 100_000
#: Stands behind the last letter of a word; no word contains it.
END = "\u0000"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the texts, with A-Z lower-cased; none for null."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc_id", ascii_lower(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct ``word`` of enough letters and occurrences, with their number ``n``."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """``rotation``, ``letter`` and ``n``: every rotation whole (no letter), and again with its last letter set apart."""
    turned, size = F.concat("word", F.lit(END)), F.length("word")

    def cut(at: Column, skip: int) -> Column:
        return F.concat(F.substring(turned, at + 1, size + 1), F.substring(turned, F.lit(1), at - skip))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(cut(i, 0).alias("rotation"), F.lit("").alias("letter")))
    apart = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        cut(i, 1).alias("rotation"), F.substring(F.col("word"), i, F.lit(1)).alias("letter")))
    return words.select("n", F.inline(F.concat(whole, apart)))


def neighbours(words: DataFrame) -> DataFrame:
    """For each ``word`` and rotation that it shares: ``n_near`` words one edit away and the most frequent, ``best``.

    ``best`` has the negative count and the word, so the smallest is the most frequent, then the first in
    code-point order.  Over all rotations every neighbour is named once.
    """
    def word(m: Column) -> Column:
        return F.concat(F.substring_index("rotation", END, -1), m["letter"], F.substring_index("rotation", END, 1))

    def near(m: Column) -> Column:
        # a letter added to a run of the same letter could stand anywhere in it; only its first place counts
        return F.filter("members", lambda x: (x["letter"] != m["letter"])
                        & (F.concat(x["letter"], m["letter"]) != F.right("rotation", F.lit(1))))

    # grouping brings equal rotations together by sorting; doing so before the fold spares a useless one in every task
    groups = rotations(words).repartition("rotation").groupBy("rotation").agg(F.collect_list(F.struct("letter", "n")).alias("members"))
    each = (groups.where(F.size("members") > 1).select("rotation", "members", F.explode("members").alias("m"))
            .select("rotation", word(F.col("m")).alias("word"), near(F.col("m")).alias("near")).where(F.size("near") > 0))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("minus_n"), word(x).alias("word"))))
    return each.select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for (``word``, ``form``): the end of the chain of forms, by doubling the steps.

    Counts grow tenfold with every step, so chains are short.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per word of (``word``, ``n``): ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``form`` is the most frequent word one edit away if it occurs ``ratio`` times as often or more, else null.
    ``root`` is the last word that forms lead to, or the word itself.  ``words`` must be distinct and not null.  An
    empty table gives an empty result.
    """
    words = stored(words, "spelling")
    spread = words.repartition(1 + words.count() // TASK_WORDS, "word")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).alias("best"))
    found = (alone.unionByName(neighbours(spread), allowMissingColumns=True).groupBy("word")
             .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    much = -F.col("best.minus_n") >= ratio * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(much, F.col("best.word")).alias("form"),
                                F.when(much, -F.col("best.minus_n")).alias("form_n")), "spelling")
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                   F.coalesce("root", "word").alias("root"))


def find_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of ``docs``; see ``group_variants``."""
    return group_variants(vocabulary(words_in(docs)))
