"""Spelling variants of words: groups of words that one letter tells apart.

Candidates come from PartEnum signatures.  The letters of a word, counted with
repeats, are a binary vector (one place for the first ``e``, one for the second
and so on).  Inserting or deleting a letter changes one place of it, replacing
one changes two.  The places are dealt into parts; words that differ in at most
``d`` places agree on all but ``d`` parts, so each word has one signature for
every choice of parts left out, and near words share at least one.

Letters alone do not tell words of the same syllables apart.  A signature
therefore also holds two thirds of the word as it is written: a single edit
falls into one third and leaves the other two.  Words that share a signature
are joined by it and verified by their edit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.llm.tables import written

THIRDS = 3
# Parts of the letter vector where two places may differ, and where one may.
REPLACED_PARTS, INSERTED_PARTS = 3, 2


def _letter_parts(words: DataFrame) -> DataFrame:
    """``word`` with its sorted letters of each part, for both numbers of parts."""
    split = words.select("word", F.sort_array(F.split("word", "")).alias("letters"))
    of_part = lambda part, parts: F.array_join(F.filter("letters", lambda c: F.ascii(c) % parts == part), "")
    return split.select("word", *[of_part(part, parts).alias(f"part_{part}_of_{parts}")
                                  for parts in (REPLACED_PARTS, INSERTED_PARTS) for part in range(parts)])


def _written_part(third: int, length):
    """The word without one third, cut as in a word of ``length`` letters."""
    cut = lambda i: F.floor(length * i / THIRDS).cast("int")
    after = length - cut(third + 1)
    return F.concat_ws("|", F.substring("word", F.lit(1), cut(third)), F.substring("word", F.length("word") - after + 1, after))


def _signatures(parts: int, differing: int, length, kind: str) -> list:
    return [F.xxhash64(F.lit(kind), F.lit(third), F.lit(str(out)), length, _written_part(third, length),
                       *[F.col(f"part_{p}_of_{parts}") for p in range(parts) if p not in out])
            for third in range(THIRDS) for out in combinations(range(parts), differing)]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of different words that one inserted, deleted or replaced letter tells apart, once each.

    ``words`` has a column ``word`` of distinct values, null and empty ones
    excepted.
    """
    words = _letter_parts(words)
    size = F.length("word")
    # Pairs of one length meet in both lists; of two lengths, the shorter word meets the longer.
    same = _signatures(REPLACED_PARTS, 2, size, "replaced")
    keys = lambda name, length: words.select(
        F.col("word").alias(name), F.explode(F.array(*same, *_signatures(INSERTED_PARTS, 1, length, "inserted"))).alias("key"))
    met = keys("a", size).join(keys("b", size - 1), "key")
    met = met.where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def word_counts(docs: DataFrame, pattern: str, least_letters: int, least_count: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words that match ``pattern`` in whole texts, A-Z lower-cased; missing texts have none."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), F.lit(0))).alias("word"))
    return counted(found.select(lower_ascii(F.col("word")).alias("word")), least_letters, least_count)


def lower_ascii(text):
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and its number of rows ``n``, for long and frequent enough words."""
    words = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``counts`` (``word``, ``n``) with the form it is a variant of and the root of its group.

    ``form`` is the near word of largest ``form_n``, ties to the first in
    code-point order, if that is at least ``times`` the word's own ``n``;
    otherwise null.  ``root`` follows forms to the last one and is the word
    itself without a form.  ``n_near`` counts all near words.  Missing and
    empty words are left out.
    """
    counts = written(counts.where(F.col("word") != "").select("word", "n"), "spelling_words")
    pairs = written(near_pairs(counts), "spelling_pairs")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    best = both.join(counts.toDF("other", "other_n"), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    near = counts.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= F.col("n") * times
    near = written(near.select("word", F.when(is_form, F.col("best.other")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")),
                   "spelling_forms")
    return near.join(_roots(near, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(near: DataFrame, times: int) -> DataFrame:
    """``word`` and ``root`` for all words with a form.

    Counts grow ``times``-fold from form to form, so chains are short; every
    pass halves what is left of them.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    links = near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    longest = 1
    while times ** longest < 2 ** 63:
        links = written(links, "spelling_roots")
        links = links.join(links.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        longest *= 2
    return links
