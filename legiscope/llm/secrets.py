"""Secrets in texts: known formats, and strings that look random.

Assignments such as ``password=...``, access keys and long hexadecimal strings
have known formats.  Other long strings are judged by how random they are.
Their encoding is inferred from the characters they use, and three tests ask
whether characters drawn evenly from that alphabet would look like this: a
chi-squared test of how often each occurs, a runs test of the switches between
the alphabet's halves, and a test of the correlation between neighbours.  The
three are combined into one p-value, which is small for identifiers, paths and
words and not for keys.

Many strings are judged at once, so those discarded as regular are chosen with
control of the false-discovery rate over the whole collection (Benjamini and
Hochberg).  Short strings give weak evidence: p-values are weighted by length.

Everything is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legiscope.llm.tables import written

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Long enough for the tests to tell keys from names.
RANDOM = r"[A-Za-z0-9+/_-]{20,}={0,2}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings by the characters a string may and must have, the narrowest first, with their alphabets.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", UPPER + DIGITS[2:8]),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", LOWER + DIGITS),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", UPPER + DIGITS),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+=*$", UPPER + LOWER + DIGITS + "+/"),
    # Words and names without digits reach 30 letters, and the tests can't tell short ones from keys.
    (r"^[a-z]{32,}$", LOWER),
    (r"^[A-Z]{32,}$", UPPER),
    (r"^(?=(?:[a-z]*[A-Z]){5})(?=(?:[A-Z]*[a-z]){5})[A-Za-z]{32,}$", UPPER + LOWER),
)
SPAN = "struct<kind:string,start:int,end:int,text:string>"


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches with their places in code points.

    The texts between matches come from splitting by the same pattern; adding
    up lengths gives the places.  Texts without a match are not split.
    """
    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                        lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("text")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + piece["gap"]
        end = begin + F.length(piece["text"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    # The last piece is the text after the last match.
    found = F.aggregate(F.filter(pieces, lambda p: p["text"].isNotNull()), start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, within 0.0002."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def evenness(letters: Column, n: Column, size: int) -> Column:
    """Chi-squared test that all letters of an alphabet are equally likely.

    Short strings leave most letters out, so the degrees of freedom are those
    that give the statistic's exact mean and variance; a cube root makes it
    nearly normal.
    """
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + F.pow(
        F.size(F.filter(letters, lambda x: x == letter)).cast("double"), F.lit(2.0)))
    chi = squares * size / n - n
    spread = 2 / (9 * (size - 1) * n / (n - 1))
    return upper_tail((F.pow(chi / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def switches(places: Column, n: Column, size: int) -> Column:
    """Runs test: too few or too many switches between the alphabet's two halves."""
    high = F.transform(places, lambda p: (p > size // 2).cast("int"))
    ones = F.aggregate(high, F.lit(0), lambda total, x: total + x).cast("double")
    runs = 1 + F.aggregate(F.zip_with(F.slice(high, F.lit(2), F.size(high)), high, lambda a, b: F.coalesce(
        F.abs(a - b), F.lit(0))), F.lit(0), lambda total, x: total + x)
    both = 2 * ones * (n - ones)
    spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    return F.when(both == 0, F.lit(1e-9)).otherwise(2 * upper_tail(F.abs(runs - 1 - both / n) / spread))


def neighbours(places: Column, n: Column) -> Column:
    """Serial correlation: whether a letter's place in the alphabet foretells the next one's."""
    # Plain sums, so that no place needs the mean of all and long strings take time in proportion.
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)
    mean = total(places) / n
    square = total(F.transform(places, lambda p: p * p)) - n * mean * mean
    beside = total(F.zip_with(F.slice(places, F.lit(2), F.size(places)), places, lambda a, b: F.coalesce(a * b, F.lit(0.0))))
    ends = F.get(places, F.lit(0)) + F.get(places, F.size(places) - 1)
    product = beside - mean * (2 * total(places) - ends) + (n - 1) * mean * mean
    return F.when(square < 1e-6, F.lit(1e-9)).otherwise(
        2 * upper_tail(F.abs(product / square + 1 / n) * F.sqrt(n)))


def regularity(text: Column) -> Column:
    """Combined p-value of the three tests; null if no encoding fits the string."""
    out = F.lit(None).cast("double")
    for pattern, alphabet in reversed(ENCODINGS):
        plain = F.translate(text, "-_=", "+/")
        letters = F.filter(F.split(plain, ""), lambda c: c != "")
        n = F.length(plain).cast("double")
        places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        # The two tests of order go together, so the smaller of them counts, doubled.
        order = F.least(F.lit(1.0), 2 * F.least(switches(places, n, len(alphabet)), neighbours(places, n)))
        # Fisher's method: minus the sum of logs is half a chi-squared value with four degrees of freedom.
        half = -(F.log(F.greatest(evenness(letters, n, len(alphabet)), F.lit(1e-12)))
                 + F.log(F.greatest(order, F.lit(1e-12))))
        out = F.when(text.rlike(pattern), F.exp(-half) * (1 + half)).otherwise(out)
    return out


def discard_limit(strings: DataFrame, rate: float, steps_per_unit: int = 20) -> float:
    """Weighted p-value up to which strings are discarded as regular, at a false-discovery rate.

    ``strings`` has ``p`` and ``length``.  Weights are lengths over their mean.
    P-values are counted on a fixed logarithmic scale, so what is compared is
    one short row per step however many strings there are.
    """
    mean = strings.agg(F.avg("length")).first()[0]
    if mean is None:
        return 0.0
    step = F.ceil(F.log(F.greatest(F.col("p") * mean / F.col("length"), F.lit(1e-16))) * steps_per_unit)
    counts = sorted((r.step, r.n) for r in strings.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect())
    total, so_far, limit = sum(n for _, n in counts), 0, 0.0
    for step, n in counts:
        so_far += n
        if math.exp(step / steps_per_unit) <= rate * so_far / total:
            limit = math.exp(step / steps_per_unit)
    return limit / mean


def find(docs: DataFrame, rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row; each span has kind, start, end and text.

    ``base`` holds the known formats by start, then kind; ``spans`` adds the
    strings that look random and overlap none of them.  Missing and empty texts
    have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= 6
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.filter(match_spans(text, ASSIGN, "assign"), long_enough).alias("assign"),
                       match_spans(text, ACCESS, "access").alias("access"), match_spans(text, HEX, "hex").alias("hex"),
                       match_spans(text, RANDOM, "random").alias("long"))
    rows = written(rows.select("doc_id", F.concat("assign", "access", "hex").alias("base"), "long"), "secret_spans")
    apart = lambda s, base: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    judged = F.transform(F.filter("long", lambda s: apart(s, F.col("base"))), lambda s: F.struct(
        s.alias("span"), regularity(s["text"]).alias("p"), F.length(s["text"]).alias("length")))
    rows = written(rows.select("doc_id", "base", F.filter(judged, lambda j: j["p"].isNotNull()).alias("judged")),
                   "secret_tests")
    limit = discard_limit(rows.select(F.explode("judged").alias("j")).select("j.p", "j.length"), rate)
    random = F.transform(F.filter("judged", lambda j: j["p"] / j["length"] > limit), lambda j: j["span"])
    return rows.select("doc_id", in_order(F.col("base")).alias("base"), in_order(F.concat("base", random)).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(kinds, s["kind"]).alias("k"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])
