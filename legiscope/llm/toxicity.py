"""Toxicity of texts by a weighted finite-state pattern grammar.

Small transducers read a clause word by word.  One recognises insults, one
threats, one targets (whom it is about), one negation and one reported speech.
Composed, they carry a clause to a final state that says what was found and in
which setting: "you idiot" and "he called her an idiot" share the insult and
end in different states.  A text's score is a logistic function of the weights
of the final states its clauses reach, so it judges matched clauses, not words
by themselves.

The insult words are learned from labelled texts: words, and word beginnings
that occur with many endings, that mark toxic texts and are all but absent from
clean ones.  The weights of the final states are fitted to the same texts,
starting from weights set by hand, which stand wherever a setting is rare.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from os.path import commonprefix

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.llm.tables import written

# Everyday words of each class, in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting trash clown dumb".split()
THREATS = "kill murder hurt destroy stab strangle töten umbringen tuer frapper matar".split()
TARGETS = ("you your yours u he she they him her them his their this these those du dich ihr euch tu toi vous ils elle"
           " tú usted ustedes ellos").split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = ("said says say wrote writes called calls call quoted claims claimed sagte sagt schrieb nannte"
           " dit écrit dijo dice escribió").split()

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def _machine(start: str, arcs: dict[tuple[str, str], str]) -> tuple[str, dict[tuple[str, str], str]]:
    return start, arcs


# Each transducer keeps its state on every word class it has no arc for.
INSULT = _machine("-", {("-", "insult"): "insult"})
THREAT = _machine("-", {("-", "threat"): "threat"})
TARGET = _machine("-", {("-", "target"): "target"})
NEGATION = _machine("-", {("-", "negation"): "negated", ("negated", "negation"): "-"})
REPORTED = _machine("-", {("-", "report"): "reported"})
CLASSES = ("insult", "threat", "target", "negation", "report")


def compose(*machines) -> tuple[tuple, dict]:
    """The product of transducers that read the same words side by side."""
    start = tuple(m[0] for m in machines)
    arcs, todo = {}, [start]
    seen = {start}
    while todo:
        state = todo.pop()
        for word_class in CLASSES:
            after = tuple(m[1].get((s, word_class), s) for m, s in zip(machines, state))
            arcs[state, word_class] = after
            if after not in seen:
                seen.add(after)
                todo.append(after)
    return start, arcs


START, ARCS = compose(INSULT, THREAT, TARGET, NEGATION, REPORTED)
FINALS = sorted({s for s in ARCS.values() if s[0] != "-" or s[1] != "-"})


def hand_weight(final: tuple) -> float:
    """Weight of a matched clause before any label has been seen."""
    insult, threat, target, negated, reported = final
    weight = 4.0 * (insult != "-") + (3.0 if target != "-" else 0.5) * (threat != "-") + 0.5 * (target != "-")
    return weight * (0.4 if negated != "-" else 1.0) * (0.6 if reported != "-" else 1.0)


@dataclass
class Grammar:
    """Word lists and final-state weights; small enough to ship to every task."""

    words: dict[str, str] = field(default_factory=dict)
    beginnings: dict[str, str] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)
    weights: dict[tuple, float] = field(default_factory=lambda: {f: hand_weight(f) for f in FINALS})
    bias: float = -2.5

    def add_insult(self, name: str) -> None:
        """Take a word as an insult, or all words with a beginning, which is marked with ``*``."""
        (self.beginnings if name.endswith("*") else self.words).setdefault(name.rstrip("*"), "insult")
        self.lengths = sorted(set(map(len, self.beginnings)))

    def scanner(self):
        """Finds where a clause worth reading may be; most texts have none."""
        found = ahocorasick.Automaton()
        for w, c in [*self.words.items(), *self.beginnings.items()]:
            if c in ("insult", "threat"):
                found.add_word(w, len(w))
        found.make_automaton()
        return found

    def word_class(self, word: str) -> str | None:
        if word in self.words:
            return self.words[word]
        for n in self.lengths:
            if n <= len(word) and word[:n] in self.beginnings:
                return self.beginnings[word[:n]]
        return None


def default_grammar() -> Grammar:
    lists = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threat": THREATS, "insult": INSULTS}
    return Grammar(words={w: c for c, words in lists.items() for w in words})


def matched_clauses(grammar: Grammar, scanner, text: str | None) -> Counter:
    """How many clauses of the text end in each final state with an insult or a threat."""
    found: Counter = Counter()
    if not text or not len(scanner):
        return found
    low, done = text.lower(), 0
    for end, length in scanner.iter(low):
        start = end - length + 1
        if start < done or (start and low[start - 1].isalpha()):
            continue
        before = max(low.rfind(c, done, start) for c in ".!?;:\n") + 1 or done
        after = CLAUSE_END.search(low, end)
        done = after.end() if after else len(low)
        state = START
        for word in WORD.findall(low, before, done):
            if word_class := grammar.word_class(word):
                state = ARCS[state, word_class]
        if state[0] != "-" or state[1] != "-":
            found[state] += 1
    return found


def clause_score(grammar: Grammar, found: Counter) -> float:
    total = grammar.bias + sum(grammar.weights[s] * np.log2(1 + n) for s, n in found.items())
    return float(1 / (1 + np.exp(-total)))


# Letters a learned word beginning has at least; it may be as long as the words.
SHORTEST = 4


def first_shingle(text: str | None) -> int:
    """The smallest hash of a text's four-word shingles; near copies mostly share it."""
    words = (text or "").lower().split()
    return min(zlib.crc32(" ".join(words[i:i + 4]).encode("utf-8", "replace"))
               for i in range(max(1, len(words) - 3)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``(text, toxic)`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Of near copies one text stays, so that a text copied a hundred times does
    not teach its rare words as insults.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most `rows` pairs of numbers, so the broadcast is bounded.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    shingle = F.pandas_udf(lambda t: t.map(first_shingle), "long")
    one = texts.groupBy(shingle("text").alias("shingle"), "toxic").agg(F.min_by("text", "doc_id").alias("text"))
    return written(one.select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity_sample")


def shared_beginnings(words: DataFrame, least_texts: int) -> set[str]:
    """The beginnings at which words part, if the words under them may be in ``least_texts`` texts.

    ``words`` has ``name`` and ``texts``.  Any other beginning is in the same
    texts as a longer one or a whole word, so there are fewer than words,
    however long those are.
    """

    def part(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("name")
        names, so_far = group["name"].tolist(), [0, *group["texts"].cumsum()]
        found = {commonprefix(pair) for pair in zip(names, names[1:])}
        texts = lambda b: so_far[bisect_left(names, b + chr(0x10FFFF))] - so_far[bisect_left(names, b)]
        return pd.DataFrame({"name": [b for b in found if texts(b) >= least_texts]}, dtype=object)

    # Words with the same first letters fit in one task: there is one row per word of the sample.
    long_enough = words.where(F.length("name") >= SHORTEST)
    found = long_enough.groupBy(F.substring("name", 1, SHORTEST)).applyInPandas(part, "name string")
    return {r.name for r in found.collect()}


def texts_with(texts: DataFrame, beginnings: set[str] = frozenset(), names: set[str] | None = None) -> DataFrame:
    """``(name, texts)``: how many texts have each word and each of ``beginnings``, the latter marked with ``*``.

    With ``names`` only those are counted.
    """
    lengths = sorted(set(map(len, beginnings)))

    def count(batches):
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                words = set(WORD.findall((text or "").lower()))
                own = words | {w[:n] + "*" for w in words for n in lengths if n <= len(w) and w[:n] in beginnings}
                counts.update(own if names is None else own & names)
            yield pd.DataFrame(counts.items(), columns=["name", "texts"])

    return texts.select("text").mapInPandas(count, "name string, texts long").groupBy("name").agg(
        F.sum("texts").alias("texts"))


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                  least_texts: int = 5, purity: float = 0.98) -> Grammar:
    """Learn insult words and weights from a bounded sample of labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  A word, or a beginning of words, is taken as an insult if so
    many toxic texts have it that chance is ruled out over all names tried
    (``least_texts`` at least) and, at equal numbers of toxic and clean texts,
    at least ``purity`` of those that have it are toxic.  Without labels of
    both kinds the grammar set by hand is returned.
    """
    grammar = default_grammar()
    sample = labelled_sample(docs, labels, sample_rows)
    size = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:
        return grammar
    # Both lists are bounded by the words of the sample's toxic texts.
    beginnings = shared_beginnings(texts_with(sample.where("toxic = 1")), least_texts)
    toxic = {r.name: r.texts for r in texts_with(sample.where("toxic = 1"), beginnings).where(
        F.col("texts") >= least_texts).collect()}
    clean = {r.name: r.texts for r in texts_with(sample.where("toxic = 0"), beginnings, set(toxic)).collect()}
    share = size[1] / (size[0] + size[1])
    enough = np.log(max(len(toxic), 1) / 0.001) / -np.log(share)
    odds = purity / (1 - purity)
    pure = {name: n for name, n in toxic.items()
            if n >= enough and n / size[1] >= odds * (clean.get(name, 0) + 0.05) / size[0]}
    for name in choose_insults(pure):
        grammar.add_insult(name)
    return fit_weights(grammar, sample)


def choose_insults(pure: dict[str, int]) -> list[str]:
    """The fewest names that cover what marks toxic texts.

    A beginning is lengthened as long as it keeps nearly all its texts, and
    gives way to a whole word if that one word accounts for them.  Names under
    a chosen beginning are dropped.
    """
    chosen: list[str] = []
    for name in sorted(pure, key=lambda n: (len(n.rstrip("*")), not n.endswith("*"), n)):
        stem = name.rstrip("*")
        if stem in chosen or any(c.endswith("*") and stem.startswith(c[:-1]) for c in chosen):
            continue
        longer = [n for n, texts in pure.items() if n.startswith(stem) and texts >= 0.9 * pure[name]]
        words = [n for n in longer if not n.endswith("*")]
        best = min(words, key=lambda n: (len(n), n)) if words else max(longer, key=lambda n: (len(n), n))
        if best not in chosen:
            chosen.append(best)
    return chosen


def fit_weights(grammar: Grammar, sample: DataFrame, steps: int = 400, pull: float = 3.0) -> Grammar:
    """Logistic regression of the label on matched clauses, pulled towards the weights set by hand."""

    def patterns(batches):
        scanner = grammar.scanner()
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = matched_clauses(grammar, scanner, text)
                counts[int(toxic), ",".join(f"{FINALS.index(s)}:{n}" for s, n in sorted(found.items()))] += 1
            yield pd.DataFrame([(t, p, n) for (t, p), n in counts.items()], columns=["toxic", "found", "n"])

    rows = sample.mapInPandas(patterns, "toxic int, found string, n long").groupBy("toxic", "found").agg(
        F.sum("n").alias("n")).toPandas().sort_values(["toxic", "found"])
    x = np.zeros((len(rows), len(FINALS) + 1))
    x[:, -1] = 1
    for i, found in enumerate(rows["found"]):
        for part in filter(None, found.split(",")):
            state, n = part.split(":")
            x[i, int(state)] = np.log2(1 + int(n))
    y, n = rows["toxic"].to_numpy(float), rows["n"].to_numpy(float)
    prior = np.array([grammar.weights[f] for f in FINALS] + [grammar.bias])
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (n * (p - y)) + pull * (w - prior)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 1.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    grammar.weights = dict(zip(FINALS, w[:-1].tolist()))
    grammar.bias = float(w[-1])
    return grammar


def score_udf(grammar: Grammar):
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        scanner = grammar.scanner()
        return pd.Series([clause_score(grammar, matched_clauses(grammar, scanner, t)) for t in texts], dtype="float64")
    return of


def toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up) of every row.

    Missing and empty texts match no clause and get the score of such texts.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), score_udf(grammar)(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay."""
    return docs.where(score_udf(grammar)(F.col(text_col)) < threshold)
