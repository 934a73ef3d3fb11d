"""Personal data in texts: patterns with checks, and a sequence model for what patterns miss.

E-mail addresses, IP addresses, card numbers and international phone numbers
have formats that a pattern and a check settle.  Numbers written in other ways
(local phone numbers, account and identity numbers) are told apart by their
shape and the words around them.  A linear-chain conditional random field
learns that from a small table of labelled sentences and labels runs of tokens,
decoded by the Viterbi algorithm for many runs at a time.

Numbers and accounts are looked for in runs of tokens with a digit or an @,
names of people and addresses in runs that hold a capitalised word.  Tokens
outside the runs have one possible label, which cuts the chain: each run is
decoded by itself, with the same result as the whole text.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.llm.tables import free_name

BASE_KINDS = ("email", "ip", "card", "phone")
WORD_KINDS = ("name", "address")
KINDS = (*BASE_KINDS, "iban", "id", *WORD_KINDS)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every match of the three number patterns lies within one such run.
NUMBER_RUN = re.compile(r"\+?[0-9][ ().0-9-]*")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def is_card(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", domain.end() if domain else at + 1)
    return found


def pattern_spans(text: str | None) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the four base kinds, by kind and start, and all runs of digits seen on the way."""
    text = text or ""
    found: dict[str, list[Span]] = {k: [] for k in BASE_KINDS}
    found["email"] = emails(text)
    runs = []
    for run in NUMBER_RUN.finditer(text):
        start, end = run.span()
        runs.append((start, end))
        if end - start < 7:
            continue
        found["ip"] += [("ip", *m.span()) for m in IP.finditer(text, start, end) if is_ip(m[0])]
        found["card"] += [("card", *m.span()) for m in CARD.finditer(text, start, end) if is_card(m[0])]
        phone = PHONE.match(text, start, end)
        if phone and 9 <= sum(c.isdigit() for c in phone[0]) <= 15:
            found["phone"].append(("phone", *phone.span()))
    return [s for kind in BASE_KINDS for s in found[kind]], runs


# --- Runs of tokens ------------------------------------------------------------------------------

SPACE = re.compile(r"\s")
DIGITS = re.compile("[0-9]+")
EDGES = " .,;:!?\"'()[]{}<>|"
# Capitalised words in a row, with house numbers and postcodes, and small words as in "Rue de la Paix" between them.
CAPITALS = "".join(c for c in map(chr, range(0x10000)) if c.isupper())
MARKS = r"""["'(\[<“„«]"""
CAPITALISED = rf"{MARKS}*[{CAPITALS}]\S*"
SMALL = "(?:van|von|der|den|de|la|le|las|los|du|des|del|di|da|of|the|y|zu|zum|am|an)"
# A sentence ends a run; a full stop after up to three letters may belong to a title or an initial, if the line goes on.
GOES_ON = r"(?<![!?:])(?<![^\W\d_]{4}\.)(?!(?<=\.)[ \t]*\n)"
WORD_RUN = re.compile(rf"(?<!\S)(?:[0-9]\S*\s+){{0,2}}{CAPITALISED}(?:{GOES_ON}\s+(?:{SMALL}\s+){{0,2}}(?:{CAPITALISED}|[0-9]\S*))*")
# Where such a run may begin.  The set comes first, so that all other characters are passed over quickly.
RUN_START = re.compile(rf"[{CAPITALS}0-9{MARKS[1:]}(?<!\S.)")
TOKEN = re.compile(r"\S+")


@dataclass(slots=True)
class Run:
    """Neighbouring tokens that may be personal data, and the words before and after them."""

    text: int
    tokens: list[str]
    spans: list[tuple[int, int]]
    before: str
    after: str
    words: bool = False


def token_runs(text: str | None, number: int, digits: list[tuple[int, int]]) -> list[Run]:
    """Every run of tokens with a digit or an @; ``digits`` are the stretches where the text's digits are."""
    text = text or ""
    starts = [m.start() for s, e in digits for m in DIGITS.finditer(text, s, e)]
    at = text.find("@")
    while at >= 0:
        starts.append(at)
        at = text.find("@", at + 1)
    runs: list[Run] = []
    done = 0
    for start in sorted(starts):
        if start < done:
            continue
        begin = start
        while begin > done and not text[begin - 1].isspace():
            begin -= 1
        gap = SPACE.search(text, start)
        end = gap.start() if gap else len(text)
        if runs and runs[-1].spans[-1][1] == done and text[done:begin].isspace():
            runs[-1].tokens.append(text[begin:end])
            runs[-1].spans.append((begin, end))
        else:
            runs.append(Run(number, [text[begin:end]], [(begin, end)], text[max(0, begin - 40):begin], ""))
        done = end
    for run in runs:
        run.before = (run.before.split() or [""])[-1]
        end = run.spans[-1][1]
        run.after = (text[end:end + 40].split() or [""])[0]
    return runs


def word_runs(text: str | None, number: int) -> list[Run]:
    """Every run of text ``number`` that holds a capitalised word; one word over and over names nobody."""
    text, runs, end = text or "", [], 0
    for begin in RUN_START.finditer(text):
        found = WORD_RUN.match(text, begin.start()) if begin.start() >= end else None
        if not found:
            continue
        start, end = found.span()
        spans = [m.span() for m in TOKEN.finditer(text, start, end)]
        tokens = [text[s:e] for s, e in spans]
        if len(tokens) > 2 and len({t.strip(",") for t in tokens}) == 1:
            continue
        runs.append(Run(number, tokens, spans, (text[max(0, start - 40):start].rsplit(None, 1) or [""])[-1],
                        (text[end:end + 40].split(None, 1) or [""])[0], words=True))
    return runs


def form(token: str) -> str:
    """How a token is written: a number, an initial, capitals, a capitalised or a small word, or with odd marks."""
    word = token.strip(EDGES)
    if word[:1].isdigit():
        return "9"
    if not word.isalpha() and not word.replace("-", "").replace("'", "").replace("’", "").replace(".", "").isalpha():
        return "odd"
    return "x" if not word[0].isupper() else "X" if len(word) == 1 else "XX" if word.isupper() else "Xx"


@lru_cache(maxsize=8192)
def setting(before: str, own: str, after: str, opens: str, many: int, commas: tuple[bool, bool], stop: bool,
            place: int) -> tuple[str, ...]:
    """Features of a token that don't depend on its letters: there are few different ones."""
    return (f"form {own} {opens}", f"forms {before} {own}", f"forms {own} {after} ahead", f"{many} words {opens}",
            f"comma {commas[0]} {commas[1]}", f"stop {stop} {own}", f"place {place} of {many}")


def word_features(run: Run) -> list[list[str]]:
    """What the model sees of each token in a run of words: how it is written, and its neighbours."""
    around = [run.before, *run.tokens, run.after]
    low = [t.strip(EDGES).lower() for t in around]
    forms = ["<", *map(form, run.tokens), ">"]
    many = min(len(run.tokens), 4)
    out = []
    for i in range(1, len(around) - 1):
        before, word, after, last, last_before = low[i - 1], low[i], low[i + 1], around[i][-1:], around[i - 1][-1:]
        opens = "opens" if not before or last_before in ".!?:" else "inside"
        *written, stop, place = setting(forms[i - 1], forms[i], forms[i + 1], opens, many,
                                        (last_before == ",", last == ","), last in ".!?:", min(i, 3))
        out.append(["word", f"word {word}", f"ends {word[-5:]}", f"after {before}", f"ahead {after}", *written,
                    "repeated" if word in (before, after) else f"first after {low[0]}" if i == 1 else "later word",
                    stop, place])
    return out


def shape(token: str) -> str:
    """Letters and digits by class, stretches of one class by length: ``2x9-555`` is ``9x9-999``."""
    classes = "".join("9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c for c in token)
    return re.sub(r"([9Xx])\1{4,}", lambda m: m[1] * 5 + "+", classes)


def features(run: Run) -> list[list[str]]:
    """What the model sees of each token: its shape and those beside it, and the words around the run."""
    if run.words:
        return word_features(run)
    shapes = ["<", *map(shape, run.tokens), ">"]
    total = sum(c.isdigit() for t in run.tokens for c in t)
    cue = "before " + run.before.lower().strip(".,:;")
    out = []
    for i, token in enumerate(run.tokens):
        n = sum(c.isdigit() for c in token)
        kinds = "".join(sorted(set(re.sub("[0-9]+", "9", re.sub("[^\\W\\d_]+", "x", token)))))
        out.append(["bias", "shape " + shapes[i + 1], "last " + shapes[i], "next " + shapes[i + 2],
                    f"digits {min(n, 20)}", "marks " + kinds[:12], f"run {min(total, 24)} of {min(len(run.tokens), 7)}",
                    f"total {min(total, 20)}", "starts " + shapes[i + 1][:1],
                    "letters" if any(map(str.isalpha, token)) else "no letters",
                    "one" if len(run.tokens) == 1 else "several", cue, f"first {cue}" if i == 0 else "inside"])
    return out


# --- The model -----------------------------------------------------------------------------------

LABELS = ["O"] + [f"{place}-{kind}" for kind in KINDS for place in "BI"]
# I-x follows B-x or I-x only.
ALLOWED = np.array([[not b.startswith("I-") or a[2:] == b[2:] for b in LABELS] for a in LABELS])
FORBIDDEN = -1e4


@dataclass
class FieldModel:
    """Weights of a linear-chain conditional random field; feature 0 is any feature not seen in training."""

    names: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def scores(self, runs: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of every token, runs padded to one length, and the runs' lengths."""
        ids = _feature_ids(self.names, runs)
        return self.emit[ids].sum(axis=2), np.array([len(r) for r in runs])


def _feature_ids(names: dict[str, int], runs: list[list[list[str]]]) -> np.ndarray:
    lengths = np.array([len(run) for run in runs])
    ids = np.zeros((len(runs), lengths.max(), len(runs[0][0])), np.int64)
    known = np.array([names.get(f, 0) for run in runs for own in run for f in own])
    ids[np.arange(ids.shape[1]) < lengths[:, None]] = known.reshape(-1, ids.shape[2])
    return ids


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(examples: list[tuple[list[list[str]], list[str]]], steps: int = 300, decay: float = 0.02) -> FieldModel:
    """Fit the field to labelled runs by gradient steps on their regularised likelihood."""
    names: dict[str, int] = {"": 0}
    for run, _ in examples:
        for own in run:
            for f in own:
                names.setdefault(f, len(names))
    runs = [run for run, _ in examples]
    ids, lengths = _feature_ids(names, runs), np.array([len(r) for r in runs])
    n, longest, k = len(runs), ids.shape[1], len(LABELS)
    real = np.arange(longest) < lengths[:, None]
    gold = np.zeros((n, longest, k))
    for i, (_, labels) in enumerate(examples):
        gold[i, np.arange(len(labels)), [LABELS.index(x) for x in labels]] = 1
    first = np.where(ALLOWED[0], 0.0, FORBIDDEN)
    emit, step = np.zeros((len(names), k)), np.zeros((k, k))
    moments = [np.zeros_like(emit), np.zeros_like(emit), np.zeros_like(step), np.zeros_like(step)]
    gold_steps = np.einsum("ita,itb->ab", gold[:, :-1], gold[:, 1:])
    # Runs that have a token at each place: most are short.
    at = [np.flatnonzero(lengths > t) for t in range(longest)]
    # The weight that each feature of each token has for each label, as a place in the table of weights.
    places = (ids[real][:, :, None] * k + np.arange(k)).ravel()
    for turn in range(1, steps + 1):
        score, moves = emit[ids].sum(axis=2), np.where(ALLOWED, step, FORBIDDEN)
        ahead, back = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        ahead[:, 0] = score[:, 0] + first
        for t in range(1, longest):
            ahead[at[t], t] = score[at[t], t] + _log_sum(ahead[at[t], t - 1, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            go_on = at[t + 1]
            back[go_on, t] = _log_sum(moves + (score[go_on, t + 1] + back[go_on, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[np.arange(n), lengths - 1], 1)
        belief = np.exp((ahead + back - whole[:, None, None])[real])
        excess = np.repeat(belief - gold[real], ids.shape[2], axis=0)
        slope_emit = np.bincount(places, excess.ravel(), emit.size).reshape(emit.shape)
        slope_step = -gold_steps
        for t in range(longest - 1):
            go_on = at[t + 1]
            both = (ahead[go_on, t, :, None] + moves + (score[go_on, t + 1] + back[go_on, t + 1])[:, None, :]
                    - whole[go_on, None, None])
            slope_step = slope_step + np.exp(both).sum(axis=0)
        for j, (w, slope) in enumerate(((emit, slope_emit), (step, slope_step))):
            slope = slope + decay * w
            moments[2 * j] = 0.9 * moments[2 * j] + 0.1 * slope
            moments[2 * j + 1] = 0.999 * moments[2 * j + 1] + 0.001 * slope ** 2
            w -= 0.1 * moments[2 * j] / (1 - 0.9 ** turn) / (np.sqrt(moments[2 * j + 1] / (1 - 0.999 ** turn)) + 1e-8)
    emit[0] = 0
    return FieldModel(names, emit, np.where(ALLOWED, step, FORBIDDEN))


def viterbi(score: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The best label numbers of every padded run."""
    n, longest, k = score.shape
    best, came = score[:, 0] + np.where(ALLOWED[0], 0.0, FORBIDDEN), np.zeros((n, longest, k), np.int64)
    for t in range(1, longest):
        ways = best[:, :, None] + step
        came[:, t] = ways.argmax(axis=1)
        # A run that is over keeps its scores and its labels.
        over = (lengths <= t)[:, None]
        came[:, t] = np.where(over, np.arange(k), came[:, t])
        best = np.where(over, best, ways.max(axis=1) + score[:, t])
    labels = np.zeros((n, longest), np.int64)
    labels[:, -1] = best.argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        labels[:, t - 1] = came[np.arange(n), t, labels[:, t]]
    return labels


def read_examples(path: str | None = None) -> list[str]:
    """Lines of a table of labelled sentences; the one beside this module by default."""
    with open(path or os.path.join(os.path.dirname(__file__), "pii_examples.txt"), encoding="utf-8") as f:
        return [line.strip() for line in f if line.strip() and not line.startswith("#")]


def labelled_runs(lines: list[str]) -> list[tuple[list[list[str]], list[str]]]:
    """Features and labels of every run in sentences marked with ``{kind:...}``."""
    out = []
    for line in lines:
        text, marks = "", []
        for part in re.split(r"(\{\w+:[^}]*\})", line):
            if part.startswith("{"):
                kind, _, value = part[1:-1].partition(":")
                marks.append((len(text), len(text) + len(value), kind))
                part = value
            text += part
        for run in token_runs(text, 0, pattern_spans(text)[1]) + word_runs(text, 0):
            labels, own = [], [m for m in marks if (m[2] in WORD_KINDS) == run.words]
            for start, end in run.spans:
                mark = next((m for m in own if m[0] < end and start < m[1]), None)
                labels.append("O" if mark is None else ("B-" if start <= mark[0] else "I-") + mark[2])
            out.append((features(run), labels))
    return out


def trained_model(path: str | None = None) -> FieldModel:
    return train(labelled_runs(read_examples(path)))


CHECKS = {"ip": is_ip, "card": is_card}


def decode_runs(model: FieldModel, runs: list[Run], together: int = 4096) -> list[tuple[int, Span]]:
    """``(text number, span)`` of what the model finds, runs of similar length together."""
    found = []
    order = sorted(range(len(runs)), key=lambda i: len(runs[i].tokens))
    at = 0
    while at < len(order):
        size = 1
        # Runs are padded to the longest, the last of its part.
        while at + size < len(order) and (size + 1) * len(runs[order[at + size]].tokens) <= together:
            size += 1
        part = [runs[i] for i in order[at:at + size]]
        at += size
        score, lengths = model.scores([features(r) for r in part])
        best = viterbi(score, lengths, model.step)
        # Most runs hold nothing: label 0 throughout.
        for i in np.flatnonzero(best.any(axis=1)):
            run, labels = part[i], best[i]
            names = [LABELS[x] for x in labels[:len(run.tokens)]]
            for first, name in enumerate(names):
                if name.startswith("B-"):
                    last = first
                    while last + 1 < len(names) and names[last + 1] == "I-" + name[2:]:
                        last += 1
                    found.append((run.text, (name[2:], run.spans[first][0], run.spans[last][1])))
    return found


def parts_of(texts, most_chars: int):
    """Neighbouring texts of at most ``most_chars`` characters in all; a longer text is a part by itself."""
    part, chars = [], 0
    for text in texts:
        size = len(text or "")
        if part and chars + size > most_chars:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += size
    if part:
        yield part


def personal_data(model: FieldModel, texts, most_chars: int = 1_000_000) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and all spans: those and what the model adds outside them.

    The runs of a text take many times its size, so they are held for
    ``most_chars`` characters at a time, however many texts come together.
    """
    return [found for part in parts_of(texts, most_chars) for found in _personal_data(model, part)]


def _personal_data(model: FieldModel, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    base, runs = [], []
    for i, text in enumerate(texts):
        spans, digits = pattern_spans(text)
        base.append(spans)
        runs += token_runs(text, i, digits) + word_runs(text, i)
    added: dict[int, list[Span]] = {}
    for i, (kind, start, end) in decode_runs(model, runs):
        text = texts[i]
        while start < end and text[start] in EDGES and text[start] != "(":
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        if CHECKS.get(kind, len)(text[start:end]) and not any(s < end and start < e for _, s, e in base[i]):
            added.setdefault(i, []).append((kind, start, end))
    return [(spans, sorted(spans + added.get(i, []), key=lambda s: (KINDS.index(s[0]), s[1])))
            for i, spans in enumerate(base)]


def find_udf(model: FieldModel):
    """``base`` and ``spans`` of each text: structs of kind, start and end, in code points, end exclusive."""
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [tuple([{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in both)
                for both in personal_data(model, texts)]
        return pd.DataFrame(rows, columns=["base", "spans"])
    return of


def find(docs: DataFrame, model: FieldModel | None = None, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row.

    ``base`` holds what patterns and checks find, ``spans`` those and what the
    model adds; both by kind, then start.  Missing and empty texts have none.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), find_udf(model or trained_model())(F.col(text_col)).alias("f"))
    return found.select("doc_id", "f.base", "f.spans")


def redact(docs: DataFrame, model: FieldModel | None = None, text_col: str = "text",
           length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with each span replaced by its kind in capitals, such as ``<EMAIL>``.

    Overlapping spans become one replacement, named after the first.
    ``length_col``, if there is such a column, follows the new text.
    """
    model = model or trained_model()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text, (_, spans) in zip(texts, personal_data(model, texts)):
            if spans:
                parts, done = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [text[done:start], f"<{kind.upper()}>"]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    new = free_name(docs, "clean_text")
    done = docs.withColumn(new, clean(F.col(text_col)))
    columns = {text_col: F.col(new)}
    if length_col in docs.columns:
        same = F.col(new).eqNullSafe(F.col(text_col))
        columns[length_col] = F.when(same, F.col(length_col)).otherwise(
            F.length(new)).cast(docs.schema[length_col].dataType)
    return done.withColumns(columns).select(*docs.columns)
