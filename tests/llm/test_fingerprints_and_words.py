"""Whitening, edit-sensitive fingerprints and spelling variants against brute force. All rows are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from legiscope.llm import order_minhash, spelling, whitening


def test_whitened_vectors_have_unit_covariance(spark):
    values = np.random.default_rng(3).standard_normal((500, 6)) @ np.diag([3, 2, 1.5, 1, 0.7, 0.5]) + 0.3
    values[200:380] = values[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(None, values[0].tolist(), 1), (3, values[3].tolist(), 1)]
    odd = [(901, None, 1), (902, [None] * 6, 1), (903, [float("nan")] * 6, 1), (904, [1e300] * 6, 1), (905, [float("inf")] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, count int").repartition(5)
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    for repeats in (True, False):
        found = whitening.whiten(table, 4, repeats, offset=1_000_000).toPandas()
        assert len(found) == len(rows) * 4 and found.identity_error.max() < 1e-9
        fitted = x if repeats else np.unique(x, axis=0)
        n, sums = len(fitted), fitted.sum(axis=0)
        variances, directions = np.linalg.eigh(np.cov((fitted - 1_000_000).T, bias=True))
        for r in found[found.vec_id.notna() & (found.vec_id != 3)].itertuples():
            own = x[int(r.vec_id)]
            assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))
            expected = (own - sums / n) @ directions[:, -r.component] / np.sqrt(variances[-r.component])
            assert abs(abs(r.whitened) - abs(expected)) < 1e-6
            assert abs(r.explained - variances[-r.component] / variances.sum()) < 1e-9


def test_whitening_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, []), (2, [])], "vec_id long, embedding array<float>")
    found = whitening.whiten(few).toPandas()
    assert len(found) == 8 and found[found.component == 2].whitened.isna().all()
    assert not found[found.component == 1].whitened.isna().any() and found.explained.max() == 1
    assert whitening.whiten(few.limit(0)).count() == 0
    assert whitening.whiten(few.where("vec_id = 2")).count() == 0


def test_deviations_stay_exact_for_large_numbers():
    fit = whitening.Fit(3, [10 ** 15, -5], np.empty(0), np.empty(0), 0.0)
    x = np.array([[10 ** 14, 2], [-10 ** 14, 0]])
    assert fit.deviations(x) == [sum((3 * int(a) - s) ** 2 for a, s in zip(row, fit.sums)) for row in x]


def _plain_fingerprint(text):
    """The same definition without sorting: look for the first two k-mers after every point of the ring."""
    hashes, places = order_minhash.numbered_kmers(text)
    out = []
    for point in range(order_minhash.PLACES):
        start = point * (2 ** 64 // order_minhash.PLACES)
        met = sorted(zip(hashes.tolist(), places.tolist()), key=lambda x: (x[0] - start) % 2 ** 64)[:order_minhash.TOGETHER]
        out.append(tuple(h for h, _ in sorted(met, key=lambda x: x[1])))
    return out


def test_fingerprint_places_agree_where_the_least_kmers_do():
    random.seed(4)
    one = " ".join(random.choices("abcdefgh", k=300))
    other = one[:400] + " ".join(random.choices("ijklmnop", k=100))
    equal = [a == b for a, b in zip(_plain_fingerprint(one), _plain_fingerprint(other))]
    found = order_minhash.likeness(order_minhash.fingerprint(one), order_minhash.fingerprint(other))
    assert found == sum(equal) / order_minhash.PLACES > 0.2


def test_fingerprints_follow_edits_and_order():
    random.seed(1)
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)]
    likeness = lambda other: order_minhash.likeness(order_minhash.fingerprint(" ".join(words)), order_minhash.fingerprint(other))
    few, many = words[:], words[:]
    few[100:110], many[100:250] = words[:10], words[:150]
    swapped = words[200:] + words[:200]
    assert likeness(" ".join(words)) == 1 > likeness(" ".join(few)) > likeness(" ".join(many)) > likeness("other " * 50)
    assert likeness(" ".join(swapped)) < 0.8
    assert order_minhash.fingerprint("aaaaaaa") != order_minhash.fingerprint("aaaaaaaa")


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    found = order_minhash.fingerprints(odd_docs).collect()
    own = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == odd_docs.count() and own[3] == own[4] == "0000" * order_minhash.PLACES != own[6]
    assert order_minhash.fingerprints(no_docs).count() == 0


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_variants_equal_brute_force(spark):
    random.seed(8)
    words = {"".join(random.choices(["ab", "ba", "é", "c", "ß"], k=random.randrange(1, 7))) for _ in range(300)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[:100] for i in range(len(w))} - {""}
    counts = {w: random.choice([2, 3, 40, 500, 500, 6000]) for w in words}
    rows = spark.createDataFrame([*counts.items(), (None, 3), ("", 9)], "word string, n long")
    found = {r.word: r for r in spelling.variants(rows).collect()}
    assert found.keys() == words
    forms = {}
    for w in words:
        near = [x for x in words if _near(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if near and counts[best] >= 10 * counts[w] else None
        assert (found[w].n_near, found[w].form, found[w].n) == (len(near), forms[w], counts[w]), w
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root and found[w].form_n == counts.get(forms[w])


def test_words_of_odd_rows(odd_docs, no_docs):
    counts = {r.word: r.n for r in spelling.word_counts(odd_docs, r"[A-Za-zÀ-ÿ]+", 7, 2).collect()}
    assert counts["committee"] == 4 and "debates" not in counts
    empty = spelling.word_counts(no_docs, "[a-z]+", 7, 2)
    assert empty.count() == spelling.variants(empty).count() == 0
