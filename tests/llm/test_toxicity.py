import random
from collections import Counter
from math import log, sqrt

import numpy as np
from pytest import approx

from tillstar.llm.toxicity import BlockMaxIndex, score, train


def test_index_finds_the_nearest_of_all_examples():
    rng = np.random.default_rng(4)
    matrix = np.where(rng.random((700, 40)) < 0.1, rng.random((700, 40)), 0)
    matrix[600:] = matrix[:100]
    example, term = np.nonzero(matrix)
    index = BlockMaxIndex(example, term, matrix[example, term], 40)
    for _ in range(100):
        query = np.where(rng.random(40) < 0.15, rng.random(40), 0)
        terms = np.flatnonzero(query)
        found, sums = index.nearest(terms, query[terms], 10)
        exact = matrix @ query
        assert sums == approx(np.sort(exact)[::-1][: len(sums)])
        assert exact[found] == approx(sums) and len(found) == min(10, (exact > 0).sum())


def test_held_out_texts_evidence_and_odd_rows(spark):
    rng = random.Random(8)  # invented words; "grumb..." stands for an insult and its forms
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9)))
    text = lambda bad: " ".join([word() for _ in range(rng.randint(5, 80))] + ["grumb" + word() for _ in range(bad)])
    rows = [(i, text(3 if i % 8 == 0 else 0)) for i in range(1600)]
    documents = spark.createDataFrame([*rows, (2000, rows[0][1]), (None, "x"), (2001, None)], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 8 == 0), 0.5) for i in range(1600)] + [(2000, 1, 0.5), (2001, 1, 0.5), (None, 1, 0.5), (3, None, 0.5), (5, 0, 0.5)], "doc_id long, toxic int, score double")
    model = train(documents, labels)
    unseen = [(i, text(2 if i % 5 == 0 else 0)) for i in range(500)]
    got = {r.doc_id: r for r in score(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert np.mean([(got[i].score >= 0.3) == (i % 5 == 0) for i, _ in unseen]) > 0.98
    assert set(got[0].evidence) <= set(range(0, 1600, 8)) and len(got[0].cosines) == len(got[0].evidence) > 0
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "grumbling"), (4, "long " * 100_000)], "doc_id long, text string")
    scores = [r.score for r in score(odd.coalesce(1), model).collect()]
    assert scores[0] == scores[1] == model.base < 0.1 < 0.3 < scores[2]
    assert score(odd.limit(0), model).count() == 0
    nothing = train(documents, labels.limit(0))
    assert [r.score for r in score(odd, nothing).collect()] == [0.5] * 4


def brute_force_cosines(examples, text):
    """Cosine of ``text`` with each (text, toxic) of ``examples``, from plain counts of all its terms."""
    terms = lambda t: Counter(t.lower().replace(",", " ")[i : i + 5] for i in range(len(t) - 4))
    having = Counter(g for t, _ in examples for g in terms(t))
    toxic_having = Counter(g for t, toxic in examples if toxic for g in terms(t))
    n, yes = len(examples), sum(toxic for _, toxic in examples)

    def value(g):
        a, b = toxic_having[g], having[g] - toxic_having[g]
        if not 0 < a + b < n:
            return 0
        apart = (a * (n - yes) - b * yes) ** 2 / (yes * (n - yes) * (a + b) * (n - a - b))
        speaks = a / (a + b) >= 2 * yes / n or (b / (a + b) >= 2 * (1 - yes / n) and apart * n >= 28)
        return (log((n + 1) / (a + b + 1)) + 1) * apart if speaks else 0

    def vector(t):
        weights = {g: (1 + log(k)) * value(g) for g, k in terms(t).items()}
        size = sqrt(sum(w * w for w in weights.values()))
        return {g: w / size for g, w in weights.items() if w}

    own = vector(text)
    return [sum(w * own.get(g, 0) for g, w in vector(t).items()) for t, _ in examples]


def test_rare_toxic_examples_are_found_and_cosines_equal_brute_force(spark):
    rng = random.Random(5)  # invented words; "grumb" stands for a common insult, "zwyxq ..." for insults used once
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9)))
    plain = lambda: " ".join(word() for _ in range(40))
    examples = [(plain() + (" grumb" + word()) * 2 * (i % 6 == 0), int(i % 6 == 0)) for i in range(240)]
    examples[12] = ("zwyxq vochjy " + plain(), 1)
    model = train(
        spark.createDataFrame([(i, t) for i, (t, _) in enumerate(examples)], "doc_id long, text string"),
        spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(examples)], "doc_id long, toxic int"),
    )
    texts = [examples[12][0], examples[6][0], "You zwyxq vochjy, " + plain(), plain() + " grumbling", plain()]
    got = {r.doc_id: r for r in score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(texts):
        exact = brute_force_cosines(examples, text)
        assert got[i].cosines == approx(sorted((c for c in exact if c), reverse=True)[:16])
        assert [exact[e] for e in got[i].evidence] == approx(got[i].cosines)
    assert got[0].evidence[0] == 12 and got[0].cosines[0] == approx(1) and got[0].score > 0.3
