import math
from collections import Counter

import pytest

from tillstar.llm.ngram_model import corpus_scores, discounts, score, train

TEXTS = [
    (1, "the cat sat on the mat"), (2, "the cat sat on the rug"), (3, "The Cat ate"), (4, ""), (5, None),
    (6, "the cat sat on the mat"), (7, "  a\tlone\nword  "), (None, "the mat"),
]


def brute_force(train_texts, texts):
    """The same model written with dictionaries."""
    split = lambda t: (t or "").lower().split() + ["</s>"]
    words, pairs = Counter(), Counter()
    for t in train_texts:
        w = split(t)
        words.update(w)
        pairs.update(zip(["</s>", *w], w))
    before = Counter(w for _, w in pairs)
    of = lambda c: [sum(v == i for v in c.values()) for i in (1, 2, 3, 4)]
    dp, dw = discounts(*of(pairs)), discounts(*of(before))
    d = lambda c, by: by[min(c, 3) - 1]
    types, v = len(pairs), len(words)
    new = sum(d(c, dw) for c in before.values()) / types / (v + 1)
    single = lambda w: (before[w] - d(before[w], dw) if w in before else 0) / types + new

    def p(h, w):
        after = {b: c for (a, b), c in pairs.items() if a == h}
        left = sum(d(c, dp) for c in after.values()) / words[h] if h in words else 1
        return (after[w] - d(after[w], dp)) / words[h] if w in after else 0, left * single(w)

    total = lambda h: sum(sum(p(h, w)) for w in [*words, "<new>"])
    return [sum(math.log10(sum(p(h, w))) for h, w in zip(["</s>", *split(t)], split(t))) for t in texts], total


def test_scores_equal_a_dictionary_model_and_probabilities_sum_to_one(spark):
    df = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    unseen = [(8, "the dog sat"), *TEXTS]
    model = train(df)
    got = {(r.doc_id, r.n_tokens): r for r in score(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    want, total = brute_force([t for _, t in TEXTS], [t for _, t in unseen])
    assert model.tokens == sum(len((t or "").split()) + 1 for _, t in TEXTS)
    for (i, t), s in zip(unseen, want):
        assert got[i, len((t or "").split()) + 1].score == pytest.approx(s)
    assert total("the") == pytest.approx(1) and total("sat") == pytest.approx(1) and total("dog") == pytest.approx(1)
    r = got[8, 4]
    assert (r.n_known, r.n_tokens) == (3, 4)


def test_a_pair_seen_once_counts_as_seen(spark):
    # "lone" and "rug" each occur once; only one of them follows "a" in the training texts.
    model = train(spark.createDataFrame(TEXTS, "doc_id long, text string"))
    once, never = score(spark.createDataFrame([(1, "a lone"), (2, "a rug")], "doc_id long, text string").coalesce(1), model).orderBy("doc_id").collect()
    assert once.base_score == pytest.approx(never.base_score) and once.score > never.score


def test_counts_of_any_size_are_looked_up_together(spark):
    texts = [(1, "w " * 70_000 + " ".join(f"x{i} y{i}" for i in range(200)))]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert score(df, train(df)).first().score == pytest.approx(brute_force([texts[0][1]], [texts[0][1]])[0][0])


def test_empty_training_set_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train(none)
    assert score(none, model).count() == 0
    r = score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (r.n_tokens, r.n_known, r.base_score, r.score) == (3, 0, 0.0, 0.0)


def test_held_out_texts_score_better_than_by_single_words(spark, small_dir):
    rows = corpus_scores(spark, small_dir).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)
