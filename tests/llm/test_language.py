import random

from pyspark.sql import functions as F

from tillstar.llm.language import family, predict, train, with_language

WORDS = {
    "en": "the and with house they have which would there about", "de": "der und nicht haus sie haben welche würde über auch",
    "fr": "le et avec maison ils être quelle serait où aussi", "es": "el y con casa ellos tener cuál sería dónde también", "xx": "qaq zuz wiw kok",
}


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, sentences(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    df = spark.createDataFrame([*rows, (None, None, "en"), (1, "house", None)], "doc_id long, text string, lang string")
    model = train(df)
    assert family("de") == family("en") != family("fr") and family("xx") == "xx"
    unseen = [(i, sentences(rng, lang, 12), lang, 1.0) for i, lang in enumerate(list(WORDS) * 20)]
    got = predict(spark.createDataFrame(unseen, "doc_id long, text string, lang string, score double"), model).collect()
    assert sum(r.lang_pred == r.document.lang for r in got) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "12 % ."), (4, "é"), (5, "der und " * 100_000), (5, "日本")], "doc_id long, text string")
    found = [r.lang_pred for r in predict(odd.coalesce(1), model).collect()]
    assert found[:3] == ["und"] * 3 and found[4] == "de" and set(found[3:]) <= set(WORDS)
    labelled = odd.withColumn("lang", F.when(F.col("text") == "é", "zz"))
    kept = with_language(labelled.coalesce(1), model)
    assert kept.columns == labelled.columns and [r.lang for r in kept.collect()][:2] == ["zz", "de"] and kept.count() == 3
    assert with_language(labelled.limit(0), model).count() == 0
    assert predict(odd.limit(0), model).count() == 0


def test_nothing_or_one_language_to_learn(spark):
    df = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in predict(df, train(df)).collect()] == ["en"]
    assert [r.lang_pred for r in predict(df, train(df.limit(0))).collect()] == ["und"]


def test_a_language_with_one_much_copied_text_is_learned(spark):
    rng = random.Random(4)
    rows = [(i, sentences(rng, "en", 30), "en") for i in range(60)] + [(100 + i, "zażółć gęślą jaźń " * 5, "pl") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.lang_pred for r in predict(df.where("doc_id IN (0, 100)"), train(df, examples=20)).orderBy("document.doc_id").collect()] == ["en", "pl"]
