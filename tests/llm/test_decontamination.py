import random

from tillstar.llm.decontamination import drop_contaminated, edits_within, find_items


def plain_edits(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def made_up(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.choice([2, 3, 6]))) for _ in range(n)]


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(3)
    for _ in range(200):
        item = [rng.randrange(6) for _ in range(rng.randint(1, 90))]
        words = [rng.randrange(6) for _ in range(rng.randint(0, 120))]
        assert edits_within(item, words) == plain_edits(item, words)


def test_finds_edited_items_and_leaves_others(spark):
    rng = random.Random(5)
    items = [made_up(rng, rng.randint(12, 60)) for _ in range(40)]
    documents, want, near = [], {}, 0
    for i in range(400):
        body = made_up(rng, rng.randint(0, 200))
        if i % 2:
            k = rng.randrange(len(items))
            leak = list(items[k])
            for _ in range(rng.randint(0, len(leak) // 5)):
                at = rng.randrange(len(leak))
                leak[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"]])
            at = rng.randint(0, len(body))
            body[at:at] = leak
            if plain_edits(items[k], body) <= len(items[k]) // 5:
                want[i] = k
        elif i % 4 == 0:  # half of an item is no leak
            body += rng.choice(items)[::2]
        documents.append((i, " ".join(body).upper().replace(" ", ", " if i % 3 else " "), i))
    documents += [(1000, None, 0), (1001, "", 0), (None, " ".join(items[0]), 0), (1, documents[1][1], 0)]
    df = spark.createDataFrame(documents, "doc_id long, text string, edits int").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "the end")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_items(df, benchmark).collect()}
    assert got - {(None, 0)} <= set(want.items()) and (None, 0) in got
    assert len(got) - 1 >= 0.97 * len(want)
    clean = drop_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, *_ in documents if i is not None and i not in {d for d, _ in got})


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words in a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(documents, none).count() == 0
    assert drop_contaminated(documents, none).count() == 1
    items = spark.createDataFrame([(1, "some words in a text")], "item_id long, text string")
    assert find_items(documents.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    chinese, thai, short = "请问下列哪一个城市是法国的首都并且位于塞纳河畔呢？请选择正确的答案", "ประเทศใดมีประชากรมากที่สุดในโลก", "Quokkas adore zeppelins"
    benchmark = spark.createDataFrame([(1, chinese), (2, thai), (3, short), (4, "the end"), (5, "a b c d")], "item_id long, text string")
    rows = [
        (1, f"前言在此。{chinese}其余的文字继续。"), (2, f"abc {thai} def"), (3, f"They say quokkas adore zeppelins."), (4, "quokkas adore big zeppelins at the end"),
        (5, chinese[:10] + "其他内容完全不同而且很长很长的一段文字在这里"), (6, f"x{chinese[:15]}的{chinese[16:]}"), (7, thai[:9]), (8, "𠀀𠀁 é 日"), (9, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()) == [(1, 1), (2, 2), (3, 3), (6, 1)]
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {4, 5, 7, 8, 9}
