import os

import numpy as np
import pytest

from tillstar.llm.packing import default_tokenizer, encoder, pack, piece_lengths, write_buckets

TEXTS = [
    "", " ", "  ", "one", " one two", "two  spaces", "three   spaces", "end   ", "tab \t tab", "line\n break", "line \nbreak", "a\n\n b", "it's 12,5 % of 7's",
    "non breaking   spaces", "\x1c \x1c", "é ü ñ 日本 語", "<|endoftext|> x <|endoftext|>", "a" * 3000, "word " * 5000, "퟿ 👩‍👩‍👧 ok",
]


def test_word_cache_gives_the_ids_of_whole_texts(spark, small_dir):
    from tokenizers import Tokenizer

    own, plain = encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    assert own.by_word
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for t in texts:
        assert np.frombuffer(own.encode(t), "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids, t[:80]


def test_pieces_are_powers_of_two_and_join_to_the_documents(spark):
    from tokenizers import Tokenizer

    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (99, None, 0), (3, "one", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    pieces = pack(df, default_tokenizer(), longest=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and {p.offset for p in pieces} == {0}
    assert all(p.length & (p.length - 1) == 0 and len(p.ids) == 4 * p.length <= 1024 for p in pieces)
    plain = Tokenizer.from_file(default_tokenizer())
    for i, t in [(i, t) for i, t, _ in rows if i != 3]:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [0] and own[0].doc_tokens == len(ids)
    assert len([p for p in pieces if p.doc_id == 3]) == 2 * len([p for p in piece_lengths(2, 256)])
    assert pack(df.limit(0), default_tokenizer()).count() == 0


def test_lengths_and_buckets(spark, scratch):
    assert piece_lengths(0, 8) == [] and piece_lengths(29, 8) == [8, 8, 8, 4, 1]
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "x", longest=1000)
    pieces = pack(spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string"), default_tokenizer())
    write_buckets(pieces, f"{scratch}/buckets")
    assert {x for x in os.listdir(f"{scratch}/buckets") if "=" in x} == {"length=8"}
