"""The whole way from documents to packed sequences, on made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from bibweave.llm import queries, rules
from bibweave.llm.tokens import WordCachedTokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id long, ids string"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    good = [" ".join(r.choices([f"word{i}" for i in range(900)], k=r.randrange(40, 200))) + "." for _ in range(60)]
    bad = [" ".join(r.choices(["#$%", "|||", "&&&", "x#"], k=r.randrange(40, 200))) for _ in range(60)]
    return good, bad


def tables(spark, folder, texts):
    good, bad = texts
    passage = " ".join(f"shared{i}" for i in range(40))
    more = [None, "", good[0], good[1] + " again", f"{good[2]} {passage}", f"{good[3]} {passage}"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), 0, "clash") for i, t in enumerate([*good, *bad, *more])]
    spark.createDataFrame([*rows, rows[5]], DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + len(bad))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_sequences_hold_the_tokens_of_what_is_kept(spark, scratch, texts):
    good, bad = texts
    rows = tables(spark, scratch, texts)
    packed = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    kept = {r.doc_id for r in packed}
    assert not kept & set(range(len(good), len(good) + len(bad)))
    near = len(good) + len(bad)
    assert not kept & {near + 2, near + 3}  # copies of the first two
    sequences, pieces = defaultdict(int), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
        pieces[r.doc_id].append(ids.tolist())
    assert max(sequences.values()) <= 2048
    plain = WordCachedTokenizer(queries.tokenizer_path()).tokenizer
    text = plain.decode(pieces[near + 5][0][:-1]) if near + 5 in pieces else ""
    assert "shared7" not in text  # the passage stays in the document that had it first
    for i in kept & set(range(10, 50)):
        assert pieces[i][0] == [*plain.encode(rows[i][1], add_special_tokens=False).ids, 0]


def test_each_stage_keeps_the_columns_and_takes_an_empty_table(spark, scratch, texts):
    tables(spark, scratch, texts)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    none = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, none, scratch)
        assert out.count() == 0, name
        if name != "packing":
            assert out.columns == docs.columns, name


def test_ranges_move_smoothly_from_language_to_group(spark):
    """A source with long words is judged the more by its own range the more documents it has."""
    ranges = {}
    for n in (50, 190, 210, 500):
        words = [("en", "own", 1, 12.0)] * n + [("en", "rest", 1, 4.0)] * 3000
        counts = spark.createDataFrame(words, "lang string, source string, n_words long, word_chars double").selectExpr("*", "0L n_symbols", "0L n_dup_lines")
        low = {r["__source"]: r.word_length_from for r in rules.usual_ranges(counts).collect()}
        ranges[n] = low["own"] + rules.RATES["word_length"]
    assert 4 < ranges[50] < ranges[190] < ranges[210] < ranges[500] < 12
    assert ranges[210] - ranges[190] < 0.3
