"""Personal data, quality, test items, encoding and address rules."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from camflow.llm.decontamination import ItemFinder, best_end, find_test_items
from camflow.llm.personal_data import added_spans, entity_model, find_personal_data, pattern_spans
from camflow.llm.piece_encoding import Vocabulary, decode_tokens, decoded, encode_texts, encoded_documents
from camflow.llm.quality import document_quality, fit_quality, score_quality
from camflow.llm.url_filters import PAGE_RULES_SQL, judge_urls, page_verdicts


def test_patterns_and_added_spans(spark):
    # Made-up addresses, numbers and keys.
    text = 'é a.b@x.org, 10.0.0.1 and 10.0.0.999; 4111 1111 1111 1111, +1 (803) 555-0142 token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (803) 555-0142")]
    rows = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "on 12 May")], "doc_id long, text string")).collect()}
    secret = text.index("04db")
    assert rows[1].spans.endswith(f"secret:{secret}:{secret + 40}") and rows[1].n_added == 1
    assert rows[2].spans == rows[3].spans == ""


def test_numbers_anywhere_in_a_long_table():
    # A made-up phone number; the letters in front shift its copies along the tokens.
    for shift in range(6):
        text = "x " * shift + "803-555-0142 or " * 150
        assert [text[a:b] for _, a, b in added_spans(text, [], entity_model())] == ["803-555-0142"] * 150


def test_edit_distance_and_item_search(spark):
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 20))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert best_end(item, text) == (min(row), row.index(min(row)))
    item = "which of the seven rivers named above reaches the northern sea without crossing a border"
    docs = [(1, f"Intro. {item.upper()}\nend"), (2, item.replace("seven", "eight")), (3, "nothing here"), (4, None), (5, item[:40])]
    found = find_test_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def test_short_items_are_found_with_edits():
    finder = ItemFinder([(1, "who painted the blue horses?"), (2, "seven rivers")], 0.08)
    # Misspelt on purpose: items of 28 and 12 characters, which allow two edits and none.
    assert list(finder.find("quiz: who paintd the blue horses? seven rivets")) == [(1, 5, 33, 1)]


def test_encoding_round_trip(spark, sf_small):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "  a\n\n▁b\t𐍈 "), (4, "x" * 5000)], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").unionAll(odd)
    back = decode_tokens(encode_texts(docs, model), model)
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert back.count() == docs.count()
    # Made-up ids: half a letter, none, and null.
    half = Vocabulary(model).byte_ids[0xC3]
    space = Vocabulary(model).byte_ids[0x20]
    assert decoded(Vocabulary(model), pa.array([[space, half], [], None], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", "", ""]


def test_encoded_documents_tell_whether_they_decode_to_the_text(spark, sf_small):
    counts = encoded_documents(spark, sf_small).groupBy("restored").count().collect()
    assert [(r.restored, r["count"]) for r in counts] == [(True, spark.read.parquet(f"{sf_small}/documents.parquet").count())]


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    good, bad = (np.mean([r.predicted for r in rows if r.quality == q]) for q in (1, 0))
    assert good > 0.97 and bad < 0.1


def test_quality_learns_from_the_ends_of_long_documents(spark):
    # Made-up documents: 9,000 clean characters, then more of them or junk.
    rng = random.Random(6)
    rows = []
    for doc in range(400):
        clean = " ".join(rng.choices("the river runs past old houses and quiet gardens".split(), k=2000))
        rows.append((doc, clean[:9000] + (clean[9000:9600] if doc % 2 else "#$%& {}<> " * 60), doc % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs, fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))).collect()
    good, bad = (np.mean([r.score for r in scored if r.quality == q]) for q in (1, 0))
    assert good > 0.8 and bad < 0.2


def test_address_rules(spark, sf_small):
    with duckdb.connect() as db:
        db.execute(f"create view pages as select * from read_parquet('{sf_small}/pages.parquet')")
        expected = db.execute(PAGE_RULES_SQL).fetchall()
    ruled = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    found = page_verdicts(spark, sf_small).select("page_id", "host", "path", "rule", ruled).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    odd = [(1, None), (2, "no scheme"), (3, "http://A.NET"), (4, "http://spam.example.org/x"), (4, "http://x.example.net/en/")]
    verdicts = sorted((r.page_id, r.rule or "", r.verdict) for r in judge_urls(spark.createDataFrame(odd, "page_id long, url string")).collect())
    assert verdicts == [(1, "", "allow"), (2, "", "allow"), (3, "", "allow"), (4, "", "block"), (4, "example.net/en/", "allow")]
