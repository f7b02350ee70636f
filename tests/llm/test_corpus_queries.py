"""The corpus queries and the pipeline as a whole, on small made-up folders of tables."""

from __future__ import annotations

import random

import pytest
from tablefit.llm import queries
from tablefit.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _kept string"


@pytest.fixture(scope="module")
def folder(spark):
    """Plain and shouted texts in turn, with near copies, a benchmark passage, empty and null texts."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefghinorst") for _ in range(5)) for _ in range(500)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    item = prose(25)
    texts = [prose(60) if i % 3 else " ".join(f"{w.upper()}!!" for w in prose(60).split()) for i in range(240)]
    texts[100] = f"{texts[100]} {item} {texts[101]}"
    texts += [texts[1], f"{texts[2]} {words[0]}", None, ""]
    path = new_run_dir(spark, "test-corpus")
    docs = [(i, t, "en" if i % 2 else "xx", "s", len(t or ""), "k") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder):
    """The same tables without a row."""
    path = new_run_dir(spark, "test-corpus")
    for name in ("documents", "labels", "benchmark"):
        queries.table(spark, folder, name).where("false").write.parquet(f"{path}/{name}.parquet")
    return path


def test_held_out_documents_are_scored_by_what_the_others_teach(spark, folder):
    rows = queries.document_quality(spark, folder).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert len(rows) == 244 and 40 < len(held) < 120
    assert sum(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held) > 0.95 * len(held)
    told = queries.document_languages(spark, folder).collect()
    assert len(told) == 244 and {r["lang_pred"] for r in told if r["doc_id"] >= 242} == {"und"}
