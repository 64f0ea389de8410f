"""The corpus pipeline end to end on the small stored tables."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline
from pedalwise.llm import bpe
from pedalwise.llm.storage import materialize, temporary_steps


def test_stages_keep_the_columns_until_tokens(spark, odd_dir):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY_FILE)):
        pytest.skip("no vocabulary file")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns, name
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert tokens.columns == ["doc_id", "ids", "decoded"] and not tokens.isEmpty()


def test_clean_texts_come_through_once_and_others_go(spark, tmp_path):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY_FILE)):
        pytest.skip("no vocabulary file")
    # Texts and labels made up for the test; "vile" stands for an insult.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(6))
    passage = " ".join(word() for _ in range(60))
    texts = {i: " ".join(word() for _ in range(40)) for i in range(200)}
    toxic = {i for i in texts if i % 4 == 0}
    texts |= {i: texts[i] + " you are vile and vile" for i in toxic}
    texts |= {i: f"{texts[i]} {passage}" for i in (101, 103, 105)}
    texts[300] = texts[1]
    spark.createDataFrame([(i, t, "en", "web") for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(200)],
                          "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The vocabulary parts tokens by a space and ends words with a mark.
    out = {r.doc_id: r.decoded.replace(" ", "").replace("</w>", " ").strip()
           for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert out.keys() == texts.keys() - toxic - {300}
    assert [i for i in sorted(out) if passage in out[i]] == [101]
    assert all(out[i] == texts[i] for i in out if i not in (103, 105))
    assert all(out[i].startswith(texts[i][:200]) for i in (103, 105))


def test_intermediate_tables_go_and_results_stay(spark):
    with temporary_steps(spark) as steps:
        first = materialize(spark.range(5).toDF("n"), "numbers")
        gone = first.inputFiles()
        kept = materialize(first.selectExpr("n + 1 AS n"), "more-numbers")
        steps.pop()
    assert sorted(r.n for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert gone and not any(Path(f.removeprefix("file:")).exists() for f in gone)
