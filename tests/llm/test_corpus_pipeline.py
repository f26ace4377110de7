"""Tests for the document-to-sequence pipeline. The email address and toxic word are fictitious."""

from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm.corpus import make_documents, prose, table, with_colliding_columns
from tests.support.landing import rows


def run(spark, folder, docs, labels):
    """Run the pipeline and return each stage's persisted output, keyed by stage name."""
    docs_df = with_colliding_columns(make_documents(spark, docs)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    outputs = {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(df.dtypes == docs_df.dtypes for df in list(outputs.values())[:-1])
    return outputs


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(17)
    labels = [(n, int(n < 20)) for n in range(100)]
    texts = {n: prose(rng, 80) + " snarq snarq" * toxic for n, toxic in labels}
    texts |= {
        100: "Snarq, you snarq, snarq!",
        101: texts[50].replace("a", "A"),
        102: texts[51] + " more",
        103: "write to someone@example.com today",
        104: None,
        105: "",
        None: prose(rng, 30_000),
    }
    outputs = run(spark, tmp_path, [*texts.items(), (60, texts[60])], labels)

    doc_ids = {
        name: [row.doc_id for row in df.collect()] for name, df in outputs.items()
    }
    assert texts.keys() - set(doc_ids["toxicity"]) == {*range(20), 100}
    assert set(doc_ids["toxicity"]) - set(doc_ids["exact_dedup"]) == {50, 104}
    assert set(doc_ids["exact_dedup"]) - set(doc_ids["jaccard_join"]) == {102}
    assert (
        set(doc_ids["jaccard_join"])
        == set(doc_ids["pii"])
        == set(doc_ids["best_fit_packing"])
    )
    assert (
        doc_ids["pii"].count(60) == 1 and doc_ids["best_fit_packing"].count(None) > 20
    )
    redacted = outputs["pii"].exceptAll(outputs["jaccard_join"])
    assert rows(redacted, "text", "n_chars") == [("write to [EMAIL] today", 22)]


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, tmp_path, [], []).values())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def run_with_stages(**stage_exprs: str):
        def make_stage(name: str):
            text_column = expr(stage_exprs[name]).alias("text")
            return lambda _, docs, __: started_stages.append(name) or docs.select(
                text_column
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(name)) for name in stage_exprs],
        )
        return rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    make_documents(spark, [(1, "a")], 1).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(spark, [(1, 0)], "doc_id long, toxic int", 1)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(PySparkException):
        run_with_stages(first="upper(text)", second="string(raise_error(text))")
    for _ in range(2):
        assert run_with_stages(first="upper(text)", second="text || '!'") == [("A!",)]
        assert started_stages == ["first", "second", "second"]

    labels.write.parquet(f"{tmp_path}/labels.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        run_with_stages(first="upper(text)")
