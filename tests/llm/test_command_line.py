"""Tests for the corpus operator CLI."""

from fleetloom.llm.__main__ import main
from tests.llm.corpus import make_documents
from tests.support.landing import rows


def test_command_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetloom.llm.__main__.build_session", lambda: spark)
    make_documents(spark, [(1, "Same"), (2, "same")], 1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "exact_copy_groups",
            "--corpus",
            str(tmp_path),
            "--output",
            f"{tmp_path}/groups",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/groups"), "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
    ]
