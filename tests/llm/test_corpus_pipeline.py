import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, settings, table
from transfer_risk.llm.bpe import BytePairCodec
from transfer_risk.llm.corpus import DOCUMENT_COLUMNS

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(500, 20)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, "item_id bigint, text string", [(0, QUESTION)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = {i: generate_text(i, 200) for i in range(8)}
    texts = [(i, f"Accept all cookies\n{text}") for i, text in clean_texts.items()]
    texts += [
        (10, "too short"),
        (11, None),
        (12, f"{clean_texts[3]} extra"),
        texts[0],
        (None, generate_text(20, 90)),
    ]
    # The email address is synthetic.
    texts += [
        (13, f"{generate_text(13, 90)} {QUESTION}"),
        (14, f"{generate_text(14, 90)} ann@mail.example"),
    ]
    rows = [(doc_id, text, None, "site", text and len(text)) for doc_id, text in texts]
    make_documents_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")

    result = corpus_pipeline.run(spark, folder).toArrow()
    decoded = BytePairCodec.load().decode(result["token_ids"].combine_chunks())
    expected = [
        *clean_texts.items(),
        (None, generate_text(20, 90)),
        (14, f"{generate_text(14, 90)} [EMAIL]"),
    ]
    assert_same_rows(pa.table({"doc_id": result["doc_id"], "text": decoded}), expected)
    assert all(result["lossless"].to_pylist())


def test_intermediate_output_is_deleted_after_next_stage_writes(
    spark, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "shared"
    checkpoint_counts = []

    def drop_first(spark, docs, sf_dir):
        checkpoint_counts.append(len(list(checkpoint_dir.glob("*"))))
        return docs.filter(f"doc_id >= {len(checkpoint_counts)}")

    spark.range(6).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(result_df, [(4,), (5,)])
    assert (
        checkpoint_counts == [0, 1, 1, 1] and len(list(checkpoint_dir.glob("*"))) == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    edge_case_rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)])
    ]
    result_df = stage(
        spark,
        make_documents_df(
            spark, [*edge_case_rows, edge_case_rows[-1], (None,) * 5], SCHEMA
        ),
        folder,
    )
    assert len(result_df.collect()) == {
        "quality_rules": 2,
        "near_dedup": len(edge_case_rows) + 1,
    }.get(name, len(edge_case_rows) + 2)
    assert name == "bpe" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, make_documents_df(spark, [], SCHEMA), folder).collect() == []
