from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.conftest import write_corpus
from tests.llm.corpus import library, packed, generate_text
from tests.support.compare import rows
from tunemart.llm import jobs


def run_stages_and_collect_ids(spark, data_dir, target):
    """Run the pipeline, check that filters leave rows unchanged, and return the doc ids of the input and each stage."""
    corpus_pipeline.run(spark, data_dir, str(target))
    tables = [jobs.read_table(spark, data_dir, "documents")]
    tables += [
        spark.read.parquet(str(target / name)) for name, _ in corpus_pipeline.STAGES
    ]
    for before, after in zip(tables, tables[1:-1]):
        assert after.schema == before.schema and set(rows(after)) <= set(rows(before))
    return [{doc_id for (doc_id,) in rows(table, "doc_id")} for table in tables]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "es"] * 20)
    ]
    item = generate_text("question", 30)
    bad_docs = [
        (101, "too short", "en"),
        (102, " ".join(str(number**3) for number in range(1000, 1100)), None),
        (103, clean_docs[0][1].replace(" ", "  ", 1).capitalize(), "en"),
        (
            104,
            f"{generate_text('before', 60)} {item} {generate_text('after', 60)}",
            "en",
        ),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_docs + bad_docs, benchmark=[(0, item)]
    )
    ids_by_stage = run_stages_and_collect_ids(spark, data_dir, tmp_path / "stages")
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{101}, {102}, {103}, {104}, set()]


def test_pipeline_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    *_, clean_ids, packed_ids = run_stages_and_collect_ids(spark, odd_corpus, tmp_path)
    assert (
        packed_ids == clean_ids
        and {None, 100, 107} <= packed_ids
        and not {0, 1, 128, 2**62} & packed_ids
    )


def test_exported_sequences_match_packing_plan(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 40 + 150 * doc_id) for doc_id in range(6)
    } | {None: None}
    docs_path, plan_path = (
        str(tmp_path / name) for name, _ in corpus_pipeline.STAGES[-2:]
    )
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(
        1
    ).write.parquet(docs_path)
    jobs.build_packing_plan(spark.read.parquet(docs_path)).write.parquet(plan_path)

    expected = defaultdict(bytes)
    plan_df = spark.read.parquet(plan_path)
    for sequence_id, _, doc_id, start, length in rows(
        plan_df, "sequence_id", "offset", "doc_id", "start", "length"
    ):
        ids = [*library(jobs.BYTE_VOCABULARY)(texts[doc_id] or ""), jobs.END_ID]
        expected[sequence_id] += packed(ids[start : start + length])
    shards_df = corpus_pipeline.export_sequences(spark, str(tmp_path), 3)
    assert rows(shards_df, "sequence_id", "ids") == sorted(expected.items())
    assert set(rows(shards_df, "shard")) == {(0,), (1,), (2,)}


def test_resume_skips_completed_stages_and_output_is_never_overwritten(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise OSError("the cluster is lost")
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, "text", "en") for doc_id in range(4)]
    )
    target = str(tmp_path / "stages")
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, data_dir, target)
    assert rows(
        corpus_pipeline.run(spark, data_dir, target, resume=True), "doc_id"
    ) == [(3,)]
    assert calls == [0, 1, 1, 2]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, data_dir, target)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus, tmp_path):
    assert not any(run_stages_and_collect_ids(spark, empty_corpus, tmp_path))
