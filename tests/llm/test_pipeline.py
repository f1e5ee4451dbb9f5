from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from fieldpost.storage import materialize
from tests.llm.support import (
    make_document_table,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir, read_table_rows


def test_each_stage_processes_previous_stage_output(spark, tables):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(tables, "labels") if row["quality"]
    }
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(tables, "documents")
    ]
    original_id, text, _ = next(
        row for row in rows if row[0] in high_quality_ids and len(row[1]) > 4_000
    )
    reversed_words = " ".join(reversed(text.split(" ")))
    # Inject synthetic spam, exact and near duplicates, and a document with a fake email address.
    spam_id = 5_001
    dup_id = 5_002
    near_dup_id = 5_003
    pii_id = 5_004
    injected = {
        spam_id: "Buy " * 400,
        dup_id: text,
        near_dup_id: f"{text} end",
        pii_id: f"a.b@mail.example {reversed_words}",
    }
    edge_case_rows = [
        (doc_id and doc_id + 10_000, *rest) for doc_id, *rest in make_edge_case_rows()
    ]

    docs = make_documents_df(spark, [*rows, *injected.items(), *edge_case_rows])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, tables))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, result.collect()
    ids = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert (
        spam_id not in ids["quality"]
        and {original_id, dup_id, near_dup_id, pii_id} <= ids["quality"].keys()
    )
    assert len(high_quality_ids - ids["quality"].keys()) <= 0.01 * len(high_quality_ids)
    assert {dup_id, near_dup_id, pii_id} & ids["near_duplicates"].keys() == {pii_id}
    assert ids["personal_data"] == ids["near_duplicates"]
    assert next(
        row.text for row in stage_outputs["personal_data"] if row.doc_id == pii_id
    ).startswith("[EMAIL] ")
    assert all(
        row.n_chars == len(row.text)
        for row in stage_outputs["personal_data"]
        if row.text is not None
    )
    assert set(
        Counter((row.doc_id, row.text) for row in stage_outputs["mixing"]).values()
    ) == {1, 2}
    assert ids["mixing"].keys() < ids["personal_data"].keys()
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.piece == 0)
        == ids["mixing"]
    )


def test_task_retries_after_partial_output_do_not_change_results(spark, monkeypatch):
    tables = get_sample_tables_dir("sf0.001")
    dataframe_class = type(spark.range(0))
    expected = collect_sorted_rows(corpus_pipeline.run(spark, tables))
    map_in_arrow = dataframe_class.mapInArrow

    def map_with_injected_failure(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("the executor was lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_injected_failure)
    assert collect_sorted_rows(corpus_pipeline.run(spark, tables)) == expected


def test_empty_tables(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
