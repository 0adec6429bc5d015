"""Tests for each corpus pipeline stage on a mix of real and synthetic documents."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from scorewright.llm.queries import BPE_VOCABULARY
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, generate_text


def make_data_folder(target_dir, source_dir, documents):
    for name in ("benchmark", "labels"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    pq.write_table(documents, target_dir / "documents.parquet")
    return str(target_dir)


def test_each_stage_drops_expected_documents_from_previous_output(
    spark, medium_dir, tokenizer_dir, tmp_path
):
    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    synthetic_docs = {
        5001: generate_text("clean", 200),
        5002: "too short",
        5003: f"{generate_text('toxic', 100)} stupid worthless idiot trash loser",
        5004: replace_random_words(generate_text("clean", 200), 1, seed=0),
        5005: f"{generate_text('leak', 100)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "src0") for doc_id, text in synthetic_docs.items()
    ] + corpora.EDGE_CASE_ROWS
    real_docs = pq.read_table(f"{medium_dir}/documents.parquet")
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    documents = pa.concat_tables(
        [real_docs, pa.Table.from_pylist(records, real_docs.schema)]
    )
    for name in corpora.CONFLICTING_COLUMNS:
        documents = documents.append_column(name, documents["lang"])
    data_dir = make_data_folder(tmp_path, medium_dir, documents)
    result = corpus_pipeline.run_pipeline(
        spark, data_dir, str(tmp_path / "out")
    ).collect()

    stage_input = documents
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, (5002, 5003, 5004, 5005)):
        stage_output = pq.read_table(tmp_path / "out" / name)
        input_ids, output_ids = (
            set(table["doc_id"].to_pylist()) for table in (stage_input, stage_output)
        )
        assert stage_output.schema.equals(documents.schema)
        assert output_ids < input_ids and len(output_ids) > 0.8 * len(input_ids)
        assert (input_ids - output_ids) & synthetic_docs.keys() == {dropped_id}
        stage_input = stage_output

    final_rows = stage_input.to_pylist()
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows)
    assert [row["doc_id"] for row in final_rows].count(-8) == 1
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / BPE_VOCABULARY))
    encoded = [
        (row["doc_id"], reference_tokenizer.encode(row["text"]).ids)
        for row in final_rows
    ]
    assert corpora.sort_rows(result) == corpora.sort_rows(
        (*row, len(row[1])) for row in encoded
    )


def test_empty_input_returns_no_tokens(spark, medium_dir, tmp_path):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").slice(0, 0)
    assert (
        corpus_pipeline.run_pipeline(
            spark, make_data_folder(tmp_path, medium_dir, documents)
        ).collect()
        == []
    )
