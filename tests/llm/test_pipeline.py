"""End-to-end tests for the corpus pipeline stages."""

import corpus_pipeline
from tests.llm.corpus import (
    preserves_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tillwatch.sources.scratch import materialize


def write_inputs(spark, folder, documents, labels, benchmark) -> str:
    with_conflicting_columns(table(spark, documents)).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    table(spark, benchmark, "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_item = generate_text(5000, 30)
    rows = [(i, generate_text(i, 100 + i % 200)) for i in range(600)]
    # Intentionally garbled text.
    rows += [(1000 + i, " ### ".join(words(i, 80)).upper()) for i in range(100)]
    rows += [
        (2000, generate_text(50, 150).replace(" ", "  ", 1)),
        (3000, generate_text(60, 160) + " More."),
    ]
    rows += [(4000, f"{generate_text(4000)} {benchmark_item}")]
    labels = [*((i, 1) for i in range(600)), (1000, 0), (None, 1), (1001, None)]
    sf_dir = write_inputs(
        spark, tmp_path, rows + edge_case_documents(), labels, [(1, benchmark_item)]
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    remaining_ids = {doc_id for doc_id, _ in rows}
    expected_drops_by_stage = [set(range(1000, 1100)), {2000}, {3000}, {4000}]
    for (name, stage), expected_drops in zip(
        corpus_pipeline.STAGES, expected_drops_by_stage
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sf_dir))
        output_rows = docs.collect()
        assert (
            remaining_ids - {row.doc_id for row in output_rows} == expected_drops
        ), name
        assert docs.dtypes == input_dtypes and preserves_conflicting_columns(
            output_rows
        )
        remaining_ids -= expected_drops
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert pieces_df.where("piece = 0").count() == len(output_rows)


def test_empty_input_returns_no_rows_with_expected_columns(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert pieces_df.collect() == []
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
