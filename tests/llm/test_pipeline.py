"""Stage-by-stage tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from bucketmeter.session import materialize_as_table
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The toxic word, shared passage and benchmark item are synthetic.
    passage = generate_text(80, "passage")
    benchmark_text = generate_text(20, "item")
    clean_rows = [(doc_id, generate_text(60, doc_id)) for doc_id in range(100, 160)]
    toxic_rows = [
        (doc_id, f"{generate_text(60, doc_id)} zounds zounds")
        for doc_id in range(200, 220)
    ]
    injected_rows = [
        (300, clean_rows[0][1].replace(" ", "\n")),
        (301, f"{generate_text(200, 'a')} {passage}"),
        (302, f"{passage} {generate_text(200, 'b')}"),
        (303, passage),
        (304, f"{generate_text(60, 'c')} {benchmark_text}"),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *clean_rows, *toxic_rows, *injected_rows]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df = with_conflicting_columns(docs_df)
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in [*clean_rows, *toxic_rows[:15]]
    ]
    data_dir = write_tables(spark, tmp_path, docs_df, labels, [(1, benchmark_text)])
    expected_dtypes = docs_df.dtypes

    removed_ids_by_stage = [
        [doc_id for doc_id, _ in toxic_rows],
        [2, 3, 5, None, 300],
        [303],
        [304],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_id_counts = Counter(collect_rows(docs_df, "doc_id"))
        docs_df = materialize_as_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert (
            Counter(collect_rows(docs_df, "doc_id")) + Counter(zip(removed_ids))
            == input_id_counts
        )
    assert collect_rows(docs_df.filter("doc_id = 302"), "text", "n_chars") == [
        (generate_text(200, "b"), len(generate_text(200, "b")))
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_rows(pieces_df.filter("piece = 0"), "doc_id") == collect_rows(
        docs_df, "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, no_docs, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, no_docs, [], [])
    )
    assert "token_ids" in pieces_df.columns and collect_rows(pieces_df) == []
