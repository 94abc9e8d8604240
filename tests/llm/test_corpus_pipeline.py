"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import zlib

import corpus_pipeline
from firmlake.llm.tables import read_corpus_table
from firmlake.sources.files import materialized
from tests.llm.support import EDGE_CASE_ROWS, sort_by_id, generate_text, write_corpus
from tests.llm.test_packing import reference_chunks
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n)) for n in range(100, 200)]
    toxic_rows = [
        (n, f"{generate_text(n)} stupid worthless loser") for n in range(200, 215)
    ]
    duplicate_and_pii_rows = [
        (300, generate_text(100).upper()),
        (301, f"{generate_text(301)} kim@example.org"),
    ]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
        + clean_rows
        + toxic_rows
        + duplicate_and_pii_rows
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(n, None, int(n >= 200)) for n in range(150, 210)],
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    stage_dfs = [
        read_corpus_table(spark, tables_dir, "documents").selectExpr(
            "*", "1 AS score", "1 AS rows"
        )
    ]
    for stage in stages:
        stage_dfs.append(materialized(stage(spark, stage_dfs[-1], tables_dir)))

    assert (
        stage_dfs[0].dtypes
        == stage_dfs[1].dtypes
        == stage_dfs[2].dtypes
        == stage_dfs[3].dtypes
    )
    assert values(stage_dfs[1], "doc_id", "text") == sort_by_id(
        EDGE_CASE_ROWS + clean_rows + duplicate_and_pii_rows
    )
    deduplicated_rows = [
        row for row in set(EDGE_CASE_ROWS) if row[0] not in (2, 3, 9)
    ] + clean_rows
    assert values(stage_dfs[2], "doc_id", "text") == sort_by_id(
        [*deduplicated_rows, duplicate_and_pii_rows[1]]
    )
    masked_rows = sort_by_id(
        [*deduplicated_rows, (301, f"{generate_text(301)} [EMAIL]")]
    )
    assert values(stage_dfs[3], "doc_id", "text", "n_chars") == [
        (n, text, text and len(text)) for n, text in masked_rows
    ]
    expected_chunks = sort_by_id(
        (*row[:4], zlib.crc32(row[4])) for row in reference_chunks(masked_rows, 4096)
    )
    assert [row[:5] for row in values(stage_dfs[4])] == expected_chunks


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
