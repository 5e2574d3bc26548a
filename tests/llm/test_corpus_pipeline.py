"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from pollbook.llm.packing import assemble_sequences, chunk_documents
from pollbook.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def store(spark, data_dir, rows, labels):
    documents(spark, rows, source=pa.string()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_drops_injected_documents_at_expected_stage_and_packs_entire_mix(
    spark, tmp_path
):
    clean_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 200)]
    long_text = generate_text(0, 5000)
    # The toxic text is synthetic test data.
    injected_rows = [
        (20, "you stupid idiot"),
        (21, clean_rows[0][1].replace(" ", "")),
        (22, long_text),
        (23, f"{long_text} more"),
    ]
    rows = [
        (*row, [None, "hot", "hot"][i % 3])
        for i, row in enumerate(EDGE_CASE_ROWS + clean_rows + injected_rows)
    ]
    store(spark, tmp_path, rows, [(doc_id, 0) for doc_id in range(100, 150)])

    docs_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        assert docs_df.dtypes == input_df.dtypes and set(
            collect_multiset(docs_df)
        ) <= set(collect_multiset(previous_df))
        dropped_ids_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in (
                    collect_multiset(previous_df, "doc_id")
                    - collect_multiset(docs_df, "doc_id")
                ).elements()
            )
        )
    assert dropped_ids_by_stage[:3] == [
        Counter([20]),
        Counter([1, 2, None, 4, 21]),
        Counter([23]),
    ]
    assert max(collect_multiset(docs_df).values()) > 1

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_multiset(packed_df.where("piece = 0"), "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )


def test_packing_stage_preserves_token_ids(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 3000)),
            (2, generate_text(2, 40)),
            (2, generate_text(2, 40)),
            (3, None),
        ],
    )
    packed_df = materialize(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)), "packed"
    )
    assert collect_multiset(packed_df, "doc_id", "piece", "ids") == collect_multiset(
        chunk_documents(docs_df), "doc_id", "piece", "ids"
    )
    assert packed_df.where("ids_crc32 != crc32(ids)").isEmpty()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_packing_stage_assigns_contiguous_offsets_without_shuffling_by_sequence(
    spark, tmp_path, capsys
):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id % 7, 10 + 40 * (doc_id % 7)))
            for doc_id in range(60)
        ],
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    packed_df.explain()
    assert "hashpartitioning(sequence_id" not in capsys.readouterr().out
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)
    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert len(chunks) == 60 and max(sequence_lengths.values()) <= 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    store(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
