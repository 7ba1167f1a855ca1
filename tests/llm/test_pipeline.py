"""End-to-end pipeline tests on a corpus with injected test cases. The junk text and the credential are synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pestle.llm.queries import PACKING_TOKENIZER
from pestle.llm.tokenization import resolve_tokenizer_path
from pestle.runtime import create_local_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_tuples


def write_corpus(spark, folder, rows, labels):
    metadata_exprs = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    documents(spark, rows).selectExpr("*", *metadata_exprs).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(100, 200)}
    junk = {
        n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(200, 260)
    }
    injected = {300: clean[100].replace(" ", "\n"), 301: f"{clean[101]} more"}
    injected[302] = f"{generate_text(302, 120)} token=0a1b2c3d4e5f6"
    rows = [*(clean | junk | injected).items(), (102, clean[102]), *EDGE_CASE_ROWS]
    docs = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n in clean)) for n in range(110, 250)] + [(None, 1), (1, None)],
    )

    expected_dtypes, ids_after_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == expected_dtypes
        ids_after_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs.where("doc_id BETWEEN 100 AND 999"), "doc_id"
                )
            ]
        )
    assert ids_after_stage == [
        sorted([*clean, 102, *injected]),
        [*clean, 301, 302],
        [*clean, 302],
        [*clean, 302],
    ]
    masked_text = f"{generate_text(302, 120)} token=[SECRET]"
    assert collect_sorted_tuples(docs.where("doc_id = 302"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    chunks = (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
        .where("doc_id BETWEEN 100 AND 999")
        .collect()
    )
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in chunks
    }
    assert texts == clean | {302: masked_text}


def test_pipeline_handles_edge_cases_and_long_text_and_removes_intermediate_files(
    spark, tmp_path, monkeypatch
):
    def record_inputs(stage):
        def wrapper(spark, docs, folder):
            stage_inputs.append(Counter(collect_sorted_tuples(docs, "doc_id", "text")))
            return stage(spark, docs, folder)

        return wrapper

    long_text = generate_text(1, 100_000)
    stage_inputs = []
    rows = [*EDGE_CASE_ROWS, (8, f"{long_text} token=0a1b2c3d4e5f6"), (9, long_text)]
    write_corpus(spark, tmp_path, rows, [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*-*/**/*.parquet"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    duplicates = [
        (2, ""),
        (None, None),
        (None, "a text without an id"),
        (5, "the same row twice"),
    ]
    after_exact_dedup = Counter(rows) - Counter(duplicates)
    after_near_dedup = after_exact_dedup - Counter(rows[-1:])
    after_masking = (
        after_near_dedup
        - Counter(rows[-2:])
        + Counter([(8, f"{long_text} token=[SECRET]")])
    )
    assert stage_inputs == [
        Counter(rows),
        Counter(rows),
        after_exact_dedup,
        after_near_dedup,
        after_masking,
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    token_counts = Counter()
    for doc_id, text in after_masking:
        token_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts
    assert {
        path.as_uri()
        for path in set(checkpoint_dir.glob("*-*/**/*.parquet")) - existing_files
    } == set(packed_df.inputFiles())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
