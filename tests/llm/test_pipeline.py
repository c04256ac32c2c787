"""Tests for the pipeline on a corpus with known junk and duplicates, and for every job on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import create_df, collect_dicts, collect_tuples
from tonewatch.llm import jobs

GOOD = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
NEAR_COPIES = range(150, 160)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(19)
    path = tmp_path_factory.mktemp("corpus")
    texts = [corpus.prose(rng, rng.randint(60, 1500)) for _ in GOOD]
    texts += [corpus.prose(rng, 200).upper().replace(" ", "!! ") for _ in JUNK]
    texts += [text[0].lower() + text[1:] for text in texts[: len(COPIES)]]
    texts += [text.replace(" ", "  ", 3) for text in texts[20:][: len(NEAR_COPIES)]]
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[50],
        (None, corpus.prose(rng, 99)),
        *enumerate(corpus.EDGE_CASE_TEXTS, 1000),
    ]
    corpus.with_conflicting_columns(corpus.documents(spark, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in GOOD)) for doc_id in [*GOOD, *JUNK][::2]]
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, folder, tmp_path):
    docs = jobs.read_table(spark, folder, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_dicts(docs))

    filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(row["doc_id"] for row in rows if row["doc_id"] in range(1000))
        for rows in stage_outputs
    )
    assert filtered == Counter([*GOOD, 50, *COPIES, *NEAR_COPIES])
    assert exact_deduped == Counter([*GOOD[len(COPIES) :], *COPIES, *NEAR_COPIES])
    assert near_deduped == Counter([*GOOD[len(COPIES) :], *COPIES])
    words_before_mix, words_after_mix = (
        sum(len(corpus.split_words(row["text"])) for row in rows)
        for rows in stage_outputs[2:4]
    )
    assert (
        words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2)
        and mixed <= near_deduped + near_deduped
    )
    packed = Counter(row["doc_id"] for row in stage_outputs[4] if row["piece"] == 0)
    assert packed == Counter(row["doc_id"] for row in stage_outputs[3])

    position_cols = "sequence_id", "offset"
    assert collect_tuples(
        corpus_pipeline.run(spark, folder).drop(*position_cols)
    ) == collect_tuples(docs.drop(*position_cols))


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    schemas = {
        "documents": corpus.DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, quality int, toxic int",
        "pages": "page_id bigint, url string, html string",
    }
    for name, schema in schemas.items():
        create_df(spark, schema, []).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.allot_source_mix,
        jobs.apply_quality_rules,
        jobs.audit_filters,
        jobs.collapse_periodic_runs,
        jobs.extract_page_texts,
        jobs.find_exact_duplicates,
        jobs.find_near_duplicates,
        jobs.judge_page_urls,
        jobs.pack_documents,
        jobs.pseudonymize_documents,
        jobs.scan_secrets,
        jobs.score_quality,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_folder, job):
    assert collect_tuples(job(spark, empty_folder)) == []
