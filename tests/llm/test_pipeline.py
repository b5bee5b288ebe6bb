import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.mixing import compute_capped_weights, mix_sources
from tillbook.sources.scratch import staged

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(1000, 30)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    clean_rows = [
        (n, generate_text(n, 600), "en", f"s{max(n % 20 - 10, 0)}", 0)
        for n in range(200)
    ]
    bad_rows = [
        (300, "Too short."),
        (301, " | ".join(generate_text(301, 200).split())),
        (302, f"Home | News | Contact\n{clean_rows[11][1]}"),
        (303, clean_rows[12][1].upper().replace("ÑÉ", "ñé")),
        (304, f"{generate_text(304, 100)} {ITEM}"),
    ]
    df = table(
        spark,
        [*clean_rows, *((*row, None, "s1", None) for row in bad_rows)],
        DOCUMENTS_SCHEMA,
    )
    columns = df.columns
    ids = {row.doc_id for row in df.collect()}
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = staged(stage(spark, df, folder))
        remaining_ids = {row.doc_id for row in df.collect()}
        removed_ids.append(ids - remaining_ids)
        ids = remaining_ids

    assert removed_ids[:3] == [{300, 301}, {302, 303}, {304}] and not removed_ids[4]
    removed_dominant_ids = {n for n in removed_ids[3] if n % 20 <= 10}
    # With 90 documents from other sources, a 15% cap retains about 16 of the dominant source's 110.
    assert (
        len(removed_dominant_ids) in (93, 94, 95)
        and removed_ids[3] == removed_dominant_ids
    )


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, side_by_side, name
):
    def check(name):
        rows = [(*row, None, None, None) for row in edge_case_documents()]
        expected = {
            "quality_rules": [9005, 8999, 8999, 8998, 8998, None],
            "simhash_near_dedup": [9000, 9003, 9004, 9005, 8999, 8998, 8998, None],
        }.get(name, [row[0] for row in rows])
        result_df = STAGES[name](spark, table(spark, rows, DOCUMENTS_SCHEMA), folder)
        assert to_multiset(result_df.select("doc_id")) == to_multiset(
            [n] for n in expected
        )
        assert not STAGES[name](
            spark, table(spark, [], DOCUMENTS_SCHEMA), folder
        ).collect()

    side_by_side(check)


def test_run_produces_contiguous_token_offsets_on_sample(spark, sample):
    rows = sorted(corpus_pipeline.run(spark, sample).collect())
    assert len(rows) > 50 and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_run_writes_mixing_schedule(spark, folder, tmp_path):
    rows = [
        (n, generate_text(n, 300), "en", f"s{max(n % 20 - 10, 0)}", 0)
        for n in range(60)
    ]
    df = table(spark, [*rows, (300, "Too short.", "en", "s1", 0)], DOCUMENTS_SCHEMA)
    df.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder, str(tmp_path))

    schedule_df = spark.read.parquet(f"{tmp_path}/schedule")
    assert schedule_df.columns == ["doc_id", "slot", "start"]
    assert to_multiset(schedule_df.select("doc_id")) == to_multiset(
        result_df.select("doc_id")
    )
    clean_df = table(spark, rows, DOCUMENTS_SCHEMA)
    mixed_ids = [
        row.doc_id
        for row in mix_sources(clean_df, compute_capped_weights(clean_df)).collect()
    ]
    assert [
        row.doc_id for row in schedule_df.orderBy("slot", "start").collect()
    ] == mixed_ids
    assert mixed_ids != sorted(mixed_ids)


def test_mixing_fails_without_writing_schedule_when_output_exists(
    spark, folder, tmp_path
):
    (tmp_path / "documents").mkdir()
    with pytest.raises(FileExistsError):
        STAGES["source_mixing"](
            spark, table(spark, [], DOCUMENTS_SCHEMA), folder, str(tmp_path)
        )
    assert not (tmp_path / "schedule").exists()
