"""Contract tests shared by all operators and pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from forgepulse.llm.decontamination import mark_contamination
from forgepulse.llm.fingerprints import with_fingerprints, with_phrases
from forgepulse.llm.language_id import fit_language_model, identify_languages
from forgepulse.llm.line_dedup import remove_repeated_lines
from forgepulse.llm.near_dedup import with_duplicate_classes
from forgepulse.llm.quality import fit_language_profiles, evaluate_quality
from forgepulse.llm.queries import (
    benchmark_overlaps,
    production_mix,
    quality_verdicts,
    shard_placements,
    url_verdicts,
)
from forgepulse.llm.sharding import assign_shards, build_uniform_tree
from forgepulse.llm.token_counts import count_tokens
from forgepulse.llm.toxicity import fit_toxicity, score_toxicity
from forgepulse.llm.url_filter import classify_urls, build_pattern_rules
from forgepulse.session import stage
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_words
from tests.support import get_physical_plan, rows

# Each callable takes the documents and the tokenizer path. Any other input tables are derived from the documents.
OPERATORS = {
    "urls": lambda docs, _: classify_urls(
        docs,
        build_pattern_rules(docs.selectExpr("lang AS pattern", "source AS verdict")),
    ),
    "toxicity": lambda docs, _: score_toxicity(
        docs, fit_toxicity(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
    "contamination": lambda docs, _: mark_contamination(
        docs, docs.withColumn("item_id", docs.doc_id)
    ),
    "language": lambda docs, _: identify_languages(
        docs, fit_language_model(docs, epochs=1)
    ),
    "quality": lambda docs, _: evaluate_quality(docs, fit_language_profiles(docs)),
    "shards": lambda docs, _: assign_shards(docs, build_uniform_tree(3)),
    "lines": lambda docs, _: remove_repeated_lines(docs),
    "tokens": count_tokens,
    "mix": lambda docs, _: production_mix(docs).documents,
    "copies": lambda docs, _: with_duplicate_classes(docs),
    "fingerprints": lambda docs, _: with_phrases(with_fingerprints(docs), level=2),
}
STAGES = dict(corpus_pipeline.STAGES)

# Potential name collisions: the operators' internal columns, and their output columns with different casing.
INTERNAL_COLUMN_NAMES = [
    *"_own_0 _kept_0 _zero _rank digest count words start turn origin owner class node".split(),
    "a.b `c",
]
OUTPUT_COLUMN_NAMES = "Host Score N_Words Kept Reason Shard Slot Removed N_Tokens Size Taken Epoch Class_Id Fingerprint".split()


@pytest.fixture(scope="module")
def awkward(spark):
    text = " ".join(random_words(0, 20))
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (20, "other"),
        (None, text),
        (None, None, None, None),
    ]
    docs = documents(spark, input_rows).withColumn(
        "url", concat(lit("http://"), "lang")
    )
    extra_columns = INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    return (
        stage(docs)
        .select("*", *map(lit, extra_columns))
        .toDF(*docs.columns, *extra_columns)
    )


def assert_columns_preserved(result, column_names):
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    actual = result.collect()
    assert actual and all(row[name] == name for row in actual for name in column_names)
    return actual


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_edge_case_rows_and_columns(
    awkward, tokenizer_file, together, name
):
    def check(operator):
        actual = assert_columns_preserved(
            OPERATORS[operator](awkward, tokenizer_file), INTERNAL_COLUMN_NAMES
        )
        assert Counter((row.doc_id, row.text) for row in actual) == Counter(
            rows(awkward, "doc_id", "text")
        )

    together(check)


@pytest.mark.parametrize("name", STAGES)
def test_stages_preserve_columns_of_edge_case_rows(
    spark, awkward, tiny, together, name
):
    def check(stage_name):
        result = STAGES[stage_name](spark, awkward, tiny)
        assert_columns_preserved(
            result,
            (
                INTERNAL_COLUMN_NAMES
                if stage_name == "sharding"
                else INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
            ),
        )
        assert stage_name == "sharding" or result.dtypes == awkward.dtypes

    together(check)


@pytest.mark.parametrize(
    "name", [*OPERATORS, *[f"{stage_name} stage" for stage_name in STAGES]]
)
def test_empty_input_returns_no_rows(spark, tokenizer_file, tiny, together, name):
    def check(case):
        docs = stage(documents(spark, []).withColumn("url", col("text")))
        stage_fn = STAGES.get(case.removesuffix(" stage"))
        assert not (
            OPERATORS[case](docs, tokenizer_file)
            if case in OPERATORS
            else stage_fn(spark, docs, tiny)
        ).collect()

    together(check)


def test_operator_conf_overrides_do_not_leak_into_session(spark):
    original_conf = spark.conf.getAll
    classes = with_duplicate_classes(
        documents(spark, [(1, "some text"), (2, "Some text")])
    )
    assert classes.sparkSession is spark and spark.conf.getAll == original_conf
    assert rows(classes, "class_id") == [(1,), (1,)]


@pytest.mark.parametrize("query", [url_verdicts, quality_verdicts, shard_placements])
def test_jvm_only_operators_avoid_python_udfs_and_cross_joins(
    spark, tiny, written_plans, query
):
    for plan in [get_physical_plan(query(spark, tiny)), *written_plans]:
        assert not any(
            keyword in plan
            for keyword in (
                "Python",
                "Arrow",
                "Pandas",
                "RDD",
                "Cartesian",
                "NestedLoop",
            )
        )


@pytest.mark.parametrize(
    "name, column",
    [("toxicity", "score"), ("language", "score"), ("tokens", "n_tokens")],
)
def test_filter_on_output_column_does_not_reevaluate_udf(
    spark, tokenizer_file, name, column
):
    result = OPERATORS[name](
        stage(documents(spark, [(1, "some text")])), tokenizer_file
    )
    assert (
        get_physical_plan(result.where(f"{column} > 0")).count("ArrowEvalPython") == 1
    )


def test_pipeline_filters_deduplicates_mixes_and_shards(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([small, str(tmp_path / "shards")])
    result = spark.read.parquet(str(tmp_path / "shards")).collect()
    verdicts = collect_by_id(quality_verdicts(spark, small))
    overlaps = collect_by_id(benchmark_overlaps(spark, small))
    doc_counts = Counter(row.doc_id for row in result)
    assert all(
        verdicts[doc_id].kept and not overlaps[doc_id].contaminated
        for doc_id in doc_counts
    )
    assert len({row.text for row in result}) == len(doc_counts) > len(verdicts) / 2
    assert set(doc_counts.values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in result}) == len(result)
