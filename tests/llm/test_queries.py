"""Test the corpus queries against reference SQL and on empty tables, and the pipeline end to end."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybook.llm import queries, sql
from tallybook.llm.documents import read_corpus_table
from tallybook.sources.parquet import create_local_dataframe
from tallybook.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, prose
from tests.llm.test_tokens import crc, encode_text

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_tables) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(table_path(sample_tables, name))
        pq.write_table(schema.empty_table(), table_path(corpus_dir, name))
    return corpus_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, "deduplicated_lines"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.benchmark_contamination, "benchmark_contamination"),
        (queries.quality_verdicts, "quality_counts"),
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    expected = corpus.run_sql(sql.get_query(statement), sample_tables)
    assert_same_rows(query(spark, sample_tables), expected)


def test_language_model_scores_match_sql_and_beat_add_one_baseline(
    spark, sample_tables
):
    holdout_df = read_corpus_table(spark, sample_tables, "documents").where(
        queries.HOLDOUT_PREDICATE
    )
    statement = sql.get_query("add_one_scores")
    expected = corpus.run_sql(
        statement, sample_tables, held_out=holdout_df.select("doc_id").toArrow()
    )
    actual = (
        queries.language_model_scores(spark, sample_tables).toArrow().sort_by("doc_id")
    )
    for column, values in expected.sort_by("doc_id").to_pydict().items():
        assert actual[column].to_pylist() == pytest.approx(values, rel=1e-9)
    holdout_scores = actual.filter(actual["held_out"]).to_pandas()
    assert holdout_scores.score.sum() > holdout_scores.base_score.sum()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer, question = prose(900, 12), prose(901, 20)
    clean_texts = {n: prose(n, 150) for n in range(60)}
    noisy_texts = {n: prose(n, 150).replace(" ", "### ") for n in range(100, 140)}
    rows = [
        *(
            (n, f"{text}\n{footer}" if n < 10 else text)
            for n, text in clean_texts.items()
        ),
        *noisy_texts.items(),
        (20, clean_texts[20]),
        (200, apply_random_edits(clean_texts[30], 100, 1)),
        (201, f"{prose(201, 150)} {question}"),
        (202, "too short"),
        (203, None),
        (None, clean_texts[40]),
    ]
    labels = [(n, int(n in clean_texts)) for n in [*clean_texts, *noisy_texts] if n % 4]
    for name, df in {
        "documents": corpus.make_documents(spark, rows),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, question)], "item_id bigint, text string"
        ),
    }.items():
        df.write.parquet(table_path(tmp_path, name))

    clean_texts[9] += f"\n{footer}"
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids_crc32")
    assert sorted(map(tuple, packed_df.collect())) == [
        (n, crc(encode_text(clean_texts[n]))) for n in clean_texts
    ]
