"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last return the retained rows with the same schema as `docs`. See each stage's underlying
operator for how null, empty and duplicate input is handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallybook import configure
from tallybook.llm import decontamination, jaccard_join, line_dedup, packing, quality
from tallybook.llm.documents import read_corpus_table
from tallybook.llm.workspace import save
from tallybook.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a model fit on `labels`."""
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each frequently shared line from all but one document. No documents are dropped."""
    configure(spark)
    return line_dedup.drop_common_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    configure(spark)
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with `benchmark`."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    configure(spark)
    return packing.pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage reads the previous stage's output from shared storage. That intermediate output is
    cleaned up once it has been consumed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ExitStack() as pipeline_stack:
        input_stack = ExitStack()
        for name, stage in filter_stages:
            output_stack = pipeline_stack.enter_context(ExitStack())
            scratch_dir = output_stack.enter_context(scratch_folder(spark))
            docs = save(stage(spark, docs, sf_dir), name, scratch_dir)
            input_stack.close()
            input_stack = output_stack
        return save(final_stage(spark, docs, sf_dir), final_name)
