"""Replay stored tables through a streaming job, for backfills or testing."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallybook.session import run_concurrently
from tallybook.sources.files import Folder
from tallybook.sources.parquet import write_table
from tallybook.streaming.job import StreamJob


def replay_stream(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    combine: Callable[[dict[str, DataFrame]], DataFrame],
    num_batches: int = 3,
    dealt_by: str = "line",
) -> DataFrame:
    """Replay the tables as file streams and return the job's final result.

    Rows are hash-partitioned into batches on `dealt_by`, so they arrive out of order. The job
    stops after each batch and resumes from its checkpoint. `combine` merges the per-table streams
    into the job's input.
    """
    spark = job.spark
    landing_dir = Folder(job.spark, f"{job.location}/inbox")

    def stage_batch(name: str, batch_index: int) -> None:
        batch_df = tables[name].filter(
            f"pmod(xxhash64({dealt_by}), {num_batches}) = {batch_index}"
        )
        write_table(batch_df, landing_dir.path(f"waiting/{name}/{batch_index}"))

    run_concurrently(
        spark,
        *(partial(stage_batch, name, i) for name in tables for i in range(num_batches)),
    )
    for batch_index in range(num_batches):
        for name in tables:
            landing_dir.move(f"waiting/{name}/{batch_index}", f"{name}/{batch_index}")
        streams = {
            name: spark.readStream.schema(table.schema).parquet(
                landing_dir.path(f"{name}/*")
            )
            for name, table in tables.items()
        }
        job.start(combine(streams)).awaitTermination()
    return job.result()
