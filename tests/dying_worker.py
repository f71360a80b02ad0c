"""Simulate a worker crash by exiting without cleanup after staging part of a run."""

import os
import sys

from tallybook import get_session
from tallybook.store import Store, Worker

EXIT_STATUS = 9


def die_while_staging(items, output: str, *_) -> None:
    items.write.parquet(f"{output}/events")
    os._exit(EXIT_STATUS)


if __name__ == "__main__":
    store, run_id, scratch = sys.argv[1:]
    spark = get_session("local[1]", {"spark.checkpoint.dir": scratch})
    Worker(Store(spark, store), die_while_staging).execute(run_id)
