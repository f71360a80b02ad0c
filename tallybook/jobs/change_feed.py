"""Write a change feed between a candidate report and the published history.

Each batch is validated in isolation, so it can pass its checks even if it drops or modifies events
that consumers have already seen. Only a diff against the previous publication detects this.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallybook.errors import InvalidRequest
from tallybook.jobs.report import Report
from tallybook.operators.reconciliation import diff_events
from tallybook.sources.files import Folder
from tallybook.sources.parquet import rebalance_for_write, write_table

HEADER_FILE = "comparison.json"


class ChangeFeed(NamedTuple):
    """The stored `changes` and a `header` with the run ID and fingerprint of both reports."""

    header: dict
    changes: DataFrame


def write_change_feed(
    base: Report | None, candidate: Report, output: str
) -> ChangeFeed:
    """Diff the stored events of two reports and write the result to the new folder `output`.

    Without a base, every event counts as added. The header is written last, even for an empty diff.
    """
    folder = Folder(candidate.spark, output)
    if folder.count("*"):
        raise InvalidRequest(f"the output folder {output} is not empty")
    candidate_events = candidate.table("events")
    changes = diff_events(
        base.table("events") if base else candidate_events.limit(0), candidate_events
    )
    stored = write_table(rebalance_for_write(changes), folder.path("changes"))
    summaries = {"before": base.figures() if base else {}, "after": candidate.figures()}
    header = {
        f"{side}_{name}": summary.get(name)
        for side, summary in summaries.items()
        for name in ("run_id", "fingerprint")
    }
    folder.create_text(HEADER_FILE, json.dumps(header))
    return ChangeFeed(header, stored)
