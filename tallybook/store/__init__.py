"""Write-audit-publish store: batches become immutable snapshots exposed through a single pointer.

    raw/<checksum>/      submitted inputs, deduplicated by content
    staging/<run>/       candidate snapshot, left here if the run is blocked or incomplete
    snapshots/<run>/     finalized snapshot with its manifest
    runs/<run>/          the run's state history
    head/                active run pointer and writer lock

Requires a file system with atomic renames, such as HDFS or a local disk.
"""

from tallybook.store.client import Store
from tallybook.store.run import Run
from tallybook.store.worker import Worker, run_batches

__all__ = ["Run", "Store", "Worker", "run_batches"]
