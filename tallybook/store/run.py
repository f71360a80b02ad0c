"""Run state and identifiers. A run is a single attempt to publish an archived input batch."""

import hashlib
from dataclasses import dataclass, field
from datetime import datetime, timezone

from tallybook.errors import InvalidRequest, RunFailed
from tallybook.operators.runs import MAX_KEY_LENGTH, MIN_KEY_LENGTH, RUN_ID_LENGTH

# The only supported fault injection: fail just before the active snapshot pointer is updated.
FAIL_BEFORE_PUBLISH = "before_publish"


def now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")


def run_id_for(request_key: str) -> str:
    """Derive a deterministic run ID from a request key. The run need not exist yet."""
    if not MIN_KEY_LENGTH <= len(request_key) <= MAX_KEY_LENGTH:
        raise InvalidRequest(
            f"a request key has {MIN_KEY_LENGTH} to {MAX_KEY_LENGTH} characters"
        )
    return hashlib.sha256(request_key.encode()).hexdigest()[:RUN_ID_LENGTH]


def batch_key(name: str, attempt: str = "first") -> str:
    """Build a request key of valid length from a batch name of any length."""
    return f"{attempt}-{hashlib.sha256(name.encode()).hexdigest()}"


@dataclass(frozen=True)
class Run:
    """Run state. Status transitions: queued -> running -> published/blocked/failed/cancelled."""

    run_id: str
    request_key: str
    scenario: str
    raw_hash: str
    input_count: int
    numbering: str | None = None
    fault: str | None = None
    parent_id: str | None = None
    status: str = "queued"
    created_at: str = field(default_factory=now)
    updated_at: str = field(default_factory=now)
    cancel_requested: bool = False
    elapsed_ms: float | None = None
    error: str | None = None
    steps: list[dict] = field(default_factory=list)

    @property
    def request(self) -> tuple:
        """The request parameters that must match when a request key is reused."""
        return self.raw_hash, self.scenario, self.fault, self.parent_id

    @property
    def last_step(self) -> str | None:
        return self.steps[-1]["name"] if self.steps else None

    def unless_failed(self) -> "Run":
        """Return this run, or raise `RunFailed` so a failure is not mistaken for empty output."""
        if self.status == "failed":
            raise RunFailed(
                f"run {self.run_id} of {self.scenario!r} failed: {self.error}"
            )
        return self
