"""Incrementally maintain a ledger's exceptions so its publish readiness is known after every load.

Each rule is scoped to the events of one subject: an identity, claim, order, payment or SKU. A load
therefore only changes the findings of the subjects it affects. Each check below returns those
changes as (code, event_id, line, sign), which are summed to produce the load's exception history.
"""

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import InvalidRequest
from tallybook.event_format import CAPTURE, EVENT_KEY, ORDER, REFUND, SHIPMENT
from tallybook.functions import case, exprs, money
from tallybook.jobs.balances import StockTables
from tallybook.jobs.changes import adjusted, sync_accepted_events
from tallybook.jobs.incremental import Ledger
from tallybook.operators import exceptions, identity, products
from tallybook.operators import relationships as rules
from tallybook.operators.content import filter_valid
from tallybook.operators.skew import lookup_join
from tallybook.operators.unions import union_all
from tallybook.session import run_concurrently
from tallybook.sources.scratch import checkpoint, staged
from tallybook.sources.versioned import AppendTable, KeyedTable


class _Subject(NamedTuple):
    """A SQL expression for an event's subject key (null if none) and the rules to apply to it."""

    key: str
    rules: tuple[Callable, ...]
    own_findings: str = "true"


_SUBJECTS = {
    "claim": _Subject(
        f"concat(event_type, ' ', {rules.ENTITY_KEY})", (rules.contested,)
    ),
    "order": _Subject(
        case(
            "event_type",
            {ORDER: "entity_id", CAPTURE: "order_id", SHIPMENT: "order_id"},
        ),
        (rules.missing_prerequisites, rules.over_shipments),
    ),
    "payment": _Subject(
        case("event_type", {CAPTURE: "entity_id", REFUND: "payment_id"}),
        (
            rules.missing_prerequisites,
            rules.refund_order_mismatches,
            rules.over_refunds,
        ),
        # A capture's order reference is validated under the order subject, not here.
        own_findings="code <> 'missing_order'",
    ),
}
_SUBJECT = ("kind", "subject")
_RULE_COLUMNS = (
    "line",
    "event_type",
    "entity_id",
    "occurred_at",
    "sku",
    # Detecting competing claims does not require the payload columns.
    *(
        f"if(kind = 'claim', NULL, {name}) AS {name}"
        for name in ("order_id", "payment_id", "amount_cents", "lines")
    ),
)
# Key columns cannot be null, so `place` is the line number as a string, or empty for SKU findings.
_FINDING = ["code", "event_id", "place"]
_LINE = "bigint(nullif(place, '')) AS line"
# Effective timestamp of a SKU's first product version, after and before the load.
_LISTED = ("listed_at", "was_listed_at")
# SKU-level violation predicates on the SKU summary. `lowest_balance` is null without movements.
_SKU_VIOLATIONS = {
    "negative_stock": "lowest_balance < 0",
    "missing_product": "lowest_balance IS NOT NULL AND listed_at IS NULL AND order_lines = 0",
}


class AuditedLedger(Ledger):
    """Extends `Ledger` with open exceptions, their `history`, and publish `readiness` per load.

    The history has one row per load and finding whose occurrence count changed in that load.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.deliveries = KeyedTable(
            spark, f"{location}/deliveries", [*EVENT_KEY, "line"], EVENT_KEY
        )
        self.subjects = KeyedTable(
            spark, f"{location}/subjects", [*_SUBJECT, *EVENT_KEY], _SUBJECT
        )
        self.ordered = KeyedTable(
            spark, f"{location}/ordered", ["sku", *EVENT_KEY], ["sku"]
        )
        self.stock = StockTables(spark, location)
        self.skus = KeyedTable(spark, f"{location}/skus", ["sku"])
        self.findings = KeyedTable(spark, f"{location}/exceptions", _FINDING)
        self.history = AppendTable(spark, f"{location}/exception_history")
        self.readiness = AppendTable(spark, f"{location}/readiness")

    def open_exceptions(self) -> DataFrame:
        """Return the findings a full rebuild would produce, with duplicates counted in `occurrences`."""
        return self.findings.read().selectExpr(
            "code",
            f"{exceptions.SEVERITY} AS severity",
            "event_id",
            _LINE,
            "occurrences",
        )

    def apply_load(self, load_no: int, items: DataFrame) -> None:
        if self.deliveries.last_version() < self.identities.last_version():
            raise InvalidRequest("a ledger must be audited from its first load on")
        super().apply_load(load_no, items)

    def _absorb(self, load_no: int, decoded: DataFrame) -> None:
        self.deliveries.commit(
            load_no, filter_valid(decoded).select(*EVENT_KEY, "line")
        )
        super()._absorb(load_no, decoded)

    def _last_finished(self) -> int:
        return self.readiness.last_version()

    def _restate(self, version: int, changes: DataFrame) -> None:
        restate_ledger = super()._restate

        def restate_and_check_skus() -> DataFrame:
            run_concurrently(
                self.spark,
                lambda: restate_ledger(version, changes),
                lambda: self.stock.restate(changes, version),
            )
            return self._check_skus(version, changes)

        finding_changes = run_concurrently(
            self.spark,
            restate_and_check_skus,
            lambda: self._check_events(version, changes),
        )
        self._record(
            version,
            union_all(self._check_deliveries(version, changes), *finding_changes),
        )

    def _check_deliveries(self, version: int, changes: DataFrame) -> DataFrame:
        """Return findings for newly invalid or conflicting deliveries.

        The quarantine is append-only. A new conflict also flags the identity's earlier deliveries.
        """
        conflicts = self.identities.written_in(version).filter("conflict")
        retracted_keys = identity.conflicting(changes, conflicts).select(*EVENT_KEY)
        conflicting = union_all(
            self.deliveries.read(retracted_keys, before=version + 1),
            identity.conflicting(self.deliveries.written_in(version), conflicts),
        )
        return union_all(
            self.quarantine.written_in(version),
            conflicting.distinct().selectExpr("*", "'identity_conflict' AS code"),
        ).selectExpr("code", "event_id", "line", "1 AS sign")

    def _check_events(self, version: int, changes: DataFrame) -> DataFrame:
        """Evaluate the rules for affected claims, orders and payments, before and after the load."""
        stack_args = ", ".join(
            f"'{kind}', {subject.key}" for kind, subject in _SUBJECTS.items()
        )
        subject_changes = changes.selectExpr(
            "*", f"stack({len(_SUBJECTS)}, {stack_args}) AS (kind, subject)"
        )
        subject_changes = subject_changes.filter("subject IS NOT NULL")
        sync_accepted_events(self.subjects, version, subject_changes, _RULE_COLUMNS)
        incoming = self.subjects.written_in(version)
        if not self.subjects.has_before(version):
            return _evaluate_rules({1: incoming})

        # Read the existing events once and reuse them for the before and after snapshots.
        existing = self.subjects.read(subject_changes.select(*_SUBJECT), before=version)
        retracted = changes.filter("sign < 0").selectExpr(*EVENT_KEY, "true AS gone")
        with staged(
            lookup_join(existing, retracted, EVENT_KEY, "left"), "subjects"
        ) as previous:
            return _evaluate_rules(
                {1: union_all(previous.filter("gone IS NULL"), incoming), -1: previous}
            )

    def _check_skus(self, version: int, changes: DataFrame) -> DataFrame:
        """Validate affected SKUs using their stored summaries. Restate catalog and stock first."""
        sku_references = products.sku_mentions(changes, ["sign"])
        line_counts = sku_references.selectExpr(
            "*", f"bigint(event_type = '{ORDER}') AS order_lines"
        )
        product_versions = self.catalog.read(sku_references.select("sku")).groupBy(
            "sku"
        )
        balances = self.stock.balances.read(sku_references.select("sku"))
        self.skus.commit(
            version,
            adjusted(self.skus, version, line_counts, ["order_lines"])
            .join(
                product_versions.agg(*exprs("min(occurred_at) AS listed_at")),
                "sku",
                "left",
            )
            .join(balances.select("sku", "lowest_balance"), "sku", "left"),
        )
        current = self.skus.written_in(version)
        previous = checkpoint(self.skus.superseded_by(version, current))
        sku_changes = union_all(
            current.selectExpr("*", "1 AS sign"), previous.selectExpr("*", "-1 AS sign")
        )
        finding_changes = (
            sku_changes.filter(predicate).selectExpr(
                f"'{code}' AS code", "sku AS event_id", "sign"
            )
            for code, predicate in _SKU_VIOLATIONS.items()
        )
        listing_times = current.join(
            previous.selectExpr("sku", "listed_at AS was_listed_at"), "sku", "left"
        )
        return union_all(
            *finding_changes, self._check_order_lines(version, changes, listing_times)
        )

    def _check_order_lines(
        self, version: int, changes: DataFrame, listing_times: DataFrame
    ) -> DataFrame:
        """Return signed changes to the `missing_product` findings on order lines.

        Inserted and retracted lines are checked against the old catalog, then catalog changes are
        applied. A SKU's earlier lines are thus reread only if its first version's timestamp changed.
        """
        lines = identity.filter_by_type(changes, ORDER).selectExpr(
            "sign", *EVENT_KEY, "line", "occurred_at", "explode(lines.sku) AS sku"
        )
        sync_accepted_events(self.ordered, version, lines, ["line", "occurred_at"])
        changed_skus = listing_times.filter(
            "listed_at IS DISTINCT FROM was_listed_at"
        ).select("sku")
        is_unlisted, was_unlisted = (
            f"int(nvl(occurred_at < {column}, true))" for column in _LISTED
        )
        affected_lines = union_all(lines, self.ordered.read(changed_skus))
        return lookup_join(
            affected_lines, listing_times.select("sku", *_LISTED), ["sku"], "inner"
        ).selectExpr(
            "'missing_product' AS code",
            "event_id",
            "line",
            f"if(sign IS NULL, {is_unlisted} - {was_unlisted}, sign * {was_unlisted}) AS sign",
        )

    def _record(self, version: int, finding_changes: DataFrame) -> None:
        """Append the load's history, then update the open exceptions and publish readiness."""
        place_expr = "nvl(string(line), '') AS place"
        deltas = checkpoint(
            finding_changes.filter("sign <> 0")
            .groupBy(*exprs("code", "event_id", place_expr))
            .agg(*exprs("sum(sign) AS occurrences"))
            .filter("occurrences <> 0")
        )
        existing = self.findings.superseded_by(version, deltas)
        counts = deltas.join(
            existing.withColumnRenamed("occurrences", "known"), _FINDING, "left"
        )
        self.history.commit(
            version,
            counts.selectExpr(
                f"{version}L AS load_no",
                "code",
                f"{exceptions.SEVERITY} AS severity",
                "event_id",
                _LINE,
                "nvl(known, 0) AS before_count",
                "before_count + occurrences AS after_count",
            ),
        )
        history = self.history.written_in(version)
        updated_findings = history.selectExpr(
            "code", "event_id", place_expr, "after_count AS occurrences"
        )
        self.findings.commit(version, updated_findings, delete_when="occurrences = 0")

        net_counts = history.selectExpr("after_count - before_count AS exception_count")
        if (previous_version := self._last_finished()) >= 0:
            net_counts = union_all(
                net_counts, self.readiness.written_in(previous_version)
            )
        total = net_counts.selectExpr(
            f"{version}L AS load_no", *money.sums("exception_count")
        )
        self.readiness.commit(
            version, total.selectExpr("*", "exception_count = 0 AS can_publish")
        )


def _evaluate_rules(snapshots_by_sign: dict[int, DataFrame]) -> DataFrame:
    """Evaluate the subject rules on each snapshot of stored events, tagging findings with its sign."""

    def evaluate(kind: str, sign: int) -> DataFrame:
        subject = _SUBJECTS[kind]
        events = snapshots_by_sign[sign].filter(f"kind = '{kind}'")
        findings = exceptions.find_event_exceptions(events, subject.rules).filter(
            subject.own_findings
        )
        return findings.selectExpr("code", "event_id", "line", f"{sign} AS sign")

    return checkpoint(
        union_all(*(evaluate(*args) for args in product(_SUBJECTS, snapshots_by_sign)))
    )
