"""Quality gate from raw to processed: validate the data contract, then publish or reject."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from thumbscope.plans.cleaning import clean_games, clean_reviews
from thumbscope.plans.contract import violations_by_column, contract_findings
from thumbscope.plans.pages import SAMPLE_CAP
from thumbscope.runtime import run_concurrently, staging
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import Processed, read_review_id_index, write_processed

log = logging.getLogger(__name__)


def _describe_violation(breach: Row) -> str:
    verb = "failed" if breach.severity == "hard" else "warned of"
    location = ".".join(filter(None, (breach.table_name, breach.column_name)))
    examples = f", such as {' and '.join(breach.examples)}" if breach.examples else ""
    return f"{verb} {breach.rule_name} in {location} ({breach.n_failed}{examples})"


@dataclass(frozen=True)
class ContractResult:
    """Violations, one row per rule, table and column, with a count and sample keys or values."""

    breaches: list[Row]

    def _counts(self, severity: str) -> dict[str, int]:
        counts: dict[str, int] = {}
        for violation in self.breaches:
            if violation.severity == severity:
                counts[violation.rule_name] = (
                    counts.get(violation.rule_name, 0) + violation.n_failed
                )
        return counts

    @property
    def failures(self) -> dict[str, int]:
        """The violation count for each failed hard rule."""
        return self._counts("hard")

    @property
    def warnings(self) -> dict[str, int]:
        """The violation count for each failed soft rule."""
        return self._counts("soft")

    def __str__(self) -> str:
        return (
            "; ".join(sorted(map(_describe_violation, self.breaches)))
            or "every rule holds"
        )


class ContractViolation(Exception):
    """Raised when a hard rule fails and nothing is published. ``result`` holds all violations."""

    def __init__(self, result: ContractResult):
        super().__init__(str(result))
        self.result = result


@dataclass(frozen=True)
class Gate:
    """Data contract settings and the audit store that receives each check's ``contract_findings``."""

    audit: TableStore
    cap: int = SAMPLE_CAP
    as_of: datetime | None = None
    table_names: tuple[str, str] = Processed._fields

    def check(
        self, tables: Processed, review_ids: DataFrame | None = None
    ) -> ContractResult:
        """Run all checks and persist the findings. Raise ContractViolation if a hard rule fails.

        ``review_ids`` is the id index of the reviews in ``tables``, if one exists.
        """
        findings = contract_findings(
            *tables, self.cap, self.as_of, self.table_names, review_ids
        )
        stored_findings = self.audit.write({"contract_findings": findings})[
            "contract_findings"
        ]
        result = ContractResult(violations_by_column(stored_findings).collect())
        log.info("data contract: %s", result)
        if result.failures:
            raise ContractViolation(result)
        return result


def promote(
    tables: Processed, processed_store: TableStore, quality_gate: Gate
) -> ContractResult:
    """Publish ``tables`` unless they violate a hard rule. Warnings do not block publishing.

    Uses write-audit-publish: tables are written once to an uncommitted run and validated there,
    so the published rows are exactly the validated rows. A rejected run is deleted.
    """
    with processed_store.new_run() as run:
        staged_tables = write_processed(run, tables)
        return quality_gate.check(staged_tables, read_review_id_index(run).keys)


def run_clean(
    lines: DataFrame, docs: DataFrame, processed_store: TableStore, quality_gate: Gate
) -> ContractResult:
    """Clean and promote raw lines and documents, quarantining malformed ones in the audit store.

    Each raw file is read and parsed only once.
    """
    spark = lines.sparkSession
    with staging(spark, "clean") as stage:
        reviews, games = run_concurrently(
            spark, lambda: clean_reviews(lines, stage), lambda: clean_games(docs)
        )
        quarantine_tables = {
            "unreadable_lines": reviews.unreadable,
            "unreadable_docs": games.unreadable,
        }
        quality_gate.audit.write(quarantine_tables)
        return promote(
            Processed(reviews.table, games.table), processed_store, quality_gate
        )
