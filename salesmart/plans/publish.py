"""Write-audit-publish: release the fact table and its dimensions atomically."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from salesmart.files import VersionedFolder, get_compressed_writer
from salesmart.operators.slicing import Tables
from salesmart.quality.links import audit_star_joins
from salesmart.sources.warehouse import FACT_SALES
from salesmart.star.schema import STAR_TABLES
from salesmart.workspace import run_concurrently


class ReleaseAuditError(Exception):
    """Raised when a release fails its audit. Readers still see the previous release."""


@dataclass(frozen=True)
class Releases:
    """Versioned snapshots of the star schema under ``root``. Readers see exactly one version.

    Publishing and rolling back each create a single marker file, so both are atomic on any file
    system. A release is rejected if its fact count is below ``least_share`` of the published count.
    """

    spark: SparkSession
    root: str
    least_share: float = 0.9

    def read(self) -> Tables:
        """Return the five published tables as a snapshot unaffected by later releases."""
        return self._tables(self._folder.require_current())

    def publish(self, star_tables: Tables) -> None:
        """Stage the five tables, audit the staged data, and publish it only if the audit passes."""
        published_path = self._folder.current()

        def write_table(name: str) -> None:
            get_compressed_writer(star_tables[name]).parquet(f"{path}/{name}")

        with self._folder.new_version() as path:
            run_concurrently(self.spark, write_table, STAR_TABLES)
            candidate = self._tables(path)
            violations = _find_foreign_key_violations(candidate)
            if published_path:
                violations += self._lost_facts(candidate, self._tables(published_path))
            if violations:
                raise ReleaseAuditError("; ".join(violations))

    def roll_back(self) -> None:
        """Roll back to the previous release."""
        self._folder.roll_back()

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def _tables(self, path: str) -> Tables:
        return run_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(f"{path}/{name}"),
            STAR_TABLES,
        )

    def _lost_facts(self, candidate: Tables, published: Tables) -> list[str]:
        new_count = candidate[FACT_SALES].count()
        old_count = published[FACT_SALES].count()
        below_threshold = new_count < self.least_share * old_count
        return (
            [f"{FACT_SALES} shrank from {old_count} to {new_count} rows"]
            if below_threshold
            else []
        )


def _find_foreign_key_violations(star_tables: Tables) -> list[str]:
    violations = (
        audit_star_joins(star_tables).filter(F.col("unmatched_facts") > 0).collect()
    )
    return sorted(
        f"{row.dimension} lacks the key of {row.unmatched_facts} facts"
        for row in violations
    )
