"""Table inserts with row-level retries and a dead-letter table."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import MILLISECOND
from sluiceway.session import default_settings
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.tables import FolderTable

RetryPolicy = Callable[[Column], Column]

# Errors that retrying cannot resolve.
PERMANENT_ERRORS = ["invalid", "invalidQuery", "notImplemented"]
POLICIES: dict[str, RetryPolicy] = {
    "never": lambda error: F.lit(False),
    "always": lambda error: F.lit(True),
    "transient": lambda error: ~error.isin(PERMANENT_ERRORS),
}
# Allow more concurrent file writers than there are outcomes; otherwise each task sorts all its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class RetryingInsert:
    """Appends accepted rows to ``table`` and rows with non-retryable errors to the dead-letter table ``failed``.

    ``answer(attempt)`` returns each row's error for that attempt (1-based), or null on success. ``policy``, a policy
    name or custom callable, decides whether an error is retryable. Both tables gain ``attempts`` and ``last_error``.
    """

    table: str
    failed: str
    answer: Callable[[int], Column]
    policy: RetryPolicy | str = "transient"
    max_retries: int = 5
    first_pause: timedelta = 200 * MILLISECOND

    def __call__(self, rows: DataFrame, load_name: str) -> None:
        """Insert a named load idempotently, retrying only the rows with retryable errors.

        Retries use exponential backoff. If any row needs more than ``max_retries``, the whole load fails. Each
        attempt's output is partitioned by outcome, so the next attempt and each table read only the rows they need.
        """
        spark = rows.sparkSession
        policy = POLICIES[self.policy] if isinstance(self.policy, str) else self.policy
        error = F.col("_error")
        outcome = (
            F.when(error.isNull(), "accepted")
            .when(policy(error).eqNullSafe(True), "retried")
            .otherwise("failed")
        )
        pending_df = rows.withColumn("last_error", F.lit(None).cast("string"))
        paths_by_outcome = defaultdict(list)
        with SharedPath(spark, self.table).staging() as staging_path:
            for attempt in range(1, self.max_retries + 2):
                attempt_df = pending_df.withColumns(
                    {"attempts": F.lit(attempt), "_error": self.answer(attempt)}
                )
                attempt_df = attempt_df.withColumn(
                    "last_error", F.coalesce("_error", "last_error")
                )
                attempt_path = staging_path / f"answers/{attempt}"
                with default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
                    attempt_df.withColumn("_outcome", outcome).write.parquet(
                        str(attempt_path), partitionBy="_outcome"
                    )
                for outcome_name in ("accepted", "retried", "failed"):
                    if (
                        partition_path := attempt_path / f"_outcome={outcome_name}"
                    ).exists():
                        paths_by_outcome[outcome_name].append(str(partition_path))
                if len(paths_by_outcome["retried"]) < attempt:
                    break
                if attempt > self.max_retries:
                    raise RuntimeError(
                        f"rows are still refused after {self.max_retries} retries"
                    )
                pending_df = spark.read.schema(attempt_df.schema).parquet(
                    paths_by_outcome["retried"][-1]
                )
                time.sleep(self.first_pause.total_seconds() * 2 ** (attempt - 1))
            for table, outcome_name in (
                (self.table, "accepted"),
                (self.failed, "failed"),
            ):
                outcome_df = spark.read.schema(attempt_df.schema).parquet(
                    *paths_by_outcome[outcome_name]
                )
                FolderTable(spark, table).append_once(
                    outcome_df.drop("_error"), load_name
                )
