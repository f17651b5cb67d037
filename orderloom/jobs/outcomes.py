"""Job results and outcome metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import percentage
from orderloom.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The result of a job: the updated `store`, one `outcome` row per input, and the `counts` per outcome."""

    title: str
    store: Store
    outcomes: DataFrame
    counts: Mapping[str, int]

    def count(self, *outcomes: str) -> int:
        """Return the number of inputs with any of the given outcomes."""
        return sum(self.counts.get(outcome, 0) for outcome in outcomes)

    def share(self, *outcomes: str) -> Decimal | None:
        """Return the percentage of inputs with any of `outcomes`, to two decimals, or None if there were no inputs."""
        total = sum(self.counts.values())
        if not total:
            return None
        return (Decimal(100 * self.count(*outcomes)) / total).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    def __str__(self) -> str:
        parts = (
            f"{outcome} {count} ({self.share(outcome)}%)"
            for outcome, count in sorted(self.counts.items())
        )
        return f"{self.title}: {', '.join(parts) or 'nothing to do'}; store version {self.store.version}"


def finish_job(title: str, store: Store, outcomes: DataFrame) -> JobResult:
    """Count rows per outcome, then log and return the result. There are few distinct outcomes to collect."""
    result = JobResult(
        title, store, outcomes, dict(outcomes.groupBy("outcome").count().collect())
    )
    log.info("%s", result)
    return result


def summarize_outcomes(
    outcomes: DataFrame, possible_outcomes: Sequence[str]
) -> DataFrame:
    """Return the `row_count` and `pct` for each of `possible_outcomes`, including those that did not occur."""

    def build_summary(outcome: str) -> Column:
        row_count = F.count_if(F.col("outcome") == outcome)
        pct = percentage(row_count, F.count("*"))
        return F.struct(
            F.lit(outcome).alias("outcome"),
            row_count.alias("row_count"),
            pct.alias("pct"),
        )

    return outcomes.agg(
        F.array(*map(build_summary, possible_outcomes)).alias("shares")
    ).select(F.inline("shares"))
