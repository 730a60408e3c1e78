"""A timetable for model requests that keeps a shared quota, however many workers send them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.operators.rationale import TOKENS_PER_REQUEST

MINUTES_A_DAY = 1440


@dataclass(frozen=True)
class ModelQuota:
    """What a model accepts; a limit may be reached, not exceeded."""

    tokens_per_minute: int = 30_000
    tokens_per_day: int = 500_000
    requests_per_day: int = 1_000

    def requests(self, tokens: int) -> tuple[int, int]:
        """How many requests of ``tokens`` each fit into a minute and into a day."""
        minute = self.tokens_per_minute // tokens
        day = min(self.tokens_per_day // tokens, self.requests_per_day, MINUTES_A_DAY * minute)
        if day < 1:
            raise ValueError(f"a request of {tokens} tokens exceeds the quota {self}")
        return minute, day


def rationale_run_schedule(queue: DataFrame, quota: ModelQuota = ModelQuota(), tokens: int = TOKENS_PER_REQUEST) -> DataFrame:
    """The day and minute (both from 1) at which each queued anomaly's request is sent, riskiest first.

    All requests are estimated alike, so a request's place follows from its rank alone: no worker needs to know the others.
    """
    minute, day = quota.requests(tokens)
    place = F.col("queue_rank").cast("long") - 1
    return queue.select("queue_rank", "fund_id", "price_date", "risk_score", F.lit(tokens).cast("long").alias("est_tokens"),
                        (F.floor(place / day) + 1).cast("int").alias("run_day"), (F.floor(place % day / minute) + 1).cast("int").alias("run_minute"))
