"""A rationale run over stored tables, resumable across runs.

Each run queues the escalated anomalies that still have no rationale, asks
the model (or replays stored answers), appends every attempt to the stored
``rationale_attempts`` table with its attempt number, resolves all attempts
of each anomaly, and writes finished rationales onto the anomaly rows.
Anomalies whose attempts all failed stay queued, so the next run retries
them; finished ones are never asked again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.operators import rationale
from navsentry.plans import pipeline
from navsentry.plans.store import TableStore
from navsentry.schemas import MODEL_RESPONSES

KEY = ["fund_id", "price_date"]

Answerer = Callable[[DataFrame], DataFrame]


def model_answerer(complete: rationale.Completion, partitions: int = 4) -> Answerer:
    """Answer prompts by calling ``complete(system_prompt, prompt)`` for each."""
    return lambda prompts: rationale.batch_completion(prompts, complete, partitions)


def replay_answerer(responses: DataFrame, store: TableStore | None = None) -> Answerer:
    """Answer prompts with stored responses: each anomaly's next one after the attempts in ``store``."""
    def answer(prompts: DataFrame) -> DataFrame:
        asked = None if store is None else (
            store.read("rationale_attempts").groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))
        return rationale.replayed_completions(prompts, responses, asked)
    return answer


def queued_prompts(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The current queue and its prompts, from the stored anomalies, funds and panel."""
    queue = rationale.escalation_queue(store.read("fact_anomalies"), store.read("dim_fund"))
    context = rationale.asof_context(store.read("fact_nav_pricing"), queue)
    return queue, rationale.prompt_build(queue, context)


def run_rationales(store: TableStore, answer: Answerer) -> DataFrame:
    """One rationale run; returns the queued anomalies of this run with their outcome."""
    store.create("rationale_attempts", MODEL_RESPONSES)
    queue, prompts = queued_prompts(store)
    queue = store.materialize(queue)
    answers = store.materialize(answer(prompts))
    previous = (store.read("rationale_attempts").groupBy(*KEY)
                .agg(F.max("attempt").alias("_done")))
    attempt_no = F.coalesce(F.col("_done"), F.lit(0)) + F.lit(1)
    attempts = (answers.join(previous, KEY, "left")
                .select(F.xxhash64(*KEY, attempt_no.cast("int")).alias("response_id"), *KEY,
                        attempt_no.cast("int").alias("attempt"),
                        F.coalesce("requested_at", F.localtimestamp().cast("timestamp_ntz"))
                        .alias("requested_at"),
                        "response_text", "error_message"))
    # An attempt already stored (same anomaly and number) is not written twice.
    store.insert_new("rationale_attempts", attempts, [*KEY, "attempt"])
    outcomes = store.materialize(rationale.rationale_apply(store.read("rationale_attempts")))
    pipeline.apply_rationales(store, outcomes)
    return (queue.join(outcomes.select(*KEY, "status", "llm_rationale", "llm_confidence",
                                       "attempts_used"), KEY, "left")
            .withColumn("status", F.coalesce("status", F.lit("pending"))))


__all__ = ["model_answerer", "replay_answerer", "queued_prompts", "run_rationales"]
