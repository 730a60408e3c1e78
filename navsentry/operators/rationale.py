"""Escalation queue, prompts, model calls and the resolution of model responses.

The riskiest breaches are queued for a written explanation.  Each queued
anomaly gets a prompt with its figures and a seven-row context; a
caller-supplied model function answers it; answers are parsed into a
rationale and a confidence, kept as a trimmed ASCII-safe copy when they are
not valid JSON, or left queued for the next run when the call failed.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from navsentry.functions.columns import round_half_even, strip
from navsentry.operators.joins import small_side
from navsentry.operators.ranking import with_row_number

ESCALATION_RISK = 60.0
CONTEXT_ROWS = 7
MAX_CONFIDENCE_LENGTH = 20
FALLBACK_LENGTH = 1000
TOKENS_PER_REQUEST = 300
SECONDS_PER_REQUEST = 2.5

SYSTEM_PROMPT = (
    "You review daily net asset value (NAV) prices of investment funds for pricing errors. "
    "Given the figures of one fund-day, answer with a single JSON object and nothing else, "
    "with the string fields observation, likely_cause, recommended_action and confidence. "
    "likely_cause is one of fat_finger, stale_price, fx_shock, liquidity_event or "
    "corporate_action. recommended_action refers to the fund's materiality threshold. "
    "confidence is High, Medium or Low, in at most 20 characters."
)

QUEUE_COLUMNS = ["queue_rank", "fund_id", "price_date", "fund_name", "fund_type", "nav_value",
                 "daily_return", "z_score", "risk_score", "cssf_threshold", "breach_magnitude",
                 "market_regime"]


def escalation_queue(anomalies: DataFrame, funds: DataFrame,
                     min_risk: float = ESCALATION_RISK) -> DataFrame:
    """Breaching anomalies with risk of at least ``min_risk`` and no rationale yet.

    Ranked from 1 by risk descending, then fund and date, with a distributed
    row number; there is no limit on the count.
    """
    pending = anomalies.filter(F.col("is_cssf_breach") & (F.col("risk_score") >= min_risk)
                               & F.col("llm_rationale").isNull())
    names = small_side(funds.select("fund_id", "fund_name", "fund_type"))
    queued = pending.drop("fund_name", "fund_type").join(names, "fund_id", "inner")
    ranked = with_row_number(queued, [F.desc("risk_score"), F.asc("fund_id"), F.asc("price_date")],
                             "queue_rank")
    return ranked.select(*QUEUE_COLUMNS)


def asof_context(panel: DataFrame, probes: DataFrame, rows: int = CONTEXT_ROWS) -> DataFrame:
    """For each probe (fund_id, price_date), the fund's last ``rows`` panel rows on or before it.

    Returns ``rows_used``, ``avg_ret``, ``avg_bench`` and ``std_ret`` (sample
    deviation, 0 below two values); means without values and probes with no
    earlier row give 0.  Trailing aggregates are computed on the rows of the probed funds
    and each probe picks up those of the latest row on or before its date, an
    as-of join done with one window over the fund's rows and probes together.
    """
    w = Window.partitionBy("fund_id").orderBy("price_date")
    trailing = w.rowsBetween(-(rows - 1), Window.currentRow)
    r, b = F.col("daily_return"), F.col("benchmark_return")
    ctx = F.struct(F.count(F.lit(1)).over(trailing).alias("n"),
                   F.avg(r).over(trailing).alias("avg_ret"),
                   F.avg(b).over(trailing).alias("avg_bench"),
                   F.stddev_samp(r).over(trailing).alias("std_ret"),
                   F.count(r).over(trailing).alias("n_ret"))
    probed = panel.join(probes.select("fund_id"), "fund_id", "left_semi")
    rows_ctx = probed.select("fund_id", "price_date", ctx.alias("ctx"), F.lit(0).alias("_probe"))
    asks = (probes.select("fund_id", "price_date").distinct()
            .select("fund_id", "price_date", F.lit(None).cast(rows_ctx.schema["ctx"].dataType)
                    .alias("ctx"), F.lit(1).alias("_probe")))
    asof = Window.partitionBy("fund_id").orderBy("price_date", "_probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (rows_ctx.unionByName(asks)
             .withColumn("ctx", F.last("ctx", ignorenulls=True).over(asof))
             .filter(F.col("_probe") == 1))
    return found.select(
        "fund_id", "price_date",
        F.coalesce(F.col("ctx.n"), F.lit(0)).cast("int").alias("rows_used"),
        F.coalesce(F.col("ctx.avg_ret"), F.lit(0.0)).alias("avg_ret"),
        F.coalesce(F.col("ctx.avg_bench"), F.lit(0.0)).alias("avg_bench"),
        F.when(F.col("ctx.n_ret") >= 2, F.col("ctx.std_ret")).otherwise(F.lit(0.0)).alias("std_ret"),
    )


def _fixed(c: Column, places: int, scale: float = 1.0) -> Column:
    """``c * scale`` as text with ``places`` decimals, rounded half to even first."""
    value = round_half_even(c * F.lit(scale), places)
    return F.coalesce(F.format_string(f"%.{places}f", value), F.lit("None"))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def prompt_text() -> Column:
    """The request text: eleven labelled lines, a blank line and a JSON cue."""
    lines = [
        F.concat(F.lit("Fund: "), _text("fund_name"), F.lit(" ("), _text("fund_type"), F.lit(")")),
        F.concat(F.lit("Date: "), F.date_format("price_date", "yyyy-MM-dd")),
        F.concat(F.lit("NAV: "), _fixed(F.col("nav_value"), 4), F.lit(" EUR")),
        F.concat(F.lit("Daily Return: "), _fixed(F.col("daily_return"), 4, 100.0), F.lit("%")),
        F.concat(F.lit("Z-Score: "), _fixed(F.col("z_score"), 2)),
        F.concat(F.lit("Risk Score: "), _fixed(F.col("risk_score"), 1), F.lit("/100")),
        F.concat(F.lit("Market Regime: "), _text("market_regime")),
        F.concat(F.lit("CSSF Threshold: "), _fixed(F.col("cssf_threshold"), 2, 100.0), F.lit("%")),
        F.concat(F.lit("Breach by: "), _fixed(F.col("breach_magnitude"), 4, 100.0), F.lit("%")),
        F.concat(F.lit("7d Avg Return: "), _fixed(F.col("avg_ret"), 4, 100.0), F.lit("%")),
        F.concat(F.lit("7d Benchmark: "), _fixed(F.col("avg_bench"), 4, 100.0), F.lit("%")),
        F.lit(""),
        F.lit("JSON only:"),
    ]
    return F.concat_ws("\n", *lines)


def prompt_build(queue: DataFrame, context: DataFrame) -> DataFrame:
    """One prompt per queued anomaly, with the as-of context of its fund and date."""
    ctx = context.select("fund_id", "price_date", "avg_ret", "avg_bench")
    return (queue.join(ctx, ["fund_id", "price_date"], "left")
            .withColumns({"avg_ret": F.coalesce("avg_ret", F.lit(0.0)),
                          "avg_bench": F.coalesce("avg_bench", F.lit(0.0))})
            .select("fund_id", "price_date", prompt_text().alias("prompt")))


Completion = Callable[[str, str], str]

COMPLETION_SCHEMA = ("fund_id long, price_date date, prompt string, requested_at timestamp_ntz, "
                     "response_text string, error_message string")


def batch_completion(prompts: DataFrame, complete: Completion, partitions: int = 4,
                     pause_after_success: float = SECONDS_PER_REQUEST,
                     pause_after_error: float = 10.0,
                     system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """Ask ``complete(system_prompt, prompt)`` for each prompt; keep its text or error.

    ``partitions`` bounds the number of concurrent callers, and each caller
    paces itself after every call, which together set the request rate a
    model quota allows.  A failed call gives ``error_message`` and leaves the
    anomaly queued.  Materialise the result once (write or checkpoint it):
    recomputing it would call the model again.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors, times = [], [], []
            for prompt in pdf["prompt"]:
                times.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
                try:
                    texts.append(complete(system_prompt, prompt))
                    errors.append(None)
                    pause = pause_after_success
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    pause = pause_after_error
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame({"fund_id": pdf["fund_id"], "price_date": pdf["price_date"],
                                "prompt": pdf["prompt"], "requested_at": times,
                                "response_text": texts, "error_message": errors})

    return (prompts.select("fund_id", "price_date", "prompt")
            .repartition(partitions, "fund_id", "price_date")
            .mapInPandas(call, COMPLETION_SCHEMA))


def stripped_response(text: str | Column = "response_text") -> Column:
    """Response text without outer white space and code fences."""
    no_fence = F.regexp_replace(F.regexp_replace(strip(text), "```json", ""), "```", "")
    return strip(no_fence)


def _json_field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def _reject_constant(name: str):
    raise ValueError(f"not standard JSON: {name}")


def _long_numbers(f: Callable) -> Callable:
    """Lets ``f`` read and write whole numbers of any length, as JSON allows them."""
    @wraps(f)
    def run(*args):
        limit = sys.get_int_max_str_digits()
        sys.set_int_max_str_digits(0)
        try:
            return f(*args)
        finally:
            sys.set_int_max_str_digits(limit)
    return run


def _parsed_json(s: str):
    return json.loads(s, parse_constant=_reject_constant)


@_long_numbers
def classify_response(s: str | None, failed: bool) -> tuple[str, str | None, str | None]:
    """``(status, rationale, confidence)`` of one stripped response.

    ``error`` for a failed call, JSON that is not an object or a confidence
    over 20 characters; ``invalid`` when the text is not one standard JSON
    value or is nested deeper than Python's parser goes (some thousand levels); else ``parsed``.
    """
    if failed or s is None:
        return "error", None, None
    try:
        obj = _parsed_json(s)
    except (ValueError, RecursionError):
        return "invalid", None, None
    if not isinstance(obj, dict):
        return "error", None, None
    confidence = obj.get("confidence")
    confidence = None if confidence is None else _json_field(confidence)
    if confidence is not None and len(confidence) > MAX_CONFIDENCE_LENGTH:
        return "error", None, None
    rationale = ("OBSERVATION: " + _json_field(obj.get("observation"))
                 + " CAUSE: " + _json_field(obj.get("likely_cause"))
                 + " ACTION: " + _json_field(obj.get("recommended_action")))
    return "parsed", rationale, "High" if confidence is None else confidence


_OUTCOME = T.StructType([T.StructField("status", T.StringType()),
                         T.StructField("llm_rationale", T.StringType()),
                         T.StructField("llm_confidence", T.StringType())])


def _writable(text: str | None) -> str | None:
    """``text`` with '?' for half of a surrogate pair, which JSON may spell but UTF-8 cannot hold."""
    return None if text is None else text.encode("utf-8", "replace").decode("utf-8")


@pandas_udf(_OUTCOME)
def _classify(s: pd.Series, failed: pd.Series) -> pd.DataFrame:
    out = [tuple(map(_writable, classify_response(None if pd.isna(x) else x, bool(f))))
           for x, f in zip(s, failed)]
    return pd.DataFrame(out, columns=["status", "llm_rationale", "llm_confidence"])


def response_parse(responses: DataFrame) -> DataFrame:
    """Each stored response classified and, when parsed, turned into rationale and confidence.

    Stripping runs in the JVM; only the JSON decoding, which must follow the
    JSON standard exactly (no single quotes, no trailing text, last duplicate
    key wins), runs in an Arrow-batched Python function.
    """
    failed = F.col("error_message").isNotNull() | F.col("response_text").isNull()
    df = responses.withColumn("s", stripped_response()).withColumn("_failed", failed)
    return (df.withColumn("_c", _classify(F.col("s"), F.col("_failed")))
            .select(*[c for c in responses.columns], "s", "_c.*"))


def fallback_text(s: str | Column = "s", length: int = FALLBACK_LENGTH) -> Column:
    """The first ``length`` characters with every non-ASCII character replaced by '?'."""
    return F.regexp_replace(F.substring(F.col(s) if isinstance(s, str) else s, 1, length),
                            r"[^\x00-\x7F]", "?")


def response_fallback(parsed: DataFrame) -> DataFrame:
    """Invalid-JSON responses kept as trimmed ASCII-safe text with confidence Low."""
    return (parsed.filter(F.col("status") == "invalid")
            .select("response_id", "fund_id", "price_date",
                    fallback_text().alias("llm_rationale"),
                    F.lit("Low").alias("llm_confidence")))


def resolved_attempts(responses: DataFrame) -> DataFrame:
    """Every attempt with its outcome, final text and position in its anomaly's order."""
    parsed = response_parse(responses)
    order = Window.partitionBy("fund_id", "price_date").orderBy("attempt", "requested_at",
                                                                "response_id")
    invalid = F.col("status") == "invalid"
    return parsed.withColumns({
        "llm_rationale": F.when(invalid, fallback_text()).otherwise(F.col("llm_rationale")),
        "llm_confidence": F.when(invalid, F.lit("Low")).otherwise(F.col("llm_confidence")),
        "_pos": F.row_number().over(order),
    })


def rationale_apply(responses: DataFrame) -> DataFrame:
    """One outcome per anomaly: the first parsed or fallback attempt decides.

    ``status`` is ``success``, ``fallback`` or ``pending``; ``attempts_used``
    counts attempts up to the deciding one, or all of them when pending.  The
    window and the aggregate share one shuffle on the anomaly key.
    """
    attempts = resolved_attempts(responses)
    decisive = F.col("status").isin("parsed", "invalid")
    decider = F.min(F.when(decisive, F.struct("_pos", "status", "llm_rationale", "llm_confidence")))
    last = F.struct("attempt", "requested_at", "response_id")
    per_key = attempts.groupBy("fund_id", "price_date").agg(
        decider.alias("d"), F.count(F.lit(1)).alias("_attempts"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by("error_message", last).alias("last_error"))
    status = (F.when(F.col("d").isNull(), F.lit("pending"))
              .when(F.col("d.status") == "parsed", F.lit("success"))
              .otherwise(F.lit("fallback")))
    return per_key.select(
        "fund_id", "price_date",
        F.col("d.llm_rationale").alias("llm_rationale"),
        F.col("d.llm_confidence").alias("llm_confidence"),
        status.alias("status"),
        F.coalesce(F.col("d._pos"), F.col("_attempts")).cast("int").alias("attempts_used"),
        F.col("_attempts").cast("int").alias("attempts"),
        "last_requested_at", "last_error",
    )


_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in ("observation", "likely_cause", "recommended_action")])


@_long_numbers
def answer_fields(s: str) -> list[str | None]:
    """Observation, likely cause and recommended action of a parsed answer; null where absent."""
    answer = _parsed_json(s)
    return [None if answer.get(f) is None else _json_field(answer[f]) for f in _FIELDS.fieldNames()]


@pandas_udf(_FIELDS)
def _answer_fields(s: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([map(_writable, answer_fields(x)) for x in s], columns=_FIELDS.fieldNames())


def deciding_answers(responses: DataFrame) -> DataFrame:
    """``observation``, ``likely_cause`` and ``recommended_action`` of each anomaly whose rationale a parsed answer gave.

    Absent and null fields are null.  Only the answer that decides is read again.
    """
    decisive = F.col("status").isin("parsed", "invalid")
    decider = F.min(F.when(decisive, F.struct("_pos", "status", "s"))).alias("d")
    return (resolved_attempts(responses).groupBy("fund_id", "price_date").agg(decider).filter(F.col("d.status") == "parsed")
            .withColumn("a", _answer_fields("d.s")).select("fund_id", "price_date", "a.*"))


def response_retry_queue(applied: DataFrame) -> DataFrame:
    """Anomalies whose attempts all failed, with their last request and error."""
    return (applied.filter(F.col("status") == "pending")
            .select("fund_id", "price_date", "attempts", "last_requested_at", "last_error"))


def rationale_run_stats(applied: DataFrame) -> DataFrame:
    """Queue size, token and time estimates, and how the counted attempts ended.

    Attempts before the deciding one are errors by definition, so the counts
    follow from each anomaly's outcome and ``attempts_used`` alone.
    """
    decided = F.col("status") != "pending"
    stats = applied.agg(
        F.count(F.lit(1)).alias("queue_size"),
        F.sum("attempts_used").alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "fallback").alias("fallbacks"),
        F.sum(F.col("attempts_used") - decided.cast("int")).alias("errors"),
    )
    q = F.col("queue_size")
    return stats.select(
        q.cast("long").alias("queue_size"),
        (q * F.lit(TOKENS_PER_REQUEST)).cast("long").alias("est_tokens"),
        round_half_even(q * F.lit(SECONDS_PER_REQUEST) / F.lit(60.0), 1).alias("est_minutes"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("successes").cast("long").alias("successes"),
        F.col("fallbacks").cast("long").alias("fallbacks"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors"),
        (F.col("fallbacks") + F.coalesce(F.col("errors"), F.lit(0))).cast("long").alias("failures"),
    )


def replayed_completions(prompts: DataFrame, responses: DataFrame,
                         asked: DataFrame | None = None) -> DataFrame:
    """Stored model responses played back as the model's answers to the prompts.

    Each queued anomaly gets its next stored attempt: the first, or the one after
    those that ``asked`` (``fund_id, price_date, n``) counts.  One without a further
    attempt gets an error, so it stays queued.  Lets a run be repeated or
    tested without calling a model.
    """
    key = ["fund_id", "price_date"]
    order = Window.partitionBy(*key).orderBy("attempt", "requested_at", "response_id")
    numbered = responses.withColumn("_pos", F.row_number().over(order))
    if asked is not None:
        numbered = numbered.join(asked.select(*key, F.col("n").alias("_asked")), key, "left")
    else:
        numbered = numbered.withColumn("_asked", F.lit(0))
    first = (numbered.filter(F.col("_pos") == F.coalesce("_asked", F.lit(0)) + 1)
             .select(*key, "requested_at", "response_text", "error_message"))
    return (prompts.join(first, ["fund_id", "price_date"], "left")
            .select("fund_id", "price_date", "prompt", "requested_at", "response_text",
                    F.when(F.col("response_text").isNull() & F.col("error_message").isNull(),
                           F.lit("no stored response")).otherwise(F.col("error_message"))
                    .alias("error_message")))
