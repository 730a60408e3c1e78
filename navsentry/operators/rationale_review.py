"""Check what model-written rationales say, and sort the causes they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navsentry.operators.joins import small_side

KEY = ["fund_id", "price_date"]

# Words that name each fault type.
CAUSE_WORDS = {
    "fat_finger": ["fat", "finger"],
    "stale_price": ["stale"],
    "fx_shock": ["fx"],
    "liquidity_event": ["liquidity"],
    "corporate_action": ["corporate", "action"],
}


def first_percentage(text: str | Column) -> Column:
    """The first number directly followed by a percent sign, in percent; null if there is none."""
    return F.nullif(F.regexp_extract(text, r"(-?[0-9]+(?:\.[0-9]+)?)%", 1), F.lit("")).cast("double")


def first_date(text: str | Column) -> Column:
    """The first text of the form YYYY-MM-DD, null if it is no real date."""
    return F.regexp_extract(text, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def _near(a: Column, b: Column, tolerance: float) -> Column:
    return F.coalesce(F.abs(a - b) < tolerance, F.lit(False))


def rationale_fact_check(answers: DataFrame, panel: DataFrame, funds: DataFrame) -> DataFrame:
    """The return, date and threshold that each answer states, and whether the panel and the fund agree.

    ``answers`` are those of ``rationale.deciding_answers``.  What an answer does not state, or the data do not have, does not agree.
    """
    returns = panel.select(*KEY, "daily_return")
    thresholds = small_side(funds.select("fund_id", "cssf_threshold"))
    stated = answers.select(*KEY, first_percentage("observation").alias("stated_return"), first_date("observation").alias("stated_date"),
                            first_percentage("recommended_action").alias("stated_threshold"))
    return stated.join(returns, KEY, "left").join(thresholds, "fund_id", "left").select(
        *KEY, "stated_return", "stated_date", "stated_threshold",
        _near(F.col("stated_return"), 100 * F.col("daily_return"), 0.0001).alias("return_ok"),
        F.coalesce(F.col("stated_date") == F.col("price_date"), F.lit(False)).alias("date_ok"),
        _near(F.col("stated_threshold"), 100 * F.col("cssf_threshold"), 0.01).alias("threshold_ok"))


def named_cause(text: str | Column) -> Column:
    """The one fault type that a text names in whole words; null if it names none, or several.

    The two words of a pair may have hyphens or white space between them.
    """
    named = []
    for cause, words in CAUSE_WORDS.items():
        phrase = r"[-\s\p{Z}\x{85}]+".join(words)
        named.append(F.when(F.rlike(F.col(text) if isinstance(text, str) else text,
                                    F.lit(rf"(?i)(?<![\p{{L}}\p{{N}}]){phrase}(?![\p{{L}}\p{{N}}])")), F.lit(cause)))
    found = F.array_compact(F.array(*named))
    return F.when(F.size(found) == 1, found[0])


def anomaly_cause_tagging(answers: DataFrame) -> DataFrame:
    """The fault type that each answer gives as likely cause."""
    return answers.select(*KEY, named_cause("likely_cause").alias("anomaly_cause"))
