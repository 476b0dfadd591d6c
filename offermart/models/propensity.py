"""Predict which opt-in candidates will compete in the catalog within two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.functions.measures import is_set
from offermart.models import logistic
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import LISTING_KEY, SELLER
from offermart.sources.slices import is_optin_candidate
from offermart.sources.warehouse import Warehouse

HORIZON_DAYS = 14

_FEATURES = ["ready", "seller_competing_share", "seller_log_listings"]


def score_candidates(
    history: DataFrame, as_of: date, training_days: int | None = None
) -> DataFrame:
    """Return the candidate listings on the `as_of` date with their opt-in `propensity`.

    The model is trained on earlier candidates whose two-week label window had closed by `as_of`.
    Its features cover listing readiness and the seller's catalog adoption. Rows after `as_of` are
    never read.

    Args:
        training_days: Train on only this many of the most recent labeled days. Defaults to all.
    """
    training_cutoff = as_of - timedelta(HORIZON_DAYS)
    observed = history.filter(F.col("tim_day") <= as_of)
    if training_days is not None:
        observed = observed.filter(
            F.col("tim_day") > training_cutoff - timedelta(training_days)
        )
    listings = stage(_daily_optin_status(observed))
    competing_share = (F.count_if("competing") + 1) / (F.count("*") + 2)
    seller_features = listings.groupBy(SELLER, "tim_day").agg(
        F.round(competing_share, 2).alias("seller_competing_share"),
        F.round(F.log(F.count("*")), 1).alias("seller_log_listings"),
    )
    candidates = skew_join(
        listings.filter("eligible AND NOT competing"),
        seller_features,
        [SELLER, "tim_day"],
    )
    model = logistic.fit(
        candidates.filter(F.col("tim_day") <= training_cutoff), "joins", _FEATURES
    )
    current_candidates = candidates.filter(F.col("tim_day") == as_of)
    scored = logistic.with_probability(model, current_candidates, "propensity")
    return scored.select(*LISTING_KEY, "propensity")


def optin_propensity(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    training_days: int | None = None,
) -> DataFrame:
    """Return candidate scores and actual outcomes for the latest day with a closed label window."""
    history = Warehouse(spark, source_dir)["optin_history"]
    horizon = params.last_days(HORIZON_DAYS)
    competing = history.filter(
        within("tim_day", horizon) & is_set("ite_var_opt_competing")
    )
    opted_in = competing.select(*LISTING_KEY, F.lit(True).alias("joined")).distinct()
    scored = score_candidates(history, horizon.first - timedelta(1), training_days)
    scored = scored.join(opted_in, LISTING_KEY, "left")
    return scored.fillna({"joined": False}).select(*LISTING_KEY, "joined", "propensity")


def _daily_optin_status(history: DataFrame) -> DataFrame:
    day_window = Window.partitionBy(*LISTING_KEY).orderBy(F.unix_date("tim_day"))
    label_window = day_window.rangeBetween(1, HORIZON_DAYS)
    return (
        history.groupBy(*LISTING_KEY, "tim_day")
        .agg(
            F.min(SELLER).alias(SELLER),
            F.bool_or(is_optin_candidate()).alias("eligible"),
            F.bool_or(is_set("ite_var_opt_ready_for_optin")).alias("ready"),
            F.bool_or(is_set("ite_var_opt_competing")).alias("competing"),
        )
        .withColumn("joins", F.count_if("competing").over(label_window) > 0)
    )
