"""Estimate the effect of forcing listings into the catalog on their sales and claims.

The unit of analysis is an "offer": a regular listing of a catalog product plus its catalog copies,
so sales that only shift to a copy don't count as an effect. For each treated (forced) offer, the
two weeks after its first forced copy are compared with the two weeks before. Control (never-forced)
offers in the same site and domain provide the counterfactual for the same days. All offers must
have been listed for the full four weeks. Controls are averaged per site, domain and day rather than
matched pairwise.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.analytics.forcing import COMPARISON_WINDOW_DAYS
from offermart.functions.dates import within
from offermart.functions.measures import in_catalog, ratio, sum_columns, total
from offermart.operators.bags import union_all, count_by
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, DayRange, Params
from offermart.plans import forced
from offermart.sources.schemas import ORDER, SALE_DAY, SITE
from offermart.sources.slices import filter_current_snapshot, filter_rollout_sites
from offermart.sources.warehouse import Warehouse

OUTCOMES = ("units", "lines", "claimed_lines")
# Each metric is a ratio of two totals: (numerator, denominator).
METRICS = {
    **{name: (name, "offers") for name in OUTCOMES},
    "claim_rate": ("claimed_lines", "lines"),
}
# Reasons to exclude a forced listing: its original is unknown or has no product, was forced less
# than two weeks ago, was less than two weeks old when forced, or has no control offer.
EXCLUSIONS = ("without_original", "too_recent", "too_young", "without_comparison")

# Inclusive day offsets of the pre- and post-treatment periods, relative to the forcing date.
_PERIODS = {
    "before": (-COMPARISON_WINDOW_DAYS, -1),
    "after": (0, COMPARISON_WINDOW_DAYS - 1),
}
_OFFER_KEY = [SITE, "offer"]
_STRATUM_KEY = [SITE, "ite_dom_domain_id"]
_COHORT_KEY = [*_STRATUM_KEY, "forced_on"]


def forced_listing_effect(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return a difference-in-differences estimate per metric, by site and overall (null site).

    The before and after columns are two-week means per offer, or for `claim_rate` the share of
    lines with a claim. `effect` is `forced_after` minus the value expected had the treated offers
    grown at the same rate as the controls. `std_error` accounts for the variance in both groups.
    `forced_listings` counts all forced listings, and the `EXCLUSIONS` columns count those excluded.
    """
    warehouse = Warehouse(spark, source_dir)
    window_length = timedelta(COMPARISON_WINDOW_DAYS)
    forcing_days = DayRange(params.forcing_date, params.run_date - window_length)
    offers = stage(_build_offers(warehouse, params))
    observation_days = DayRange(params.forcing_date - window_length, params.yesterday)
    daily_outcomes = stage(_daily_outcomes(warehouse, params, observation_days))

    controls = offers.filter("forced_on IS NULL").filter(
        within("comparable_from", forcing_days)
    )
    control_eligibility = count_by(
        controls, *_STRATUM_KEY, "comparable_from"
    ).withColumn(
        "forced_on", F.explode(F.sequence("comparable_from", F.lit(forcing_days.last)))
    )
    control_counts = control_eligibility.groupBy(*_COHORT_KEY).agg(
        F.sum("copies").alias("rivals")
    )
    exclusion_reason = (
        F.when(~within("forced_on", forcing_days), "too_recent")
        .when(F.expr("forced_on < comparable_from"), "too_young")
        .when(F.col("rivals").isNull(), "without_comparison")
    )
    treated = skew_join(
        offers.filter("forced_on IS NOT NULL"), control_counts, _COHORT_KEY
    )
    treated = stage(treated.withColumn("left_out", exclusion_reason))

    eligible_treated = treated.filter("left_out IS NULL")
    treated_units = (
        eligible_treated.join(daily_outcomes, _OFFER_KEY, "left")
        .groupBy(*_OFFER_KEY)
        .agg(
            *_weighted_totals(
                {period: _in_period(period).cast("double") for period in _PERIODS}
            )
        )
        .withColumn("is_forced", F.lit(True))
    )
    units = stage(
        union_all(
            [
                treated_units,
                _build_control_units(
                    controls, control_eligibility, eligible_treated, daily_outcomes
                ),
            ]
        )
    )
    exclusion_counts = _count_exclusions(warehouse, params, treated).withColumn(
        "metric", F.explode(F.lit([*METRICS]))
    )
    estimates = (
        _estimate_effect(units)
        .withColumnRenamed(SITE, "scope")
        .withColumnRenamed("metric", "of")
    )
    estimate_cols = [name for name in estimates.columns if name not in ("scope", "of")]
    joined = exclusion_counts.join(
        estimates, F.expr(f"{SITE} <=> scope AND metric = of"), "left"
    )
    return joined.select(
        SITE, "metric", *estimate_cols, "forced_listings", *EXCLUSIONS
    ).fillna({"forced_offers": 0})


def _build_offers(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return each offer with its `forced_on` date, if any, and its `comparable_from` date.

    An offer is comparable once it is two weeks old, but no earlier than `params.forcing_date`.
    """
    first_forced_dates = (
        forced.forced_listings(warehouse, params)
        .groupBy(SITE, F.col("parent_item_id").alias("offer"))
        .agg(F.min("ite_auction_start").alias("forced_on"))
    )
    comparable_from = F.greatest(
        F.date_add("ite_auction_start", COMPARISON_WINDOW_DAYS),
        F.lit(params.forcing_date),
    )
    return (
        _current_listings(warehouse, params)
        .filter(~_is_copy(params))
        .dropna(subset=["ctlg_prod_id", "ite_dom_domain_id", "ite_auction_start"])
        .select(
            *_STRATUM_KEY,
            F.col("ite_item_id").alias("offer"),
            comparable_from.alias("comparable_from"),
        )
        .distinct()
        .join(first_forced_dates, _OFFER_KEY, "left")
    )


def _daily_outcomes(warehouse: Warehouse, params: Params, days: DayRange) -> DataFrame:
    sales = forced.tracked_sales(warehouse, params, days).drop(
        "sold_variation", "value"
    )
    claim_counts = count_by(forced.claims(warehouse), ORDER, SITE, name="claims")
    listing_outcomes = (
        skew_join(sales, claim_counts, [ORDER, SITE])
        .groupBy(SITE, "sold_item", SALE_DAY)
        .agg(
            total("units").alias("units"),
            F.count("*").alias("lines"),
            F.count("claims").alias("claimed_lines"),
        )
    )
    catalog_copies = _current_listings(warehouse, params).filter(_is_copy(params))
    parent_lookup = catalog_copies.selectExpr(
        SITE, "ite_item_id AS sold_item", "parent_item_id"
    ).distinct()
    return (
        listing_outcomes.join(parent_lookup, [SITE, "sold_item"], "left")
        .groupBy(
            SITE, F.coalesce("parent_item_id", "sold_item").alias("offer"), SALE_DAY
        )
        .agg(*sum_columns(OUTCOMES))
    )


def _build_control_units(
    controls: DataFrame,
    control_eligibility: DataFrame,
    eligible_treated: DataFrame,
    daily_outcomes: DataFrame,
) -> DataFrame:
    """Sum each control offer's outcomes, weighting each day by the treated offers it matches.

    Within a cohort, the control weights sum to the number of treated offers.
    """
    cohort_weights = eligible_treated.groupBy(*_COHORT_KEY).agg(
        F.sum(1 / F.col("rivals")).alias("share")
    )
    window_days = F.sequence(
        F.date_sub("forced_on", COMPARISON_WINDOW_DAYS),
        F.date_add("forced_on", COMPARISON_WINDOW_DAYS - 1),
    )
    join_keys = [*_STRATUM_KEY, "comparable_from", SALE_DAY]
    daily_weights = (
        control_eligibility.join(cohort_weights, _COHORT_KEY)
        .withColumn(SALE_DAY, F.explode(window_days))
        .groupBy(*join_keys)
        .agg(*(total("share", _in_period(period)).alias(period) for period in _PERIODS))
    )
    return (
        skew_join(
            stage(controls.join(daily_outcomes, _OFFER_KEY)),
            daily_weights,
            join_keys,
            "inner",
        )
        .groupBy(*_OFFER_KEY)
        .agg(*_weighted_totals({period: F.col(period) for period in _PERIODS}))
        .withColumn("is_forced", F.lit(False))
    )


def _estimate_effect(units: DataFrame) -> DataFrame:
    """Estimate the effect per site and metric, with variance summed from squared offer influences."""
    is_forced = F.col("is_forced")

    def metric_term(name: str, period: str) -> Column:
        return (
            is_forced.cast("double") if name == "offers" else F.col(f"{name}_{period}")
        )

    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(denominator == "offers").alias("per_offer"),
            *(
                metric_term(numerator, period).alias(f"above_{period}")
                for period in _PERIODS
            ),
            *(
                metric_term(denominator, period).alias(f"below_{period}")
                for period in _PERIODS
            ),
        )
        for metric, (numerator, denominator) in METRICS.items()
    )
    unit_metrics = (
        units.select(SITE, "is_forced", F.inline(F.array(*metric_structs)))
        .withColumn(SITE, F.explode(F.array(SITE, F.lit(None))))
        .withColumn("scope", F.struct(SITE, "metric"))
    )
    means, denominator_totals = [], []
    for group, in_group in (("forced", is_forced), ("comparable", ~is_forced)):
        for period in _PERIODS:
            denominator_total = total(f"below_{period}", in_group | F.col("per_offer"))
            denominator_totals.append(denominator_total.alias(f"{group}_base_{period}"))
            means.append(
                ratio(total(f"above_{period}", in_group), denominator_total).alias(
                    f"{group}_{period}"
                )
            )
    totals = stage(
        unit_metrics.groupBy("scope").agg(
            F.count_if(is_forced).alias("forced_offers"), *means, *denominator_totals
        )
    )
    control_growth = ratio("comparable_after", "comparable_before")
    treated_count = F.col("forced_offers")

    def squared_influence(group: str) -> Column:
        before, after = (
            ratio(
                F.expr(f"above_{period} - {group}_{period} * below_{period}"),
                f"{group}_base_{period}",
            )
            for period in _PERIODS
        )
        return (after - control_growth * before) ** 2

    variance_term = F.when(
        is_forced, squared_influence("forced") * ratio(treated_count, treated_count - 1)
    ).otherwise(
        squared_influence("comparable")
        * ratio("forced_before", "comparable_before") ** 2
    )
    variances = (
        unit_metrics.join(totals, "scope")
        .groupBy("scope")
        .agg(F.sum(variance_term).alias("variance"))
    )
    counterfactual = F.col("forced_before") * control_growth
    effect = F.col("forced_after") - counterfactual
    return totals.join(variances, "scope").select(
        "scope.*",
        "forced_offers",
        *(
            f"{group}_{period}"
            for group in ("forced", "comparable")
            for period in _PERIODS
        ),
        effect.alias("effect"),
        F.when(treated_count > 1, F.sqrt("variance")).alias("std_error"),
        ratio(effect, counterfactual).alias("relative_effect"),
    )


def _count_exclusions(
    warehouse: Warehouse, params: Params, treated: DataFrame
) -> DataFrame:
    listings = forced.forced_listings(warehouse, params)
    listing_counts = count_by(
        listings, SITE, F.col("parent_item_id").alias("offer"), name="listings"
    )
    reason = F.when(F.col("forced_on").isNull(), "without_original").otherwise(
        F.col("left_out")
    )
    exclusion_counts = (
        total("listings", reason == name).alias(name) for name in EXCLUSIONS
    )
    joined = listing_counts.join(treated, _OFFER_KEY, "left")
    return joined.rollup(SITE).agg(
        total("listings").alias("forced_listings"), *exclusion_counts
    )


def _in_period(period: str) -> Column:
    return F.datediff(SALE_DAY, "forced_on").between(*_PERIODS[period])


def _weighted_totals(weights: dict[str, Column]) -> list[Column]:
    return [
        total(F.col(name) * weight).alias(f"{name}_{period}")
        for name in OUTCOMES
        for period, weight in weights.items()
    ]


def _current_listings(warehouse: Warehouse, params: Params) -> DataFrame:
    return filter_rollout_sites(
        filter_current_snapshot(warehouse["listings"], params), params
    )


def _is_copy(params: Params) -> Column:
    return in_catalog() | F.col("ite_referrer_id").eqNullSafe(params.forcing_referrer)
