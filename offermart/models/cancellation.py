"""Predict the cancellation risk of new orders."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.functions.measures import in_catalog, or_zero, sum_columns
from offermart.models import logistic
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.session import create_scratch_dir
from offermart.sinks.table import StoredTable, TableSpec
from offermart.sources.schemas import DOMAIN, ORDER, SELLER, SITE
from offermart.sources.slices import filter_current_snapshot
from offermart.sources.warehouse import Warehouse

# The persisted model: per-seller order counts, with the fitted regression's path in `marks`.
RISK_MODEL = TableSpec(
    "cancellation_model", {SELLER: "bigint", "kept": "bigint", "cancelled": "bigint"}
)

_REGRESSION = "regression_folder"
_SELLER_HISTORY_COLUMNS = ["kept", "cancelled"]
_FEATURES = [
    SITE,
    DOMAIN,
    "bid_sell_rep_level",
    "in_catalog",
    "log_price",
    "seller_log_odds",
    "seller_log_orders",
]
# Smooth with a prior of one cancellation in 11 orders, so short seller histories have little effect.
_PRIOR_CANCELLED, _PRIOR_KEPT = 1, 10


def build_order_features(warehouse: Warehouse, params: Params) -> DataFrame:
    """Return one row per order with a current bid, with bid features and a `was_cancelled` label."""
    price = F.greatest(F.max("bid_base_current_price").cast("double"), F.lit(0.0))
    bid_features = (
        filter_current_snapshot(warehouse["bids"], params)
        .groupBy(F.col(ORDER).alias("odr_order_id"))
        .agg(
            *(
                F.min(name).alias(name)
                for name in (SELLER, DOMAIN, "bid_sell_rep_level")
            ),
            F.bool_or(in_catalog()).alias("in_catalog"),
            F.round(F.log1p(price), 1).alias("log_price"),
        )
    )
    was_cancelled = (
        F.col("odr_status_id").eqNullSafe("cancelled").alias("was_cancelled")
    )
    orders = warehouse["purchase_orders"].select(
        "odr_order_id", SITE, "odr_created_dt", was_cancelled
    )
    return orders.join(bid_features, "odr_order_id")


def train(orders: DataFrame, model_table: StoredTable) -> None:
    """Train on `build_order_features` rows and overwrite the persisted model.

    To avoid target leakage, each order uses only its seller's history from earlier months, as it
    would at scoring time.
    """
    orders_with_month = orders.withColumn("month", F.trunc("odr_created_dt", "month"))
    monthly_counts = orders_with_month.groupBy(SELLER, "month").agg(
        F.count_if(~F.col("was_cancelled")).alias("kept"),
        F.count_if("was_cancelled").alias("cancelled"),
    )
    prior_months = (
        Window.partitionBy(SELLER)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = monthly_counts.withColumns(
        {name: F.sum(name).over(prior_months) for name in _SELLER_HISTORY_COLUMNS}
    )
    training_df = _with_seller_history(orders_with_month, history, [SELLER, "month"])
    regression = logistic.fit(training_df, "was_cancelled", _FEATURES)
    folder = f"regressions/{uuid4().hex}"
    regression.save(f"{model_table.path}/{folder}")
    model_table.replace(
        monthly_counts.groupBy(SELLER).agg(*sum_columns(_SELLER_HISTORY_COLUMNS)),
        marks={_REGRESSION: folder},
    )


def score(orders: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add `risk` to `build_order_features` rows using a persisted model. The label is not used."""
    if _REGRESSION not in model_table.marks:
        raise FileNotFoundError(f"No model has been trained in {model_table.path}")
    regression = PipelineModel.load(
        f"{model_table.path}/{model_table.marks[_REGRESSION]}"
    )
    features_df = _with_seller_history(orders, model_table.read(), [SELLER])
    scored = logistic.with_probability(regression, features_df, "risk")
    return scored.select(*orders.columns, "risk")


def cancellation_risk(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    target_dir: str | None = None,
) -> DataFrame:
    """Predict the cancellation probability of this month's orders, training on earlier months.

    The model is saved to `target_dir`, so `score` can apply it separately.
    """
    month = params.month_to_date
    orders = stage(build_order_features(Warehouse(spark, source_dir), params))
    model_table = StoredTable(
        spark, target_dir or create_scratch_dir(spark), RISK_MODEL
    )
    train(orders.filter(F.col("odr_created_dt") < month.first), model_table)
    scored = score(orders.filter(within("odr_created_dt", month)), model_table)
    return scored.select("odr_order_id", SITE, "was_cancelled", "risk")


def _with_seller_history(
    orders: DataFrame, history: DataFrame, join_keys: list[str]
) -> DataFrame:
    not_cancelled = or_zero("kept")
    cancelled = or_zero("cancelled")
    odds = (cancelled + _PRIOR_CANCELLED) / (not_cancelled + _PRIOR_KEPT)
    return skew_join(orders, history, join_keys).withColumns(
        {
            "seller_log_odds": F.round(F.log(odds), 1),
            "seller_log_orders": F.round(F.log1p(not_cancelled + cancelled)),
        }
    )
