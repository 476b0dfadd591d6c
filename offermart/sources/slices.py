"""Business filters shared by the jobs. All compare with literals, enabling predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermart.functions.dates import within
from offermart.params import DayRange, Params
from offermart.sources.schemas import SALE_DAY, SELLER, SITE

# Payment statuses in which funds have been transferred.
SETTLED_STATES = ("approved", "refunded")


def filter_current_snapshot(df: DataFrame, params: Params) -> DataFrame:
    """Filter to the current snapshot."""
    return df.filter(F.col("photo_id") == params.photo)


def filter_rollout_sites(df: DataFrame, params: Params) -> DataFrame:
    """Filter to the sites where catalog competition has been rolled out."""
    return df.filter(F.col(SITE).isin(*params.sites))


def filter_qualifying_sales(
    bids: DataFrame,
    params: Params,
    days: DayRange | None = None,
    *,
    all_sites: bool = False,
    all_marketplaces: bool = False,
) -> DataFrame:
    """Return current bids that count as sales, by default on the main marketplace and rollout sites."""
    sales_df = filter_current_snapshot(bids, params).filter(F.col("ite_gmv_flag") == 1)
    if days is not None:
        sales_df = sales_df.filter(within(SALE_DAY, days))
    if not all_marketplaces:
        sales_df = sales_df.filter(F.col("mkt_marketplace_id") == params.marketplace)
    return sales_df if all_sites else filter_rollout_sites(sales_df, params)


def with_product_key(df: DataFrame) -> DataFrame:
    """Keep rows with a catalog product ID and rename it to match the catalog's join key."""
    linked_df = df.filter(F.col("ctlg_prod_id").isNotNull())
    return linked_df.withColumnRenamed("ctlg_prod_id", "prd_product_id")


def with_seller_key(accounts: DataFrame) -> DataFrame:
    """Rename the seller account ID to match the join key used by the other tables."""
    return accounts.withColumnRenamed("cus_cust_id", SELLER)


def is_settled() -> Column:
    """Return a predicate for payments whose funds have been transferred."""
    return F.col("pay_status_id").isin(*SETTLED_STATES)


def is_live() -> Column:
    """Return a predicate for listings that are currently available for purchase."""
    return (F.col("ite_status") == "active") & (F.col("ite_ll_flag") == 1)


def is_optin_candidate() -> Column:
    """Return a predicate for variations that are eligible for catalog opt-in but not competing."""
    return (F.col("ite_opt_elegible") == 1) & (F.col("ite_var_opt_competing") == 0)
