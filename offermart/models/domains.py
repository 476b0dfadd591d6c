"""Predict a listing's domain from its title by weighted voting.

Each word votes for its most frequent domain, with a weight that rises steeply with its purity (the
share of its occurrences in that domain). The model is a table keyed by word, so neither the
vocabulary nor the number of domains is limited by one machine's memory, and inference is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.text import words
from offermart.operators.bags import count_by
from offermart.operators.joins import skew_join
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import LISTING_KEY
from offermart.sources.slices import filter_current_snapshot
from offermart.sources.warehouse import Warehouse

_DOMAIN = "ite_dom_domain_id"
_VOTE_EXPONENT = 4

# Appended to every title. It casts a zero-weight vote for the most frequent domain, so it
# determines the prediction only when all other words are out of vocabulary.
_FALLBACK_TOKEN = ""


def fit_word_votes(listings: DataFrame) -> DataFrame:
    """Compute each word's `predicted_domain` and `weight` from listings with a domain and `words`."""
    purity = F.max("copies") / (F.sum("copies") + 1)
    return (
        count_by(listings.select(_DOMAIN, _explode_words()), "word", _DOMAIN)
        .groupBy("word")
        .agg(
            F.max(F.struct("copies", _DOMAIN))[_DOMAIN].alias("predicted_domain"),
            F.when(F.col("word") == _FALLBACK_TOKEN, 0.0)
            .otherwise(purity**_VOTE_EXPONENT)
            .alias("weight"),
        )
    )


def predict_domains(listings: DataFrame, word_votes: DataFrame) -> DataFrame:
    """Replace the `words` column with `predicted_domain`. Input listings must be distinct."""
    group_cols = [name for name in listings.columns if name != "words"]
    top_domain = F.max(F.struct("votes", "predicted_domain"))
    return (
        skew_join(listings.select(*group_cols, _explode_words()), word_votes, ["word"])
        .groupBy(*group_cols, "predicted_domain")
        # Decimal sums don't depend on row order, so identical titles break ties the same way.
        .agg(F.sum(F.col("weight").cast("decimal(8,7)")).alias("votes"))
        .groupBy(*group_cols)
        .agg(top_domain["predicted_domain"].alias("predicted_domain"))
    )


def listing_domain_prediction(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Predict domains for this month's listings and for unlabelled ones, training on the rest."""
    before_this_month = F.col("ite_auction_start") < params.month_to_date.first
    is_training = F.col(_DOMAIN).isNotNull() & before_this_month
    listings = stage(
        filter_current_snapshot(Warehouse(spark, source_dir)["listings"], params)
        .select(
            *LISTING_KEY,
            _DOMAIN,
            "ite_item_title",
            is_training.eqNullSafe(True).alias("example"),
        )
        .distinct()
        .select(
            *LISTING_KEY, _DOMAIN, "example", words("ite_item_title").alias("words")
        )
    )
    word_votes = fit_word_votes(listings.filter("example"))
    return predict_domains(listings.filter("NOT example").drop("example"), word_votes)


def _explode_words() -> Column:
    return F.explode(F.array_append("words", _FALLBACK_TOKEN)).alias("word")
