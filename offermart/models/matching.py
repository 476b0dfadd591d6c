"""Match listing titles to catalog products by product name.

A title matches a product if one of its word n-grams equals the product name, ignoring word order
and optionally omitting the name's first word, last word and one other word. Each name variant is
reduced to a single hash, as is each candidate n-gram: one that contains one of a name's rarest
words and has the length of a variant of that name. Names and titles can therefore be of any length.
The best product per variant is selected before the join, and no pairwise comparison is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import or_zero
from offermart.functions.text import words
from offermart.operators.bags import count_by
from offermart.operators.joins import skew_join
from offermart.operators.ranking import top_n_per_group
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import LISTING_KEY, PRODUCT_KEY, SITE
from offermart.sources.slices import with_product_key, filter_current_snapshot
from offermart.sources.warehouse import Warehouse

# Minimum fraction of a product name's words that a variant must retain.
MIN_NAME_COVERAGE = 0.4

_MAX_OMITTED_WORDS = 3


def build_name_variants(products: DataFrame, linked_listings: DataFrame) -> DataFrame:
    """Return the `best` product per site and variant hash (`form`), as a struct sorting best first.

    Products rank by most shared words, then fewest omitted words, then most linked listings.
    """
    name_length = F.size("hashes")
    trimmed_names = (
        F.slice("hashes", 1 + front, F.greatest(name_length - front - back, F.lit(0)))
        for front in (0, 1)
        for back in (0, 1)
    )
    shared_words = F.size("core") - F.col("left_out").isNotNull().cast("int")
    sort_key = F.struct(
        (-shared_words).alias("minus_shared"),
        name_length.alias("name_words"),
        (-or_zero("listings")).alias("minus_listings"),
        "prd_product_id",
    )
    return (
        products.select(*PRODUCT_KEY, _word_hashes("prd_name"))
        .join(
            count_by(linked_listings, *PRODUCT_KEY, name="listings"),
            PRODUCT_KEY,
            "left",
        )
        .withColumn("core", F.explode(F.array(*trimmed_names)))
        .withColumn("whole", _combine_hashes(F.col("core")))
        .withColumn(
            "left_out", F.explode(F.array_append("core", F.lit(None).cast("bigint")))
        )
        .filter((shared_words > 0) & (shared_words >= MIN_NAME_COVERAGE * name_length))
        .groupBy(SITE, F.col("whole").bitwiseXOR(or_zero("left_out")).alias("form"))
        .agg(F.min(sort_key).alias("best"))
    )


def build_blocking_keys(products: DataFrame) -> DataFrame:
    """Return the variant `lengths` per site and `word`, using each product name's rarest words.

    A variant omits at most three words, so it always contains one of the name's four rarest.
    """
    hashed_names = products.select(*PRODUCT_KEY, _word_hashes("prd_name"))
    tokens = hashed_names.select(
        *PRODUCT_KEY, F.size("hashes").alias("words"), F.explode("hashes").alias("word")
    )
    token_counts = skew_join(
        tokens, count_by(tokens, SITE, "word", name="names"), [SITE, "word"], "inner"
    )
    min_length = F.greatest(F.col("words") - _MAX_OMITTED_WORDS, F.lit(1))
    return (
        top_n_per_group(
            token_counts, PRODUCT_KEY, ["names", "word"], _MAX_OMITTED_WORDS + 1
        )
        .select(
            SITE, "word", F.explode(F.sequence(min_length, "words")).alias("length")
        )
        .groupBy(SITE, "word")
        .agg(F.collect_set("length").alias("lengths"))
    )


def match_titles(
    listings: DataFrame, variants: DataFrame, blocking_keys: DataFrame
) -> DataFrame:
    """Replace each distinct listing's title with `matched_product_id` and `score`, null if unmatched.

    The score is the Dice coefficient of the words in the title and the product name.
    """
    passthrough_cols = [name for name in listings.columns if name != "ite_item_title"]
    titles = stage(listings.select(*passthrough_cols, _word_hashes("ite_item_title")))
    title_length = F.size("hashes")
    position = F.col("place") + 1
    ngram_size = F.col("run")
    tokens = titles.select(
        *LISTING_KEY,
        title_length.alias("words"),
        F.posexplode("hashes").alias("place", "word"),
    )
    starts = F.sequence(
        F.greatest(position - ngram_size + 1, F.lit(1)),
        F.least(position, F.col("words") - ngram_size + 1),
    )
    spans = (
        skew_join(tokens, blocking_keys, [SITE, "word"], "inner")
        .withColumn("run", F.explode("lengths"))
        .filter("run <= words")
        .withColumn("start", F.explode(starts))
        .groupBy(*LISTING_KEY)
        .agg(F.collect_set(F.struct("start", "run")).alias("spans"))
    )
    ngrams = stage(
        titles.join(spans, LISTING_KEY)
        .select(*LISTING_KEY, "hashes", F.inline("spans"))
        .select(
            *LISTING_KEY,
            _combine_hashes(F.slice("hashes", F.col("start"), ngram_size)).alias(
                "form"
            ),
        )
    )
    matches = skew_join(ngrams, variants, [SITE, "form"], "inner")
    best_matches = matches.groupBy(*LISTING_KEY).agg(F.min("best").alias("best"))
    return titles.join(best_matches, LISTING_KEY, "left").select(
        *passthrough_cols,
        F.col("best.prd_product_id").alias("matched_product_id"),
        (
            -2 * F.col("best.minus_shared") / (title_length + F.col("best.name_words"))
        ).alias("score"),
    )


def listing_product_matching(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Suggest a catalog product for this month's listings and for unlinked listings."""
    warehouse = Warehouse(spark, source_dir)
    listings = filter_current_snapshot(warehouse["listings"], params)
    started_before_month = F.col("ite_auction_start") < params.month_to_date.first
    is_established = (
        F.col("ctlg_prod_id").isNotNull() & started_before_month
    ).eqNullSafe(True)
    linked_listings = (
        with_product_key(listings.filter(is_established))
        .select(*PRODUCT_KEY, "ite_item_id")
        .distinct()
    )
    candidates = listings.filter(~is_established).select(
        *LISTING_KEY, "ctlg_prod_id", "ite_item_title"
    )
    products = warehouse["catalog_products"]
    variants = build_name_variants(products, linked_listings)
    blocking_keys = build_blocking_keys(products)
    return match_titles(candidates.distinct(), variants, blocking_keys)


def _word_hashes(text_col: str) -> Column:
    return F.transform(words(text_col), lambda word: F.xxhash64(word)).alias("hashes")


def _combine_hashes(hashes: Column) -> Column:
    """XOR word hashes into one order-independent hash. XORing a word again removes it."""
    return F.aggregate(
        hashes,
        F.lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
