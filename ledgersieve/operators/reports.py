"""The four compliance reports on a table of results.

They group by values as stored, so ``payment`` and ``PAYMENT`` are reported apart, and they add up
finite amounts without converting currencies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions import money
from ledgersieve.functions.ratios import percent_half_up
from ledgersieve.functions.sql import deduplicate_names, extend, literal, named
from ledgersieve.operators.period import ONE_DAY, Period

NO_CATEGORY = "(sin categoria)"

# An account raises an alert with more reviews than this in 24 hours.
TOLERATED_REVIEWS = 3

_AMOUNT = money.finite_or_null("amount")


def top_rejected_accounts(
    results: DataFrame, period: Period | None = None, top: int = 10
) -> DataFrame:
    """The accounts with the most money rejected in the period, by default the last seven days."""
    recent = (period or Period.up_to_latest(results)).rows(results)
    return get_top_rejected_accounts(aggregate_rejections(recent, "account_id"), top)


def aggregate_rejections(results: DataFrame, *keys: str) -> DataFrame:
    """Per group, the rejected rows, how many of them have an amount, and their ``total``."""
    figures = named(
        rejected_tx="count(*)", amounts=f"count({_AMOUNT})", total=money.total(_AMOUNT)
    )
    return results.where("validation_status = 'REJECTED'").groupBy(*keys).agg(*figures)


def get_top_rejected_accounts(rejections: DataFrame, top: int = 10) -> DataFrame:
    """The top of ``rejections_by`` account, with totals and means in cents."""
    figures = named(
        total_rejected_usd=money.to_cents("total"),
        avg_rejected_usd=money.mean_to_cents("total", "amounts"),
    )
    return (
        rejections.select("account_id", "rejected_tx", *figures)
        .orderBy(
            F.desc_nulls_last("total_rejected_usd"), F.asc_nulls_last("account_id")
        )
        .limit(top)
    )


def aggregate_outcomes(results: DataFrame, *keys: str) -> DataFrame:
    """The results of each group, reduced to what the two reports on all of history read.

    A row stands for ``weight`` results, of which it has the latest ``timestamp``.
    """
    kinds = ("transaction_type", "merchant_category", "country_code")
    grouped = results.groupBy(*keys, *kinds, "validation_status", "violated_rules")
    return grouped.agg(*named(weight="count(*)", timestamp="max(timestamp)"))


def compute_rejection_rates(results: DataFrame, weight: str = "1") -> DataFrame:
    """Volume and rejection rate per transaction type and merchant category, worst first.

    ``weight`` says for how many results a row stands.
    """
    rejected = f"sum(IF(validation_status = 'REJECTED', {weight}, 0))"
    rate = percent_half_up(rejected, f"sum({weight})", 1)
    category = f"coalesce(merchant_category, {literal(NO_CATEGORY)})"
    return (
        results.groupBy("transaction_type", *named(merchant_category=category))
        .agg(*named(total_tx=f"sum({weight})", rejection_rate_pct=rate))
        .orderBy(
            F.asc_nulls_last("transaction_type"),
            F.desc("rejection_rate_pct"),
            "merchant_category",
        )
    )


def pivot_rejection_rates(rates: DataFrame) -> DataFrame:
    """``rejection_rates`` as one row per type, with each category's rate or null in ``cells``."""
    categories = rates.agg(F.sort_array(F.collect_set("merchant_category"))).scalar()
    cell = "struct(name AS merchant_category, try_element_at(rates, name) AS rejection_rate_pct)"
    return (
        _group_rates_by_type(rates)
        .withColumn("categories", categories)
        .orderBy(F.asc_nulls_last("transaction_type"))
        .select(
            "transaction_type", *named(cells=f"transform(categories, name -> {cell})")
        )
    )


def rejection_rate_pivot(rates: DataFrame) -> DataFrame:
    """``rejection_rates`` as a wide table: a row per type and a column per category, however many.

    Column names must differ by more than case, so a category that clashes with an earlier one gets
    a number, as in ``dining (2)``. The empty category is headed ``(empty)``.
    """
    categories = sorted(
        name for (name,) in rates.select("merchant_category").distinct().collect()
    )
    headings = deduplicate_names(categories, ["transaction_type"])
    columns = {heading: f"in_order[{i}]" for i, heading in enumerate(headings)}
    # A generator's output is never computed again for each column that reads it.
    rows = extend(
        pivot_rejection_rates(rates),
        in_order="explode(array(cells.rejection_rate_pct))",
    )
    return rows.select("transaction_type", *named(**columns))


def top_rule_by_country(results: DataFrame, weight: str = "1") -> DataFrame:
    """The most often reported rule in each country; tied rules all appear.

    ``weight`` says for how many results a row stands.
    """
    # Counting whole rule lists first leaves only a few rows per country to split.
    lists = (
        results.where("country_code IS NOT NULL")
        .groupBy("country_code", "violated_rules")
        .agg(*named(n=f"sum({weight})"))
    )
    counts = (
        extend(
            lists,
            most_frequent_rule="explode(array_remove(split(violated_rules, '[|]'), ''))",
        )
        .groupBy("country_code", "most_frequent_rule")
        .agg(*named(violations="sum(n)"))
    )
    place = "rank() OVER (PARTITION BY country_code ORDER BY violations DESC)"
    ranked = extend(counts, place=place)
    return (
        ranked.where("place = 1")
        .drop("place")
        .orderBy("country_code", "most_frequent_rule")
    )


def review_burst_alert(
    results: DataFrame, period: Period | None = None, tolerated: int = TOLERATED_REVIEWS
) -> DataFrame:
    """The accounts with more than ``tolerated`` reviews in the period, by default the last day."""
    recent = (period or Period.up_to_latest(results, ONE_DAY)).rows(results)
    return review_alerts(aggregate_reviews(recent, "account_id"), tolerated).orderBy(
        F.desc("review_tx_24h"), F.desc_nulls_last("total_amount_usd"), "account_id"
    )


def aggregate_reviews(results: DataFrame, *keys: Column | str) -> DataFrame:
    """Per group, the number of rows in review, their first and last time, and their ``total``."""
    figures = named(
        review_tx_24h="count(*)",
        first_review="min(timestamp)",
        last_review="max(timestamp)",
        total=money.total(_AMOUNT),
    )
    return results.where("validation_status = 'REVIEW'").groupBy(*keys).agg(*figures)


def review_alerts(reviews: DataFrame, tolerated: int = TOLERATED_REVIEWS) -> DataFrame:
    """The groups of ``reviews_by`` that raise an alert, with their total in cents."""
    alerts = reviews.where(f"review_tx_24h > {literal(tolerated)}")
    return extend(alerts, total_amount_usd=money.to_cents("total")).drop("total")


def _group_rates_by_type(rates: DataFrame) -> DataFrame:
    by_category = (
        "map_from_entries(collect_list(struct(merchant_category, rejection_rate_pct)))"
    )
    return rates.groupBy("transaction_type").agg(*named(rates=by_category))
