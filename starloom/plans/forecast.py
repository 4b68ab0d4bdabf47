"""Forecast of which open offers will be accepted, learned from the answered ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import asc, sort_keys

# Ranks and preference orders from here on are judged alike, which bounds the table of rates.
_LAST_BIN = 20
_CELL = ["fold", "rank", "choice"]


def _others(column: str, *level: str) -> Column:
    """Sum over all applicants of a level outside the row's own fold."""
    return F.sum(column).over(Window.partitionBy(*level)) - F.sum(column).over(Window.partitionBy("fold", *level))


def forecast_acceptances(fact: DataFrame, folds: int = 10, strength: float = 20.0) -> DataFrame:
    """Every answered or open offer with the probability that it is or will be accepted.

    An applicant mostly accepts the offer they prefer among those they have, so
    offers are judged by their rank among the applicant's offers and by their
    preference order. The probability is the share of such offers that were
    accepted; where few were answered it leans on the share of that rank, and then
    on that of all offers (``strength`` is the number of answers that weigh as much
    as the broader share). With no answers at all it is one half.

    Applicants are dealt into ``folds`` groups and judged by the answers of the
    other groups only, so nobody's own answers count, whether on answered or on
    open offers. Offers with unclear responses count in ranks but are left out of the
    result. Missing preference orders rank last and are a group of their own.
    """
    response = F.col("response")
    by_preference = Window.partitionBy("applicant_id").orderBy(*sort_keys(asc("preference_order"), asc("preference_id")))
    offers = fact.where(F.col("offer_status") == "Offered").select(
        "applicant_id",
        "course_code",
        "application_year",
        F.when(response.isin("Accepted", "Declined"), False).when(response.isNull() | (response == "Pending"), True).alias("is_open"),
        (response == "Accepted").alias("accepted"),
        F.pmod(F.xxhash64("applicant_id"), F.lit(folds)).alias("fold"),
        F.least(F.row_number().over(by_preference), F.lit(_LAST_BIN)).alias("rank"),
        F.coalesce(F.least(F.greatest("preference_order", F.lit(0)), F.lit(_LAST_BIN)), F.lit(-1)).alias("choice"),
    )
    offers = offers.where(F.col("is_open").isNotNull())
    cells = offers.groupBy(*_CELL).agg(F.count_if(~F.col("is_open")).alias("n"), F.count_if("accepted").alias("yes"))
    share = (_others("yes") + 1) / (_others("n") + 2)
    for level in (["rank"], ["rank", "choice"]):
        share = (_others("yes", *level) + strength * share) / (_others("n", *level) + strength)
    rates = cells.select(*_CELL, share.alias("acceptance_probability"))
    return offers.join(rates, _CELL).select(
        "applicant_id", "course_code", "application_year", "is_open", "acceptance_probability"
    )
