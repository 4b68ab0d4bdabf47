"""The simulated offer round against choosing one by one, and the acceptance forecast on answers with a known pattern."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import offer_round
from starloom.plans.forecast import forecast_acceptances
from starloom.plans.mart import offers_by_state_at_offer
from starloom.plans.offer_round import simulate_offer_round
from starloom.session import materialize

PREFERENCE = (
    "preference_id string, applicant_id long, course_code string, application_year int, preference_order int,"
    " offer_status string, response string"
)
BEST = "applicant_id long, atar_score decimal(5,2)"


def choose_one_by_one(rows, scores):
    left = Counter((year, course) for _, _, course, year, _, _, response in rows if response == "Accepted")
    wishes = {}
    for name, applicant, course, year, order, _, _ in rows:
        wishes.setdefault((applicant, year), []).append((order is None, order or 0, name, order, course))
    found = []
    for (applicant, year), wished in sorted(wishes.items(), key=lambda w: (-(scores.get(w[0][0]) or 0), w[0][0])):
        if scores.get(applicant) is None:
            continue
        for _, _, _, order, course in sorted(wished):
            if left[year, course]:
                left[year, course] -= 1
                found.append((applicant, year, course, order, scores[applicant]))
                break
    return sorted(found, key=str)


@pytest.mark.parametrize("block_turns", [3, 1 << 16])
def test_round_equals_choosing_one_by_one(spark, block_turns):
    draw, rows, scores = random.Random(7), [], {}
    for applicant in range(1, 151):
        # Few different scores, so that many tie; some applicants have none.
        if applicant % 11:
            scores[applicant] = Decimal(draw.randrange(60, 75)) if applicant % 7 else None
        for year in draw.sample([2025, 2026, None], 2):
            # The first course holds a large share of all preferences.
            for course in {"C0", *draw.sample(["C1", "C2", "C3", "C4", "C5"], 3)} if applicant % 3 else {"C0"}:
                response = draw.choice(["Accepted", "Declined", "accepted", None]) if course != "C5" else None
                rows.append((f"P{len(rows)}", applicant, course, year, draw.choice([1, 2, 3, None]), None, response))
    best = spark.createDataFrame([*scores.items(), (None, Decimal(99))], BEST)
    got = simulate_offer_round(spark.createDataFrame(rows, PREFERENCE), best, block_turns)
    assert got.columns == ["applicant_id", "application_year", "course_code", "preference_order", "atar_score"]
    assert sorted(map(tuple, got.collect()), key=str) == choose_one_by_one(rows, scores)


def test_round_without_preferences(spark):
    nobody = spark.createDataFrame([], BEST)
    assert simulate_offer_round(spark.createDataFrame([], PREFERENCE), nobody).collect() == []


def made_offers(draw, applicants=600):
    """Made up: most applicants accept the first offer on their list and decline the others; some have not answered."""
    rows = []
    for applicant in range(applicants):
        for k, order in enumerate(sorted(draw.sample(range(1, 9), 3))):
            answer = ("Accepted" if draw.random() < (0.9, 0.1, 0.05)[k] else "Declined") if applicant % 4 else draw.choice(["Pending", None])
            rows.append((f"P{applicant}-{k}", applicant, f"C{k}", 2025, order, "Offered", answer))
    return rows


def test_forecast_tells_accepted_from_declined_offers(spark):
    rows = made_offers(random.Random(3))
    odd = [
        ("X1", 1, "C8", None, None, "Offered", None),
        ("X2", 1, "C9", 2025, 4, "Not Offered", "Accepted"),
        ("X3", 2, "C9", 2025, None, "Offered", "DECLINED"),
    ]
    got = forecast_acceptances(spark.createDataFrame(rows + odd, PREFERENCE)).collect()
    assert len(got) == len(rows) + 1
    chance = {(r["applicant_id"], r["course_code"]): r["acceptance_probability"] for r in got}
    assert all(0 <= p <= 1 for p in chance.values())
    assert {r["is_open"] for r in got if r["applicant_id"] % 4 == 0} == {True}
    accepted = [chance[a, c] for _, a, c, _, _, _, answer in rows if answer == "Accepted"]
    declined = [chance[a, c] for _, a, c, _, _, _, answer in rows if answer == "Declined"]
    better = sum((p > q) + (p == q) / 2 for p in accepted for q in declined)
    assert better > 0.85 * len(accepted) * len(declined)
    answered = accepted + declined
    assert abs(sum(answered) / len(answered) - len(accepted) / len(answered)) < 0.05


def test_own_answers_do_not_count(spark):
    rows = made_offers(random.Random(5), 80)
    turned = {"Accepted": "Declined", "Declined": "Accepted"}
    other = [(*r[:6], turned[r[6]]) if r[1] == 7 else r for r in rows]

    def chances(table):
        return sorted(map(tuple, forecast_acceptances(spark.createDataFrame(table, PREFERENCE)).where("applicant_id = 7").collect()))

    assert chances(rows) == chances(other)


def test_forecast_without_answers(spark):
    one = forecast_acceptances(spark.createDataFrame([("P1", 1, "C1", None, None, "Offered", None)], PREFERENCE))
    assert [tuple(r) for r in one.collect()] == [(1, "C1", None, True, 0.5)]
    assert forecast_acceptances(spark.createDataFrame([], PREFERENCE)).collect() == []


def test_open_preferences_of_an_applicant_lie_together(spark, monkeypatch):
    written = []

    def keep(df, purpose="stage"):
        written.append((purpose, materialize(df, purpose)))
        return written[-1][1]

    monkeypatch.setattr(offer_round, "materialize", keep)
    names = "preference_id string, applicant_id long, course_code string, preference_order int, application_year int, response string"
    rows = [(f"P{a}-{c}", a, f"C{c}", c, 2025, "Accepted") for c in range(4) for a in range(40)]
    scores = spark.range(40).selectExpr("id AS applicant_id", "CAST(id AS decimal(5,2)) AS atar_score")
    assert offer_round.simulate_offer_round(spark.createDataFrame(rows, names).repartition(7), scores).count() == 40
    left = next(df for purpose, df in written if purpose == "open-preferences")
    files = left.groupBy("applicant_id").agg(F.count_distinct("_metadata.file_name").alias("files"))
    assert left.count() == 160 and files.where("files > 1").isEmpty()


def test_both_states_come_from_one_reading_of_the_history(spark, tmp_path):
    versions = "SELECT 1L AS applicant_id, {} AS state, DATE'{}' AS valid_from, {} AS valid_to, {} AS is_current"
    old = spark.sql(versions.format("'NSW'", "2024-01-01", "DATE'2025-01-01'", "false"))
    old.union(spark.sql(versions.format("'VIC'", "2025-01-01", "CAST(NULL AS date)", "true"))).write.parquet(f"{tmp_path}/history")
    offers = "SELECT {} AS applicant_id, 2025 AS application_year, 'Offered' AS offer_status, DATE'{}' AS offer_date, '{}' AS response"
    days = [("1L", "2024-06-01", "Accepted"), ("1L", "2025-01-01", "Declined"), ("1L", "2023-01-01", "Declined"), ("2L", "2024-06-01", "Accepted")]
    fact = spark.sql(" UNION ALL ".join(offers.format(*d) for d in days))
    found = offers_by_state_at_offer(fact, spark.read.parquet(f"{tmp_path}/history"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {tuple(r) for r in found.collect()} == {
        (2025, "NSW", "VIC", 1, 1), (2025, "VIC", "VIC", 1, 0), (2025, None, "VIC", 1, 0), (2025, None, None, 1, 1)
    }
