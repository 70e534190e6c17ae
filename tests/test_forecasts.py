"""Traffic forecasts and purchase chances. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.plans.forecast import daily_event_counts, traffic_anomalies, traffic_anomalies_report
from tidemark.plans.propensity import (
    MEASURES,
    purchase_propensity,
    purchase_propensity_report,
    views_from,
)

D = dt.date(2026, 3, 31)
DAILY = "user_pseudo_id string, event_date date, " + ", ".join(f"{name} double" for name in MEASURES)


def back(days: int) -> dt.date:
    return D - dt.timedelta(days=days)


def test_drops_and_peaks_are_flagged_and_weekends_are_not(spark):
    pick = random.Random(1)
    rows = []
    for age in range(84):
        weekend = back(age).weekday() >= 5
        usual = 100 if weekend else 1000
        rows.append(("page_view", back(age), {12: 300, 20: 2500}.get(age, usual + pick.randint(-20, 20))))
        # This one isn't recorded on weekends.
        if not weekend and age != 5:
            rows.append(("purchase", back(age), 50 + pick.randint(-5, 5)))
        if age < 15:
            rows.append(("search", back(age), 1 + 1000 * (age == 3)))
    events = spark.createDataFrame(rows, "event_name string, event_date date, n int").selectExpr(
        "event_name", "event_date", "explode(sequence(1, n))"
    )
    found = {(r.event_name, r.event_date): r for r in traffic_anomalies(daily_event_counts(events, D)).collect()}
    assert len(found) == 84 + 84 + 15
    odd = {key: r.verdict for key, r in found.items() if r.verdict not in (None, "normal")}
    assert odd == {("page_view", back(12)): "drop", ("page_view", back(20)): "peak", ("purchase", back(5)): "drop"}
    assert found["purchase", back(5)].events == 0
    assert all(found["search", back(age)].verdict is None for age in range(15))
    assert traffic_anomalies(daily_event_counts(events.limit(0), D)).count() == 0


def test_nothing_after_the_date_describes_a_visitor(spark):
    rows = [
        ("a", back(40), *[1.0] * 7),
        ("a", back(10), *[2.0] * 7),
        ("a", back(7), *[3.0] * 7),
        ("a", back(6), *[100.0] * 7),
        ("b", back(3), *[1.0] * 7),
        ("c", back(8), *[1.0] * 7),
        ("c", back(0), *[1.0] * 5, 0.0, 1.0),
    ]
    views = {r.user_pseudo_id: r for r in views_from(spark.createDataFrame(rows, DAILY), [back(7)]).collect()}
    assert set(views) == {"a", "c"}
    assert (views["a"].sessions, views["a"].active_days, views["a"].days_since_last, views["a"].buys) == (5, 2, 0, 1)
    assert (views["c"].days_since_last, views["c"].buys) == (1, 0)


def test_later_purchases_are_foreseen_better_than_by_the_base_rate(spark):
    pick = random.Random(2)
    rows = []
    for number in range(600):
        keen = number % 4 == 0
        for age in range(70):
            if pick.random() < 0.2:
                bought = float(pick.random() < (0.5 if keen else 0.02))
                rows.append((f"v{number}", back(age), 1.0, 3.0, 1.0, float(keen), bought, bought, 10.0))
    days = spark.createDataFrame(rows, DAILY)
    chances = purchase_propensity(days, back(7)).collect()
    buyers = {r[0] for r in rows if r[1] > back(7) and r[7]}
    truth = [float(r.user_pseudo_id in buyers) for r in chances]
    rate = sum(truth) / len(truth)
    error = sum((r.probability - t) ** 2 for r, t in zip(chances, truth)) / len(truth)
    assert error < 0.8 * rate * (1 - rate)


def test_scores_come_from_plain_expressions(spark):
    rows = [(f"v{n}", back(age), 1.0, 1.0, 0.0, 0.0, 0.0, float(n % 2), 1.0) for n in range(8) for age in (0, 5, 9)]
    chances = purchase_propensity(spark.createDataFrame(rows, DAILY), D)
    # A function that holds the fitted model would have to be sent to every task.
    assert "UDF" not in chances._jdf.queryExecution().toString()
    assert {r.probability > 0.5 for r in chances.collect() if int(r.user_pseudo_id[1:]) % 2} == {True}


def test_without_buyers_every_chance_is_the_base_rate(spark):
    rows = [("a", back(age), 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0) for age in (0, 9)]
    days = spark.createDataFrame(rows, DAILY)
    assert [r.probability for r in purchase_propensity(days, D).collect()] == [0.0]
    assert purchase_propensity(days.limit(0), D).count() == 0


def test_reports_over_exports_with_nulls(spark, odd, sf0001):
    for root in (odd, sf0001):
        assert traffic_anomalies_report(spark, root).count() > 0
        rows = purchase_propensity_report(spark, root).collect()
        assert rows and all(0 <= r.probability <= 1 for r in rows)
        assert len({r.user_pseudo_id for r in rows}) == len(rows)
