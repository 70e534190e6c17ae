"""As-of attribution against a brute-force search over each visitor's rows."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.plans.audience import last_non_direct

DAY = 86_400_000_000


def test_last_non_direct_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    sources = [("(direct)", "(none)"), (None, None), ("google", "cpc"), ("mail", None), ("ads", "display")]
    for visitor in ["hot", "a", "b", None]:
        t = 1_770_000_000_000_000
        for _ in range(300 if visitor == "hot" else 40):
            t += rng.choice([0, 1_000_000, DAY // 3, 20 * DAY, 95 * DAY])
            s, m = rng.choice(sources)
            name = rng.choice(["purchase", "page_view", "page_view"])
            revenue = rng.choice([None, 10.0, 2.5])
            rows.append((dt.date(2026, 1, 1), visitor, t, name, s, m, {"transaction_id": None, "purchase_revenue": revenue, "total_item_quantity": None}))
    schema = (
        "event_date date, user_pseudo_id string, event_timestamp long, event_name string, "
        "session_source string, session_medium string, "
        "ecommerce struct<transaction_id:string,purchase_revenue:double,total_item_quantity:bigint>"
    )
    got = {
        (r["source"], r["medium"]): (r["purchases"], round(r["revenue"], 6))
        for r in last_non_direct(spark.createDataFrame(rows, schema)).collect()
    }
    want: dict = {}
    for d, v, t, name, s, m, ec in rows:
        if name != "purchase" or v is None:
            continue
        if s is not None and s != "(direct)":
            credit = (s, m)
        else:
            earlier = [
                (t2, s2, m2) for _, v2, t2, _, s2, m2, _ in rows
                if v2 == v and s2 is not None and s2 != "(direct)" and t2 < t and t - t2 <= 90 * DAY
            ]
            if earlier:
                latest = max(e[0] for e in earlier)
                credit = min(((s2, m2) for t2, s2, m2 in earlier if t2 == latest), key=lambda x: (x[0], x[1] is not None, x[1] or ""))
            else:
                credit = ("(direct)", "(none)")
        n, rev = want.get(credit, (0, 0.0))
        want[credit] = (n + 1, rev + (ec["purchase_revenue"] or 0.0))
    assert got == {k: (n, round(r, 6)) for k, (n, r) in want.items()}
