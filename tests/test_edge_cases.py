"""Hand-built edge cases of the audience and summary rules.

All people, addresses and amounts here are made up for the tests.
"""

import os
from datetime import date, datetime

from canvass.plans import mailings, summary
from canvass.sources.crm import Crm

from .crm_builder import ts, write_crm

AS_OF = datetime(2025, 1, 1, 12)


def person(i, **kw):
    base = {"id": i, "email": f"p{i}@example.org", "first_name": "Ann", "last_name": "Lee",
            "city": "Town", "state": "NY", "subscription_status": "subscribed",
            "created_at": ts("2020-01-01 00:00:00"), "updated_at": ts("2020-01-01 00:00:00")}
    base.update(kw)
    return base


def action(i, user, when, source="mailing", status="complete", mailing=1):
    return {"id": i, "user_id": user, "page_id": 1, "mailing_id": mailing, "source": source,
            "status": status, "created_at": when, "updated_at": when}


def test_summary_fan_out_and_open_rate(spark, sf0001, scratch):
    # One gift of 10 by a user with two actions on one mailing that has three
    # recent opens, one of them exported twice: the joined rows repeat the gift
    # 2 x 3 times.
    root = write_crm(
        spark, sf0001, os.path.join(scratch, "crm"),
        supporters=[person(1)],
        actions=[action(1, 1, ts("2024-03-01 00:00:00")), action(2, 1, ts("2024-03-02 00:00:00"))],
        mailings=[{"id": 1, "created_at": ts("2024-01-01 00:00:00"), "status": "sent",
                   "expected_send_count": 0, "campaigner_id": None}],
        opens=[{"id": i, "user_id": 7, "mailing_id": 1, "created_at": ts("2024-12-20 00:00:00")}
               for i in (1, 2, 3, 3)],
        donations=[{"id": 10, "user_id": 1, "action_id": 1, "created_at": ts("2024-03-05 00:00:00"),
                    "updated_at": ts("2024-03-05 00:00:00"), "status": "completed",
                    "total": 10}],
        payments=[{"id": 1, "order_id": 10, "created_at": ts("2024-03-05 00:00:00"),
                   "amount": 10, "type": "sale", "status": "completed", "success": 1}])
    from decimal import Decimal
    rows = summary.donation_summary(Crm(spark, root), as_of=AS_OF).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.fundraiser_sum == Decimal("60.00") and row.number_of_donators == 6
    assert row.open_rate is None and row.mail_deployment_type == "test deployment"
    assert row.fundraiser_week == date(2024, 3, 4) and row.donator_growth is None


def test_summary_week_range_uses_truncated_week(spark, sf0001, scratch):
    def gift(i, when):
        return {"id": i, "user_id": 1, "action_id": None, "created_at": ts(when),
                "updated_at": ts(when), "status": "completed", "total": 5}

    root = write_crm(
        spark, sf0001, os.path.join(scratch, "crm"),
        supporters=[person(1)],
        donations=[gift(1, "2020-01-05 10:00:00"), gift(2, "2021-01-03 10:00:00")],
        payments=[{"id": i, "order_id": i, "created_at": ts("2021-01-01 00:00:00"), "amount": 5,
                   "type": "credit", "status": "completed", "success": 1} for i in (1, 2)])
    rows = summary.donation_summary(Crm(spark, root), date(2020, 1, 1), date(2020, 12, 31),
                                    as_of=AS_OF).collect()
    assert [r.fundraiser_week for r in rows] == [date(2020, 12, 28)]


def test_open_rate_null_on_zero_sends(spark, sf0001, scratch):
    root = write_crm(
        spark, sf0001, os.path.join(scratch, "crm"),
        mailings=[{"id": m, "created_at": ts("2024-12-01 00:00:00"), "status": "sent",
                   "expected_send_count": n, "campaigner_id": None}
                  for m, n in ((1, 43999), (2, 44000), (3, None), (4, 0))],
        opens=[{"id": 1, "user_id": 1, "mailing_id": 4, "created_at": ts("2024-12-20 00:00:00")}])
    got = {r.mailing_id: (r.mail_deployment_type, r.open_events, r.open_rate)
           for r in mailings.mailing_open_stats(Crm(spark, root), AS_OF).collect()}
    assert got == {1: ("test deployment", 0, 0.0), 2: ("actual deployment", 0, 0.0),
                   3: ("actual deployment", 0, None), 4: ("test deployment", 1, None)}
