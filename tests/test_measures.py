from decimal import Decimal as D

import pytest

from tests import fixtures as fx
from tillroll.operators import dashboard


def _star(spark):
    return fx.sales(spark), fx.products(spark), fx.customers(spark), fx.reps(spark)


def test_headline_measures(spark):
    r = dashboard.kpi_measures(*_star(spark)).collect()[0]
    assert (r.total_revenue, r.total_profit, r.total_orders, r.total_units) == \
        (D("673.08"), D("268.06"), 6, 13)
    assert r.profit_margin_pct == pytest.approx(39.8259, abs=1e-4)
    assert r.avg_order_value == pytest.approx(112.18, abs=1e-9)


def test_targets_and_achievement(spark):
    targets = fx.targets(spark)
    assert dashboard.total_target_revenue(targets).collect()[0][0] == D("1500.00")
    r = dashboard.target_achievement(*_star(spark), targets).collect()[0]
    assert r.target_achievement_pct == pytest.approx(44.872, abs=1e-6)


def test_completed_revenue_and_region_split(spark):
    assert dashboard.completed_revenue(*_star(spark)).collect()[0][0] == D("484.08")
    regions = {r.region: (r.total_revenue, r.share)
               for r in dashboard.revenue_by_region(*_star(spark)).collect()}
    assert regions["North"][0] == D("659.00") and regions["South"][0] == D("14.08")
    assert sum(s for _, s in regions.values()) == pytest.approx(1.0)


def test_alert_is_strictly_below_threshold(spark):
    at = dashboard.revenue_alert(*_star(spark), threshold=D("673.08")).collect()[0]
    above = dashboard.revenue_alert(*_star(spark), threshold=D("673.09")).collect()[0]
    assert (at.breached, above.breached) == (False, True)


def test_empty_selection_gives_null_sums_and_zero_ratios(spark):
    r = dashboard.region_slice(*_star(spark), regions=["West"]).collect()[0]
    assert (r.total_revenue, r.total_orders, r.profit_margin_pct, r.avg_order_value) == \
        (None, 0, 0.0, 0.0)


def test_region_slice_ignores_spelling(spark):
    r = dashboard.region_slice(*_star(spark), regions=["north  ", "SOUTH"]).collect()[0]
    assert r.total_revenue == D("673.08")
    everything = dashboard.region_slice(*_star(spark), regions=[]).collect()[0]
    assert everything.total_revenue == D("673.08")


def test_daily_alert_covers_quiet_days(spark):
    out = dashboard.daily_revenue_alert(*_star(spark)).collect()
    assert len(out) == 16  # 2024-02-29 to 2024-03-15
    assert sum(1 for r in out if r.revenue == 0) == 13
