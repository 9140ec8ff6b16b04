"""Per-row money against exact Decimal arithmetic on random inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.functions import money

CENT = Decimal("0.01")
prices = st.integers(min_value=-99_999_999, max_value=99_999_999).map(lambda c: Decimal(c) / 100)
rates = st.integers(min_value=-50, max_value=150).map(lambda c: Decimal(c) / 100)
quantities = st.integers(min_value=-500, max_value=500)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(quantities, prices, rates, prices), min_size=1, max_size=60))
def test_revenue_and_profit_round_half_away_from_zero(spark, rows):
    expected = []
    data = []
    for i, (q, p, d, c) in enumerate(rows):
        rev = (q * p * (1 - d)).quantize(CENT, rounding=ROUND_HALF_UP)
        prof = (q * (p * (1 - d) - c)).quantize(CENT, rounding=ROUND_HALF_UP)
        if abs(rev) >= Decimal("1e10") or abs(prof) >= Decimal("1e10"):
            continue
        expected.append((i, rev, prof))
        data.append((i, None, 1, 1, 1, q, p, d, c, "Completed", "Direct"))
    if not data:
        return
    df = spark.createDataFrame(data, schemas.SALE_HISTORY)
    got = sorted((r.sale_id, r.revenue, r.profit) for r in
                 money.with_money(df).select("sale_id", "revenue", "profit").collect())
    assert got == expected
