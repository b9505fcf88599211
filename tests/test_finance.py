"""Credit control, margin, payroll and rate jobs against their SQL statements."""

import pytest

from shiftledger.plans import finance

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["invoice_aging", "client_margin_monthly", "run_payroll", "settle_back_pay", "rate_change_impact"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(getattr(finance, name)(spark, data_dir), data_dir, getattr(finance, f"{name.upper()}_SQL")) > 0
