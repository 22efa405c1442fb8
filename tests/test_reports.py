import pytest

from attrition.plans import descriptive, reports


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_dashboard_sections_agree(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = reports.dashboard_overview(spark, tables).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    customers = {r.item: r.value for r in by["kpi"]}["customers"]
    assert customers == descriptive.silver_table(spark, tables).count()
    assert sum(int(r.detail) for r in by["churn_by_tenure"]) == customers
    assert len(by["global_drivers"]) == 10


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_raw_report_sections_agree(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = reports.raw_eda_report(spark, tables).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    n = {r.item: r.value for r in by["shape"]}["rows"]
    assert n == descriptive.raw_table(spark, tables).count()
    assert sum(r.value for r in by["label_balance"]) == n
    assert sum(int(r.detail) for r in by["churn_by_contract"]) == n
    assert all(-1.0 <= r.value <= 1.0 for r in by["correlation"] if r.value is not None)
