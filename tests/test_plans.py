"""Physical-plan properties the jobs rely on for large inputs."""

import os

from repdesk.plans import branch_sales, customers


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_lines_shuffled_once_and_filters_pushed(spark, data_root, capsys):
    plan = _plan(branch_sales.daily_branch_sales_job(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert plan.count("hashpartitioning(invoice_id") == 1
    assert "REPARTITION_BY_COL" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,issued)" in plan
    assert "ReadSchema: struct<invoice_id:bigint,line_no:int,qty:decimal(12,3)" in plan


def test_top_k_limited_before_shuffle(spark, data_root, capsys):
    plan = _plan(customers.reactivation_targets_job(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
