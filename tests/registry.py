"""Queries with SQL that states their result, for the DuckDB comparisons."""

from repdesk.plans import branch_sales as bs

SQL_CHECKED = {
    "daily_branch_sales": (bs.daily_branch_sales_job, bs.DAILY_BRANCH_SALES_SQL),
    "branch_sales_trend": (bs.branch_sales_trend_job, bs.BRANCH_SALES_TREND_SQL),
    "daily_sales_moving_average": (bs.daily_sales_moving_average_job, bs.DAILY_SALES_MOVING_AVERAGE_SQL),
    "daily_sales_anomalies": (bs.daily_sales_anomalies_job, bs.DAILY_SALES_ANOMALIES_SQL),
    "sales_rollup_zone_branch_month": (bs.sales_rollup_zone_branch_month_job, bs.SALES_ROLLUP_ZONE_BRANCH_MONTH_SQL),
    "hourly_sales_heatmap": (bs.hourly_sales_heatmap_job, bs.HOURLY_SALES_HEATMAP_SQL),
    "basket_stats": (bs.basket_stats_job, bs.BASKET_STATS_SQL),
    "delivery_attach_rate": (bs.delivery_attach_rate_job, bs.DELIVERY_ATTACH_RATE_SQL),
}

from repdesk.plans import rep_sales as rs

SQL_CHECKED.update({
    "monthly_rep_sales": (rs.monthly_rep_sales_job, rs.MONTHLY_REP_SALES_SQL),
    "quota_current": (rs.quota_current_job, rs.QUOTA_CURRENT_SQL),
    "quota_attainment": (rs.quota_attainment_job, rs.QUOTA_ATTAINMENT_SQL),
    "rep_leaderboard": (rs.rep_leaderboard_job, rs.REP_LEADERBOARD_SQL),
    "manager_rollup_sales": (rs.manager_rollup_sales_job, rs.MANAGER_ROLLUP_SALES_SQL),
})

from repdesk.plans import product_sales as ps

SQL_CHECKED.update({
    "sales_cube_category_channel": (ps.sales_cube_category_channel_job, ps.SALES_CUBE_CATEGORY_CHANNEL_SQL),
    "category_month_pivot": (ps.category_month_pivot_job, ps.CATEGORY_MONTH_PIVOT_SQL),
    "credit_note_rate": (ps.credit_note_rate_job, ps.CREDIT_NOTE_RATE_SQL),
    "top_products_by_branch": (ps.top_products_by_branch_job, ps.TOP_PRODUCTS_BY_BRANCH_SQL),
    "product_abc_classes": (ps.product_abc_classes_job, ps.PRODUCT_ABC_CLASSES_SQL),
})

from repdesk.plans import customers as cu

SQL_CHECKED.update({
    "account_activity_status": (cu.account_activity_status_job, cu.ACCOUNT_ACTIVITY_STATUS_SQL),
    "reactivation_targets": (cu.reactivation_targets_job, cu.REACTIVATION_TARGETS_SQL),
    "rfm_scores": (cu.rfm_scores_job, cu.RFM_SCORES_SQL),
    "cohort_retention": (cu.cohort_retention_job, cu.COHORT_RETENTION_SQL),
    "purchase_overdue_accounts": (cu.purchase_overdue_accounts_job, cu.PURCHASE_OVERDUE_ACCOUNTS_SQL),
    "account_360": (cu.account_360_job, cu.ACCOUNT_360_SQL),
    "customer_lifetime_value": (cu.customer_lifetime_value_job, cu.CUSTOMER_LIFETIME_VALUE_SQL),
    "orphaned_portfolios": (cu.orphaned_portfolios_job, cu.ORPHANED_PORTFOLIOS_SQL),
    "rep_portfolio_penetration": (cu.rep_portfolio_penetration_job, cu.REP_PORTFOLIO_PENETRATION_SQL),
    "portfolio_coverage_gaps": (cu.portfolio_coverage_gaps_job, cu.PORTFOLIO_COVERAGE_GAPS_SQL),
    "cross_sell_categories": (cu.cross_sell_categories_job, cu.CROSS_SELL_CATEGORIES_SQL),
    "new_vs_returning_sales": (cu.new_vs_returning_sales_job, cu.NEW_VS_RETURNING_SALES_SQL),
    "pareto_accounts": (cu.pareto_accounts_job, cu.PARETO_ACCOUNTS_SQL),
})

from repdesk.plans import activities as ac

SQL_CHECKED.update({
    "contact_funnel": (ac.contact_funnel_job, ac.CONTACT_FUNNEL_SQL),
    "rep_work_sessions": (ac.rep_work_sessions_job, ac.REP_WORK_SESSIONS_SQL),
    "rep_daily_productivity": (ac.rep_daily_productivity_job, ac.REP_DAILY_PRODUCTIVITY_SQL),
    "callback_followup": (ac.callback_followup_job, ac.CALLBACK_FOLLOWUP_SQL),
    "best_hour_to_call": (ac.best_hour_to_call_job, ac.BEST_HOUR_TO_CALL_SQL),
    "contact_sale_attribution": (ac.contact_sale_attribution_job, ac.CONTACT_SALE_ATTRIBUTION_SQL),
    "campaign_performance": (ac.campaign_performance_job, ac.CAMPAIGN_PERFORMANCE_SQL),
})

from repdesk.plans import leads as le

SQL_CHECKED.update({
    "lead_ingest": (le.lead_ingest_job, le.LEAD_INGEST_SQL),
    "lead_dedup_by_email": (le.lead_dedup_by_email_job, le.LEAD_DEDUP_BY_EMAIL_SQL),
    "lead_account_match": (le.lead_account_match_job, le.LEAD_ACCOUNT_MATCH_SQL),
    "lead_conversion": (le.lead_conversion_job, le.LEAD_CONVERSION_SQL),
    "lead_response_time": (le.lead_response_time_job, le.LEAD_RESPONSE_TIME_SQL),
})

from repdesk.plans import prices as pr

SQL_CHECKED.update({
    "price_history_clean": (pr.price_history_clean_job, pr.PRICE_HISTORY_CLEAN_SQL),
    "price_list_snapshot": (pr.price_list_snapshot_job, pr.PRICE_LIST_SNAPSHOT_SQL),
    "line_list_price_asof": (pr.line_list_price_asof_job, pr.LINE_LIST_PRICE_ASOF_SQL),
    "discount_audit": (pr.discount_audit_job, pr.DISCOUNT_AUDIT_SQL),
    "price_change_impact": (pr.price_change_impact_job, pr.PRICE_CHANGE_IMPACT_SQL),
})

from repdesk.plans import documents as do
from repdesk.plans import quality as qu

SQL_CHECKED.update({
    "invoice_total_mismatch": (do.invoice_total_mismatch_job, do.INVOICE_TOTAL_MISMATCH_SQL),
    "folio_gaps": (do.folio_gaps_job, do.FOLIO_GAPS_SQL),
    "invoice_ingest": (do.invoice_ingest_job, do.INVOICE_INGEST_SQL),
    "invoice_quarantine": (do.invoice_quarantine_job, do.INVOICE_QUARANTINE_SQL),
    "data_quality_report": (qu.data_quality_report_job, qu.DATA_QUALITY_REPORT_SQL),
})

from repdesk.plans import baskets as bk

SQL_CHECKED.update({
    "product_pair_affinity": (bk.product_pair_affinity_job, bk.PRODUCT_PAIR_AFFINITY_SQL),
})

from repdesk.streaming import incremental as inc

SQL_CHECKED.update({
    "incremental_monthly_sales": (inc.incremental_monthly_sales_job, inc.INCREMENTAL_MONTHLY_SALES_SQL),
})

SQL_CHECKED.update({
    "rep_call_list_export": (inc.rep_call_list_export_job, inc.REP_CALL_LIST_EXPORT_SQL),
})

SQL_CHECKED.update({
    "quote_conversion": (ac.quote_conversion_job, ac.QUOTE_CONVERSION_SQL),
})

SQL_CHECKED.update({
    "reactivation_outcomes": (cu.reactivation_outcomes_job, cu.REACTIVATION_OUTCOMES_SQL),
})

SQL_CHECKED.update({
    "status_migration": (cu.status_migration_job, cu.STATUS_MIGRATION_SQL),
})

from repdesk.plans import credit_notes as cn

SQL_CHECKED.update({
    "credit_note_reconciliation": (cn.credit_note_reconciliation_job, cn.CREDIT_NOTE_RECONCILIATION_SQL),
})

from repdesk.plans import consent as co

SQL_CHECKED.update({
    "lead_consent_erasure": (co.lead_consent_erasure_job, co.LEAD_CONSENT_ERASURE_SQL),
})

from repdesk.plans import merging as me

SQL_CHECKED.update({
    "customer_merge": (me.customer_merge_job, me.CUSTOMER_MERGE_SQL),
})

from repdesk.plans import commissions as cm

SQL_CHECKED.update({
    "commission_statements": (cm.commission_statements_job, cm.COMMISSION_STATEMENTS_SQL),
    "overlapping_contacts": (ac.overlapping_contacts_job, ac.OVERLAPPING_CONTACTS_SQL),
})

from repdesk.plans import repurchases as rp

SQL_CHECKED.update({
    "repurchase_curves": (rp.repurchase_curves_job, rp.REPURCHASE_CURVES_SQL),
    "contact_uplift": (rp.contact_uplift_job, rp.CONTACT_UPLIFT_SQL),
})

from repdesk.streaming import callbacks as cb

SQL_CHECKED.update({
    "stream_callback_alerts": (cb.stream_callback_alerts_job, cb.STREAM_CALLBACK_ALERTS_SQL),
})
