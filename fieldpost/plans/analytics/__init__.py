"""Analytics jobs on the master table that supplement the weekly reports."""

from fieldpost.plans.analytics.incremental import incremental_division_summary
from fieldpost.plans.analytics.items import (
    approx_doctor_reach,
    item_stock_out_spells,
    top_items_per_division,
)
from fieldpost.plans.analytics.requests import (
    daily_dispatch_backlog,
    open_request_aging,
    request_outcomes,
)
from fieldpost.plans.analytics.rollups import (
    affiliate_true_totals,
    field_hierarchy_summary,
    monthly_division_summary,
)
from fieldpost.plans.analytics.sampling import review_sample
from fieldpost.plans.analytics.shipping import (
    approx_lead_time_quantiles,
    return_reason_breakdown,
    transporter_scorecard,
)

__all__ = [
    "affiliate_true_totals",
    "approx_doctor_reach",
    "approx_lead_time_quantiles",
    "daily_dispatch_backlog",
    "field_hierarchy_summary",
    "incremental_division_summary",
    "item_stock_out_spells",
    "monthly_division_summary",
    "open_request_aging",
    "request_outcomes",
    "return_reason_breakdown",
    "review_sample",
    "top_items_per_division",
    "transporter_scorecard",
]
