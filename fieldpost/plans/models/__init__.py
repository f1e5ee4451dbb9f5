"""Forecasting, prediction and outlier detection jobs based on historical requests."""

from fieldpost.plans.models.demand import item_demand_forecast
from fieldpost.plans.models.outliers import unusual_phone_activity, unusual_rep_activity
from fieldpost.plans.models.return_risk import return_risk_model
from fieldpost.plans.models.transit_time import transit_time_model

__all__ = [
    "item_demand_forecast",
    "return_risk_model",
    "transit_time_model",
    "unusual_phone_activity",
    "unusual_rep_activity",
]
