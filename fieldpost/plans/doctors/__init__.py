"""Jobs that analyse the doctors who receive samples."""

from fieldpost.plans.doctors.identity import (
    doctor_identity_clusters,
    similar_doctor_names,
)
from fieldpost.plans.doctors.participation import (
    division_doctor_overlap,
    doctor_participation_by_month,
)
from fieldpost.plans.doctors.repeats import repeat_requests, repeat_return_doctors

__all__ = [
    "division_doctor_overlap",
    "doctor_identity_clusters",
    "doctor_participation_by_month",
    "repeat_requests",
    "repeat_return_doctors",
    "similar_doctor_names",
]
