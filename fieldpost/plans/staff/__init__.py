"""Jobs based on the management hierarchy in the staff roster."""

from fieldpost.plans.staff.chains import escalate_held_digests, management_chain_totals
from fieldpost.plans.staff.roster import rep_participation, reroute_by_roster

__all__ = [
    "escalate_held_digests",
    "management_chain_totals",
    "rep_participation",
    "reroute_by_roster",
]
