SELECT * FROM ({{division_measures}}) headings(
    "Affiliate", "Division", "Name", "Reps", "Doctors", "Raised", "Dispatched", "Pending", "In transit",
    "Out of stock", "Delivered", "Returned", "Bad address", "Unreachable", "Refused"
)
