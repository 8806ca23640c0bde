"""Rule values of the reports: queue owners per status code, parameters'
default values and code lists. These are business rules stated as data;
the operators take them as arguments."""

from __future__ import annotations

# Default clock of the reports, used when a caller gives none.
DEFAULT_AS_OF = "2026-12-01 00:00:00"

# Status code of the group "reached preauth approval" (approved and every later state).
APPROVED_GROUP = "CD17"

# Preauth queues by case status (first match wins). EO also holds CD8 when the
# package is at least PREAUTH_EO_LIMIT.
PREAUTH_OWNERS = {
    "medco": ["CD2"],
    "mithra": ["CD6", "CD651", "CD652"],
    "pex": ["CD7", "CD12001", "CD1301"],
    "ppd": ["CD204", "CD2041", "CD210"],
    "ptd": ["CD205", "CD2058", "CD20581", "CD20591", "CD206", "CD10"],
    "eo": ["CD801", "CD217", "CD899", "CD954", "CD897"],
}
PREAUTH_EO_CODE = "CD8"
PREAUTH_EO_LIMIT = 200000
PREAUTH_OWNER_LABELS = {"medco": "Medco", "mithra": "Mithra", "pex": "PEX", "ppd": "PPD", "ptd": "PTD", "eo": "EO"}

# Claim queues of the employees' scheme by case status.
EHS_CLAIM_OWNERS = {
    "MEDCO": ["CD2"],
    "CEX": ["CD40"],
    "CPD": ["CD41", "CD44", "CD1111", "CD20052"],
    "CTD": ["CD42", "CD43", "CD47", "CD1112"],
    "JEO": ["CD45", "CD46"],
    "EO": ["CD483", "CD485", "CD486"],
    "EO_COMM": ["CD481", "CD482", "CD484", "CD489"],
    "CEO": ["CD487"],
}

# Follow-up claim queues by follow-up status.
FOLLOWUP_OWNERS = {
    "MEDCO": ["CD67", "CD70"],
    "MITHRA": ["CD62"],
    "FCX": ["CD63"],
    "FTD": ["CD64", "CD132"],
    "CH": ["CD65", "CD131"],
    "CEO": ["CD68"],
}

# Claim queues of the card holders' scheme by case status, with the bank and
# hospital queues the pending-claims register adds.
CLAIM_OWNERS = {
    "CEX": ["CD90", "CD0490"],
    "CPD": ["CD118", "CD384", "CD15741"],
    "CTD": ["CD1181", "CD1182", "CD1194", "CD1195", "CD1197"],
    "JEO": ["CD1186", "CD1193"],
    "EO": ["CD1185", "CD1191", "CD1192", "CD119"],
    "CEO": ["CD354", "CD1354", "CDP1354"],
}
PENDING_CLAIM_OWNERS = {
    **CLAIM_OWNERS,
    "Bank/CFMS": ["CD146", "CD1252", "CD145", "CD1253"],
    "Hospital": ["CD121", "CD1190"],
}
# The SLA register's queues: CEX without CD0490 and EO without CD119.
SLA_CLAIM_OWNERS = {
    "CEX": ["CD90"],
    "CPD": ["CD118", "CD384", "CD15741"],
    "CTD": ["CD1181", "CD1182", "CD1194", "CD1195", "CD1197"],
    "JEO": ["CD1186", "CD1193"],
    "EO": ["CD1185", "CD1191", "CD1192"],
    "CEO": ["CD354", "CD1354", "CDP1354"],
}

# Waiting buckets.
HOUR_BUCKETS = ["<12 hrs", "12 to 24 hrs", ">24 hrs"]
WEEK_BUCKETS = ["<= 7 days", "> 7 days"]
# (label, ordinal, inclusive upper bound in whole days; None = no bound)
LONG_BUCKETS = [
    ("Less than 15 days", 1, 14),
    ("15days to 60 days", 2, 60),
    ("61 days to 180 days", 3, 180),
    ("180 days to 1 year", 4, 365),
    ("More than 1 year", 5, None),
]

# Ration cards that stand for "no card".
PLACEHOLDER_CARDS = ["CMCO", "ARG", "NOARG"]

# Oncology specialities.
CANCER_SPECIALITIES = ["S11", "S12", "S13"]
CHEMO_SPECIALITY = "S11"

# Package size above which the CEO approves; at or below it the trust does.
CEO_APPROVAL_LIMIT = 450000

# Allowance actions: paid, and bank account submitted.
ALLOWANCE_PAID = "CD1002"
ACCOUNT_SUBMITTED = "CD4033"

# Useful action codes of the log.
ACT_FORWARDED = "CD76"
ACT_VERIFIED = "CD771"
ACT_APPROVED = "CD15"
ACT_DISCHARGED = "CD86"
ACT_CLAIM_SUBMITTED = "CD90"
ACT_CLAIM_PAID = "CD1102"
ACT_TRUST_DOCTOR_CLAIM = "CD1181"
ACT_EXEC_OFFICER_CLAIM = "CD1185"
FOLLOWUP_PAID = "CD422"

# Reviewer roles.
REVIEWER_ROLES = ["PPD", "PTD", "CPD", "CTD"]
TRUST_DOCTOR_ROLES = ["PTD", "CTD", "JEO"]
EXECUTIVE_ROLES = ["PEX", "CEX", "FEX", "TIDS"]

# Delivery procedures: the eleven caesarean and five normal-delivery codes.
CAESAREAN_CODES = ["S4.1.6", "S4.1.10", "S4.1.11", "S4.1.13", "S4.1.14", "S4.1.15", "S4.1.17", "S4.1.18",
                   "S4.1.6.1", "S4.1.6.2", "S4.1.9"]
NORMAL_CODES = ["S4.1.5", "S4.1.5.1", "S4.1.5.2", "S4.1.5.3", "S4.1.5.6"]
GOVT_DELIVERY_CODES = ["S4.1.5", "S4.1.6"]

# Default periods and cut-offs.
PERIOD_START = "2023-04-01"
PERIOD_END = "2024-02-29"

# The 29 bedside-check actions whose latest occurrence is tracked (two codes
# written with a stray space or lower case in the source are normalised).
ONBED_ACTIONS = ["CD73", "CD76", "CD329", "CD732", "CD75", "CD771", "CD3017", "CD85", "CD426", "CD430", "CD1800",
                 "CD1801", "CD1802", "CD1803", "CD50", "CD64", "CD3025", "CD3026", "CD3027", "CD3028", "CD1994",
                 "CD427", "CD736", "CD691", "CD304", "CD93", "CD305", "CD81", "CD3"]
