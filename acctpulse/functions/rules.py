"""Vocabularies, placeholder sets and bounds of the cleaning rules.

These values define the business rules; they are kept together so a data team
can review them in one place.  Every function that uses them takes the set as
a parameter whose default is the value below.
"""

# Own-id placeholders: compared with the trimmed id, case-sensitive.
INVALID_KEY_TEXTS = ("", "NULL", "N/A")

# Placeholder sets per column family.  "folded" sets are compared with the
# trimmed, lower-cased text; the others with the trimmed text as is.
INDUSTRY_PLACEHOLDERS = ("", "n/a", "null", "unknown")  # folded
LABEL_PLACEHOLDERS = ("", "null", "n/a")  # folded: role, plan_type, status, event_type
EMAIL_PLACEHOLDERS = ("", "invalid", "test@", "n/a", "null")  # folded
GHOST_TEXTS = ("", "n/a", "null", "never", "unknown")  # folded: last_active_date
DATE_PLACEHOLDERS = ("", "N/A", "NULL", "Unknown")  # exact
NUMBER_PLACEHOLDERS = ("", "N/A", "NULL", "null")  # exact
LIST_PLACEHOLDERS = ("", "null", "n/a", "NULL")  # exact: add_ons, features_used

# Canonical values: trimmed lower-cased spelling -> canonical label.
INDUSTRY_SYNONYMS = {
    "tech": "Technology",
    "technology": "Technology",
    "healthcare": "Healthcare",
    "health care": "Healthcare",
    "helathcare": "Healthcare",
    "edu": "Education",
    "education": "Education",
    "educaton": "Education",
    "finance": "Finance",
    "financial services": "Finance",
    "fiance": "Finance",
    "retail": "Retail",
    "manufacturing": "Manufacturing",
    "manufacuring": "Manufacturing",
}
ROLE_SYNONYMS = {"host": "Host", "participant": "Participant", "admin": "Admin"}
PLAN_SYNONYMS = {
    "basic": "Basic",
    "pro": "Pro",
    "business": "Pro",
    "enterprise": "Enterprise",
    "enterprize": "Enterprise",
}
STATUS_SYNONYMS = {"active": "Active", "cancelled": "Cancelled", "trial": "Trial"}
EVENT_TYPE_SYNONYMS = {"meeting": "Meeting", "webinar": "Webinar", "phone": "Phone"}

# Numeric bounds.
MAX_ACCOUNT_SEATS = 50000
MAX_PARTICIPANTS = 5000
MAX_DECIMAL = 10000  # monthly_cost and duration_mins lie in (0, MAX_DECIMAL]
DECIMAL_TYPE = "decimal(18,6)"

# LIKE patterns on the lower-cased raw list text ('_' matches any one character).
ADDON_PATTERNS = {
    "has_webinar_addon": "%webinar%",
    "has_large_meeting_addon": "%large_meeting%",
    "has_cloud_recording_addon": "%recording%",
}
FEATURE_PATTERNS = {
    "used_screen_share": "%screen_share%",
    "used_recording": "%recording%",
    "used_breakout_rooms": "%breakout_rooms%",
    "used_polling": "%polling%",
}

NO_PLAN_LABEL = "No Active Plan"
ACTIVE_STATUS = "Active"
