"""Archive policy settings, used as defaults for job parameters."""

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# Used to prefix exported file names and to detect self-referencing URLs.
SITE_NAME = "hashdepot"

# Downloads
MAX_DOWNLOAD_BYTES = 40_000_000
DOWNLOAD_TIMEOUT_SECONDS = 30

# Retention
RAW_CALL_DAYS = 30
PER_USER_CALL_DAYS = 365
LOGIN_ADDRESS_DAYS = 90
