"""Fixed vocabulary of the ingestion service: column names, labels and statuses."""

# The twelve text fields of a submission line, in the standard header order.
RAW_FIELDS = (
    "id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
    "merchant_city", "merchant_state", "zip", "mcc", "errors",
)

# Object paths in the landing zone start with this prefix; the rest is the file id.
LANDING_PREFIX = "landing/"

# Rejection labels, in the order the rules are applied; "-" marks an accepted line.
REASON_AMOUNT = "Rejected due to Invalid Amount"
REASON_CLIENT = "Rejected due to Invalid client_id"
REASON_DATE = "Rejected due to Invalid Date"
REASON_CARD = "Rejected due to Invalid card_id"
ACCEPTED = "-"

# Reasons of stricter validation, for fields that are otherwise only counted.
REASON_STATE = "Rejected due to Invalid merchant_state"
REASON_ZIP = "Rejected due to Invalid zip"
REASON_CHIP = "Rejected due to Invalid use_chip"

# The only `errors` value that excuses a negative amount.
EXEMPTING_ERROR = "Insufficient Balance"

# Labels of the quality summary rows.
LABEL_RECORDS = "Records"
LABEL_CHIP = "Chip"
LABEL_ZIP = "ZipCode"
LABEL_STATE = "Merchant State"

# City value that stands in for a missing merchant state.
ONLINE_CITY = "ONLINE"

# Ledger statuses.
RECEIVED = "RECEIVED"
PROCESSING = "PROCESSING"
PROCESSED = "PROCESSED"
GENERATING_REPORT = "GENERATING REPORT"
INGESTION_COMPLETE = "INGESTION COMPLETE"
FAILED = "FAILED DUE TO ERROR"
MERCHANT_ID_INVALID = "MERCHANT_ID INVALID"
PENDING = "PENDING"
UNFINISHED_STATUSES = (RECEIVED, PROCESSING, PROCESSED, GENERATING_REPORT, PENDING)

# Allowed ledger transitions (from, to); any status may also move to itself
# and any status may move to MERCHANT_ID INVALID.
ALLOWED_TRANSITIONS = (
    (RECEIVED, PROCESSING),
    (PENDING, PROCESSING),
    (PROCESSING, PROCESSED),
    (PROCESSING, FAILED),
    (PROCESSED, GENERATING_REPORT),
    (GENERATING_REPORT, INGESTION_COMPLETE),
    (GENERATING_REPORT, FAILED),
)

# The ledger's file_id column holds at most this many characters.
MAX_FILE_ID_LENGTH = 100

# Shape of an acceptable transaction date: yyyy-MM-dd HH:mm:ss.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_LENGTH = 19
