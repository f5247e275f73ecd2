"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement runs over views named after the stored tables
(``submission_rows``, ``landed_files``, ``job_info``, ``status_changes``,
``merchant_info``, ``mcc_codes``) and is used by the tests as an independent
second implementation of the Spark jobs. Shared steps are common table
expressions composed below; ``BY_QUERY`` maps job names to statements.
"""

STANDARD_HEADER_LIST = ("['id', 'date', 'client_id', 'card_id', 'amount', 'use_chip', "
                        "'merchant_id', 'merchant_city', 'merchant_state', 'zip', 'mcc', 'errors']")

LINES = r"""
lines AS (
  SELECT CASE WHEN starts_with(path, 'landing/') THEN substr(path, 9) ELSE path END AS file_id,
         landed_at, id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
         merchant_state, zip, mcc, errors
  FROM submission_rows
  WHERE NOT coalesce(id = 'id' AND date = 'date' AND client_id = 'client_id'
        AND card_id = 'card_id' AND amount = 'amount' AND use_chip = 'use_chip'
        AND merchant_id = 'merchant_id' AND merchant_city = 'merchant_city'
        AND merchant_state = 'merchant_state' AND zip = 'zip' AND mcc = 'mcc'
        AND errors = 'errors', false)
)"""

TAGGED = LINES + r""",
cleaned AS (
  SELECT file_id, landed_at, id, date, client_id, card_id,
         regexp_replace(replace(amount, '$', ''), '^\s+|\s+$', '', 'g') AS amount_text,
         use_chip, merchant_id, merchant_city, merchant_state, split_part(zip, '.', 1) AS zip,
         mcc, errors
  FROM lines
),
parsed AS (
  SELECT file_id, landed_at, id, date, client_id, card_id,
         CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(amount_text), '[+-]?(nan|infinity)')
              THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors
  FROM cleaned
),
tagged AS (
  SELECT *,
         CASE WHEN amount IS NULL OR (amount < 0 AND errors IS DISTINCT FROM 'Insufficient Balance')
                THEN 'Rejected due to Invalid Amount'
              WHEN client_id IS NULL THEN 'Rejected due to Invalid client_id'
              WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN 'Rejected due to Invalid Date'
              WHEN card_id IS NULL THEN 'Rejected due to Invalid card_id'
              ELSE '-' END AS reject_reason
  FROM parsed
)"""

# id and date converted to the loaded types, checking every calendar field.
CONFORMED = TAGGED + r""",
conformed AS (
  SELECT *,
         CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id_value,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND CAST(substr(date, 6, 2) AS INT) BETWEEN 1 AND 12
               AND CAST(substr(date, 9, 2) AS INT) BETWEEN 1 AND
                   day(last_day(make_date(CAST(substr(date, 1, 4) AS INT), CAST(substr(date, 6, 2) AS INT), 1)))
               AND CAST(substr(date, 12, 2) AS INT) <= 23
               AND CAST(substr(date, 15, 2) AS INT) <= 59
               AND CAST(substr(date, 18, 2) AS INT) <= 59
              THEN CAST(date AS TIMESTAMP) END AS date_value
  FROM tagged
),
conformed_flags AS (
  SELECT *, NOT ((id IS NOT NULL AND id_value IS NULL) OR date_value IS NULL) AS convertible
  FROM conformed
)"""

LANDED = r"""
landed AS (
  SELECT CASE WHEN starts_with(path, 'landing/') THEN substr(path, 9) ELSE path END AS file_id,
         landed_at, size_bytes, header
  FROM landed_files WHERE NOT ends_with(path, '/')
),
headers AS (
  SELECT *,
         CASE WHEN header IS NULL THEN 0 ELSE len(string_split(header, ',')) END AS n_columns,
         coalesce(list_transform(string_split(
             CASE WHEN ends_with(header, chr(13)) THEN substr(header, 1, length(header) - 1)
                  ELSE header END, ','), lambda x: lower(trim(x))) = """ + STANDARD_HEADER_LIST + r""", false)
           AS header_ok
  FROM landed
)"""

MERCHANT_KEY = r"""CASE WHEN contains({c}, '_') THEN regexp_extract({c}, '(?s)^(.*)_[^_]*$', 1) ELSE {c} END"""


def _mk(column: str = "file_id") -> str:
    return MERCHANT_KEY.format(c=column)


DEDUP = r"""
dedup AS (
  SELECT merchant_id, merchant_name, business_type, merchant_state, n_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS n_rows,
           row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_name ASC NULLS LAST,
                              business_type ASC NULLS LAST, merchant_state ASC NULLS LAST) AS rn
    FROM merchant_info) WHERE rn = 1
)"""

LOOKUP = DEDUP + r""",
lookup AS (
  SELECT f.file_id, f.merchant_key, d.merchant_id IS NOT NULL AS matched, d.merchant_id,
         d.merchant_name, d.business_type, d.merchant_state
  FROM (SELECT DISTINCT file_id, """ + _mk() + r""" AS merchant_key FROM landed) f
  LEFT JOIN dedup d ON d.merchant_id = f.merchant_key
)"""

COUNTERS = r"""
counters AS (
  SELECT file_id, landed_at, count(*) AS n_lines,
    count(*) FILTER (WHERE reject_reason = '-') AS accepted,
    count(*) FILTER (WHERE reject_reason <> '-') AS rejected,
    count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid Amount') AS rejected_amount,
    count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid client_id') AS rejected_client_id,
    count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid Date') AS rejected_date,
    count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid card_id') AS rejected_card_id,
    count(*) FILTER (WHERE reject_reason = '-' AND use_chip IS NOT NULL) AS chip_valid,
    count(*) FILTER (WHERE reject_reason = '-' AND use_chip IS NULL) AS chip_invalid,
    count(*) FILTER (WHERE reject_reason = '-' AND coalesce(regexp_full_match(zip, '[0-9]{5}'), false)) AS zip_valid,
    count(*) FILTER (WHERE reject_reason = '-' AND NOT coalesce(regexp_full_match(zip, '[0-9]{5}'), false)) AS zip_invalid,
    count(*) FILTER (WHERE reject_reason = '-' AND (merchant_state IS NOT NULL OR merchant_city = 'ONLINE')) AS state_valid,
    count(*) FILTER (WHERE reject_reason = '-' AND merchant_state IS NULL AND merchant_city IS NOT NULL AND merchant_city <> 'ONLINE') AS state_invalid,
    count(*) FILTER (WHERE reject_reason = '-' AND merchant_state IS NULL AND merchant_city IS NULL) AS state_unknown,
    count(*) FILTER (WHERE reject_reason = '-' AND NOT convertible) AS n_unconvertible
  FROM conformed_flags GROUP BY file_id, landed_at
)"""

STATUS = CONFORMED + "," + LANDED + "," + LOOKUP + "," + COUNTERS + r""",
status AS (
  SELECT h.file_id, h.landed_at, h.size_bytes, h.header, h.header_ok,
         coalesce(c.n_lines, 0) AS n_lines, coalesce(c.accepted, 0) AS accepted,
         coalesce(c.rejected, 0) AS rejected,
         coalesce(c.rejected_amount, 0) AS rejected_amount,
         coalesce(c.rejected_client_id, 0) AS rejected_client_id,
         coalesce(c.rejected_date, 0) AS rejected_date,
         coalesce(c.rejected_card_id, 0) AS rejected_card_id,
         coalesce(c.chip_valid, 0) AS chip_valid, coalesce(c.chip_invalid, 0) AS chip_invalid,
         coalesce(c.zip_valid, 0) AS zip_valid, coalesce(c.zip_invalid, 0) AS zip_invalid,
         coalesce(c.state_valid, 0) AS state_valid, coalesce(c.state_invalid, 0) AS state_invalid,
         h.header_ok AND coalesce(c.n_unconvertible, 0) > 0 AS gated,
         coalesce(m.matched, false) AS matched,
         m.merchant_id, m.merchant_name, m.business_type, m.merchant_state
  FROM headers h
  LEFT JOIN counters c USING (file_id, landed_at)
  LEFT JOIN lookup m USING (file_id)
),
outcome AS (
  SELECT *,
    CASE WHEN length(file_id) > 100 THEN 'MERCHANT_ID INVALID'
         WHEN size_bytes = 0 OR header IS NULL OR NOT header_ok OR gated OR NOT matched
           THEN 'FAILED DUE TO ERROR'
         ELSE 'INGESTION COMPLETE' END AS final_status
  FROM status
)"""

CHANGES = r"""
by_job AS (
  SELECT job_id, max({{'changed_at': changed_at, 'change_id': change_id, 'status': status}}) AS latest,
         count(*) AS n
  FROM status_changes WHERE job_id IS NOT NULL {cond} GROUP BY job_id
),
by_file AS (
  SELECT file_id, max({{'changed_at': changed_at, 'change_id': change_id, 'status': status}}) AS latest,
         count(*) AS n
  FROM status_changes WHERE job_id IS NULL AND file_id IS NOT NULL {cond} GROUP BY file_id
)"""


def _changes(cond: str = "") -> str:
    return CHANGES.format(cond=cond)


def _latest_of(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} WHEN {a} > {b} THEN {a} ELSE {b} END"


READ_SUBMISSION_FILES = "WITH " + LINES + " SELECT * FROM lines"
TAG_REJECT_REASON = "WITH " + TAGGED + " SELECT * FROM tagged"
ACCEPTED_ROWS = "WITH " + TAGGED + " SELECT * FROM tagged WHERE reject_reason = '-'"
REJECTED_ROWS = "WITH " + TAGGED + " SELECT * FROM tagged WHERE reject_reason <> '-'"

RULE_VIOLATION_FLAGS = "WITH " + TAGGED + r"""
SELECT file_id, landed_at, id,
       amount IS NULL OR (amount < 0 AND errors IS DISTINCT FROM 'Insufficient Balance') AS amount_bad,
       client_id IS NULL AS client_bad,
       date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS date_bad,
       card_id IS NULL AS card_bad
FROM tagged"""

CLEAN_AMOUNT = "WITH " + LINES + r"""
SELECT amount AS raw_amount,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(t), '[+-]?(nan|infinity)')
            THEN TRY_CAST(t AS DOUBLE) END AS amount,
       n_rows
FROM (SELECT amount, regexp_replace(replace(amount, '$', ''), '^\s+|\s+$', '', 'g') AS t,
             count(*) AS n_rows
      FROM lines WHERE amount IS NOT NULL GROUP BY amount)"""

CLEAN_ZIP = "WITH " + LINES + r"""
SELECT zip AS raw_zip, split_part(zip, '.', 1) AS zip,
       regexp_full_match(split_part(zip, '.', 1), '[0-9]{5}') AS zip_valid, count(*) AS n_rows
FROM lines WHERE zip IS NOT NULL GROUP BY zip"""

VALIDATE_SUBMISSIONS = "WITH " + TAGGED + "," + LANDED + r"""
SELECT t.* FROM tagged t
WHERE (t.file_id, t.landed_at) IN (SELECT (file_id, landed_at) FROM headers WHERE header_ok)"""

CARD_TRAVEL_ALERTS = "WITH " + CONFORMED + "," + LANDED + r""",
uses AS (
  SELECT DISTINCT card_id, date_value AS at, merchant_state AS state FROM conformed
  WHERE reject_reason = '-' AND date_value IS NOT NULL AND state IS NOT NULL AND lower(use_chip) <> 'online'
    AND (file_id, landed_at) IN (SELECT (file_id, landed_at) FROM headers WHERE header_ok))
SELECT a.card_id, a.at AS first_date, a.state AS first_state, b.at AS second_date, b.state AS second_state
FROM uses a JOIN uses b ON a.card_id = b.card_id AND a.state <> b.state AND b.at <= a.at + INTERVAL 60 MINUTE
  AND (b.at > a.at OR (b.at = a.at AND a.state < b.state))"""

QUALITY_SUMMARY = "WITH " + CONFORMED + "," + LANDED + "," + COUNTERS + r""",
versions AS (
  SELECT file_id, landed_at FROM landed WHERE header IS NOT NULL
  UNION SELECT file_id, landed_at FROM counters
  UNION SELECT CASE WHEN starts_with(path, 'landing/') THEN substr(path, 9) ELSE path END, landed_at
        FROM submission_rows
),
v AS (SELECT * FROM versions LEFT JOIN counters USING (file_id, landed_at))
SELECT file_id, landed_at, 'Records' AS label, accepted AS valid_count, rejected AS invalid_count FROM v
UNION ALL SELECT file_id, landed_at, 'Rejected due to Invalid Amount', rejected_amount, NULL FROM v WHERE rejected_amount > 0
UNION ALL SELECT file_id, landed_at, 'Rejected due to Invalid client_id', rejected_client_id, NULL FROM v WHERE rejected_client_id > 0
UNION ALL SELECT file_id, landed_at, 'Rejected due to Invalid Date', rejected_date, NULL FROM v WHERE rejected_date > 0
UNION ALL SELECT file_id, landed_at, 'Rejected due to Invalid card_id', rejected_card_id, NULL FROM v WHERE rejected_card_id > 0
UNION ALL SELECT file_id, landed_at, 'Chip', coalesce(chip_valid, 0), coalesce(chip_invalid, 0) FROM v
UNION ALL SELECT file_id, landed_at, 'ZipCode', coalesce(zip_valid, 0), coalesce(zip_invalid, 0) FROM v
UNION ALL SELECT file_id, landed_at, 'Merchant State', coalesce(state_valid, 0), coalesce(state_invalid, 0) FROM v"""

COMPLETENESS_PROFILE = ("SELECT * FROM (" + QUALITY_SUMMARY + ") q "
                        "WHERE label IN ('Chip', 'ZipCode', 'Merchant State')")

FILE_ROW_COUNTS = "WITH " + TAGGED + r"""
SELECT file_id, landed_at, count(*) AS total_rows,
       count(*) FILTER (WHERE reject_reason = '-') AS accepted,
       count(*) FILTER (WHERE reject_reason <> '-') AS rejected
FROM tagged GROUP BY file_id, landed_at"""

REJECT_REASON_COUNTS = "WITH " + TAGGED + r"""
SELECT file_id, landed_at, reject_reason, count(*) AS n_rows
FROM tagged WHERE reject_reason <> '-' GROUP BY file_id, landed_at, reject_reason"""

CONFORM_TYPES = "WITH " + CONFORMED + r""",
x AS (SELECT * FROM conformed_flags WHERE reject_reason = '-')
SELECT file_id, landed_at, id, id_value, date, date_value, convertible FROM x"""

UNLOADABLE_FILES = "WITH " + CONFORMED + r"""
SELECT file_id, landed_at, count(*) AS n_accepted,
       count(*) FILTER (WHERE NOT convertible) AS n_unconvertible,
       count(*) FILTER (WHERE id IS NOT NULL AND id_value IS NULL) AS bad_id,
       count(*) FILTER (WHERE date_value IS NULL) AS bad_date
FROM conformed_flags WHERE reject_reason = '-'
GROUP BY file_id, landed_at HAVING count(*) FILTER (WHERE NOT convertible) > 0"""

_TYPED = r"""
SELECT file_id, landed_at, id_value AS id, date_value AS date, client_id, card_id, amount, use_chip,
       merchant_id, merchant_city, merchant_state, zip, mcc, errors, reject_reason
FROM conformed_flags c"""

LOAD_ACCEPTED_TRANSACTIONS = "WITH " + CONFORMED + "," + LANDED + r""",
ok AS (SELECT file_id, landed_at FROM headers WHERE header_ok),
bad AS (SELECT DISTINCT file_id, landed_at FROM conformed_flags WHERE reject_reason = '-' AND NOT convertible)
""" + _TYPED + r"""
WHERE reject_reason = '-' AND (file_id, landed_at) IN (SELECT (file_id, landed_at) FROM ok)
  AND (file_id, landed_at) NOT IN (SELECT (file_id, landed_at) FROM bad)"""

UPSERT_TRANSACTIONS_BY_FILE = "WITH " + CONFORMED + "," + LANDED + r""",
bad AS (SELECT DISTINCT file_id, landed_at FROM conformed_flags WHERE reject_reason = '-' AND NOT convertible),
loadable AS (
  SELECT file_id, max(landed_at) AS landed_at FROM headers
  WHERE header_ok AND (file_id, landed_at) NOT IN (SELECT (file_id, landed_at) FROM bad)
  GROUP BY file_id)
""" + _TYPED + r"""
WHERE reject_reason = '-' AND (file_id, landed_at) IN (SELECT (file_id, landed_at) FROM loadable)"""

MONTHLY_SPEND_BY_CATEGORY = "WITH spent AS (" + UPSERT_TRANSACTIONS_BY_FILE + r""")
SELECT CAST(date_trunc('month', date) AS DATE) AS month, mcc, description,
       count(*) AS n_transactions,
       round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount
FROM spent LEFT JOIN mcc_codes ON mcc_code = mcc GROUP BY ALL"""

LANDED_FILE_MANIFEST = "WITH " + LANDED + r"""
SELECT file_id, landed_at, size_bytes, """ + _mk() + r""" AS merchant_key,
       CASE WHEN contains(file_id, '_') THEN
         CASE WHEN ends_with(s, '.csv') THEN substr(s, 1, length(s) - 4) ELSE s END END AS sequence_text,
       CASE WHEN ends_with(file_id, '.csv') THEN substr(file_id, 1, length(file_id) - 4) ELSE file_id END
         || '.pdf' AS report_name,
       CAST(length(file_id) AS INT) AS name_length
FROM (SELECT *, regexp_extract(file_id, '(?s)_([^_]*)$', 1) AS s FROM landed)"""

VALIDATE_FILE_HEADERS = ("WITH " + LANDED +
                         " SELECT file_id, landed_at, CAST(n_columns AS INT) AS n_columns, header_ok FROM headers")

FILE_NAME_CHECK = "WITH " + LANDED + r"""
SELECT file_id, CAST(length(file_id) AS INT) AS name_length, count(*) AS n_landings
FROM landed WHERE length(file_id) > 100 GROUP BY file_id"""

EMPTY_AND_HEADER_ONLY_FILES = "WITH " + LINES + "," + LANDED + r"""
SELECT file_id, landed_at, size_bytes,
       CASE WHEN size_bytes = 0 OR header IS NULL THEN 'empty' ELSE 'header only' END AS kind
FROM landed
WHERE (file_id, landed_at) NOT IN (SELECT DISTINCT (file_id, landed_at) FROM lines)"""

MERCHANT_INFO_DEDUP = "WITH " + DEDUP + " SELECT * FROM dedup"

MERCHANT_LOOKUP = "WITH " + LANDED + "," + LOOKUP + " SELECT * FROM lookup"

UNKNOWN_MERCHANT_FILES = "WITH " + LANDED + "," + LOOKUP + r"""
SELECT l.file_id, l.merchant_key, count(*) AS n_landings, min(d.landed_at) AS first_landed_at
FROM lookup l JOIN landed d USING (file_id) WHERE NOT l.matched
GROUP BY l.file_id, l.merchant_key"""

MERCHANT_INFO_QUALITY = r"""
SELECT * FROM (
  SELECT merchant_id, count(*) AS n_rows,
         count(*) FILTER (WHERE merchant_name IS NULL) AS null_name,
         count(*) FILTER (WHERE business_type IS NULL) AS null_business_type,
         count(*) FILTER (WHERE merchant_state IS NULL) AS null_state,
         count(*) FILTER (WHERE merchant_name IS NOT NULL AND merchant_name <> trim(merchant_name)) AS untrimmed_name
  FROM merchant_info GROUP BY merchant_id)
WHERE n_rows > 1 OR null_name > 0 OR null_business_type > 0 OR null_state > 0 OR untrimmed_name > 0"""

FILE_FAILURE_REASONS = "WITH " + STATUS + r"""
SELECT file_id, landed_at, reason FROM (
  SELECT file_id, landed_at,
    CASE WHEN length(file_id) > 100 THEN 'name too long'
         WHEN size_bytes = 0 OR header IS NULL THEN 'empty object'
         WHEN NOT header_ok THEN 'bad header'
         WHEN (file_id, landed_at) IN (SELECT (file_id, landed_at) FROM counters WHERE n_unconvertible > 0)
           THEN 'unloadable rows'
         WHEN NOT matched THEN 'unknown merchant' END AS reason
  FROM status) WHERE reason IS NOT NULL"""

GENERATE_FILE_REPORTS = "WITH " + STATUS + r"""
SELECT file_id, landed_at, merchant_id, replace(merchant_name, ' ', '_') AS merchant_name,
       replace(business_type, ' ', '_') AS business_type, merchant_state,
       CASE WHEN ends_with(file_id, '.csv') THEN substr(file_id, 1, length(file_id) - 4) ELSE file_id END
         || '.pdf' AS report_name,
       n_lines AS total_rows, accepted, rejected, rejected_amount, rejected_client_id, rejected_date,
       rejected_card_id, chip_valid, chip_invalid, zip_valid, zip_invalid, state_valid, state_invalid
FROM status WHERE header_ok AND NOT gated AND matched"""

INGEST_BATCH_END_TO_END = "WITH " + STATUS + r"""
SELECT file_id, landed_at, final_status AS status,
       CASE WHEN header_ok THEN n_lines ELSE 0 END AS rows_total,
       CASE WHEN header_ok THEN accepted ELSE 0 END AS rows_accepted,
       CASE WHEN header_ok THEN rejected ELSE 0 END AS rows_rejected,
       CASE WHEN header_ok AND NOT gated THEN accepted ELSE 0 END AS rows_loaded,
       header_ok AND NOT gated AND matched AS reported
FROM outcome"""

CLOSE_OUT_LEDGER = "WITH " + STATUS + r""",
jobs AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY job_id) AS k FROM job_info),
lands AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY landed_at) AS k FROM outcome)
SELECT j.job_id, j.file_id,
       CASE WHEN length(j.file_id) > 100 THEN 'MERCHANT_ID INVALID'
            WHEN l.landed_at IS NULL THEN 'FAILED DUE TO ERROR'
            ELSE l.final_status END AS status
FROM jobs j LEFT JOIN lands l ON l.file_id = j.file_id AND l.k = j.k
WHERE j.status = 'RECEIVED'"""

APPLY_STATUS_CHANGES = "WITH " + _changes() + r"""
SELECT coalesce((""" + _latest_of("bj.latest", "bf.latest") + r""").status, j.status) AS status,
       j.time_updated, j.job_id, j.file_id
FROM job_info j LEFT JOIN by_job bj ON bj.job_id = j.job_id LEFT JOIN by_file bf ON bf.file_id = j.file_id"""

LEDGER_CURRENT_STATE = "WITH " + _changes() + r""",
ids AS (SELECT job_id FROM job_info UNION SELECT job_id FROM status_changes WHERE job_id IS NOT NULL),
x AS (
  SELECT i.job_id, j.file_id, j.time_updated, j.status AS stored, j.job_id IS NOT NULL AS in_ledger,
         """ + _latest_of("bj.latest", "bf.latest") + r""" AS latest,
         coalesce(bj.n, 0) + coalesce(bf.n, 0) AS n_changes
  FROM ids i LEFT JOIN job_info j ON j.job_id = i.job_id
  LEFT JOIN by_job bj ON bj.job_id = i.job_id
  LEFT JOIN by_file bf ON bf.file_id = j.file_id)
SELECT job_id, file_id, time_updated, coalesce(latest.status, stored) AS status,
       latest.changed_at AS last_changed_at, n_changes, in_ledger
FROM x"""

LEDGER_STATUS_AS_OF = "WITH " + _changes("AND changed_at <= TIMESTAMP '2024-04-01 00:00:00'") + r""",
x AS (SELECT j.*, """ + _latest_of("bj.latest", "bf.latest") + r""" AS latest
      FROM job_info j LEFT JOIN by_job bj ON bj.job_id = j.job_id
      LEFT JOIN by_file bf ON bf.file_id = j.file_id)
SELECT job_id, file_id, coalesce(latest.status, status) AS status, latest.changed_at AS changed_at FROM x"""

NEWEST_JOBS_BY_STATUS = r"""
SELECT status, CAST(rank AS INT) AS rank, job_id, file_id, time_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY status ORDER BY job_id DESC) AS rank FROM job_info)
WHERE (status = 'RECEIVED' AND rank <= 5) OR (status = 'PROCESSED' AND rank <= 5)
   OR (status = 'PENDING' AND rank <= 1)"""

LEDGER_EXPORT = "SELECT job_id, status, time_updated AS updated_at FROM job_info"

STUCK_JOBS = "WITH " + _changes() + r""",
x AS (SELECT j.*, """ + _latest_of("bj.latest", "bf.latest") + r""" AS latest
      FROM job_info j LEFT JOIN by_job bj ON bj.job_id = j.job_id
      LEFT JOIN by_file bf ON bf.file_id = j.file_id),
y AS (SELECT job_id, file_id, coalesce(latest.status, status) AS status,
             coalesce(latest.changed_at, CAST(time_updated AS TIMESTAMP)) AS last_activity FROM x)
SELECT job_id, file_id, status, last_activity,
       epoch_us(TIMESTAMP '2024-07-01 00:00:00' - last_activity) / 3600000000.0 AS idle_hours
FROM y
WHERE status IN ('RECEIVED', 'PROCESSING', 'PROCESSED', 'GENERATING REPORT', 'PENDING')
  AND epoch_us(TIMESTAMP '2024-07-01 00:00:00' - last_activity) > 24 * 3600000000.0"""

LEDGER_STATUS_DAILY = r"""
SELECT time_updated, status, count(*) AS n_jobs, count(DISTINCT file_id) AS n_files
FROM job_info GROUP BY time_updated, status"""

INVALID_STATUS_TRANSITIONS = r"""
WITH applying AS (
  SELECT c.change_id, j.job_id, c.status, c.changed_at, j.status AS stored
  FROM status_changes c JOIN job_info j ON c.job_id = j.job_id
  UNION ALL
  SELECT c.change_id, j.job_id, c.status, c.changed_at, j.status AS stored
  FROM status_changes c JOIN job_info j ON c.job_id IS NULL AND c.file_id = j.file_id
),
replay AS (
  SELECT *, coalesce(lag(status) OVER (PARTITION BY job_id ORDER BY changed_at, change_id), stored)
           AS from_status
  FROM applying)
SELECT change_id, job_id, from_status, status AS to_status, changed_at FROM replay
WHERE NOT (from_status = status OR status = 'MERCHANT_ID INVALID'
  OR (from_status, status) IN (('RECEIVED', 'PROCESSING'), ('PENDING', 'PROCESSING'),
       ('PROCESSING', 'PROCESSED'), ('PROCESSING', 'FAILED DUE TO ERROR'),
       ('PROCESSED', 'GENERATING REPORT'), ('GENERATING REPORT', 'INGESTION COMPLETE'),
       ('GENERATING REPORT', 'FAILED DUE TO ERROR')))"""

PROCESSING_LATENCY_PER_JOB = r"""
SELECT job_id, first_change_at, completed_at,
       epoch_us(completed_at - first_change_at) / 1000000.0 AS seconds
FROM (SELECT job_id, min(changed_at) AS first_change_at,
             min(changed_at) FILTER (WHERE status = 'INGESTION COMPLETE') AS completed_at
      FROM status_changes WHERE job_id IS NOT NULL GROUP BY job_id)"""

_LANDING_AND_JOBS = "WITH " + LANDED + r""",
l AS (SELECT file_id, count(*) AS n_landings, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at FROM landed GROUP BY file_id),
j AS (SELECT file_id, count(*) AS n_jobs, max(job_id) AS latest_job_id FROM job_info GROUP BY file_id)
"""

LATEST_FILE_VERSION = _LANDING_AND_JOBS + r"""
SELECT coalesce(l.file_id, j.file_id) AS file_id, l.last_landed_at AS latest_landed_at,
       coalesce(l.n_landings, 0) AS n_landings, j.latest_job_id, coalesce(j.n_jobs, 0) AS n_jobs
FROM l FULL JOIN j ON l.file_id = j.file_id"""

RESEND_HISTORY = _LANDING_AND_JOBS + r"""
SELECT l.file_id, l.n_landings, l.first_landed_at, l.last_landed_at, coalesce(j.n_jobs, 0) AS n_jobs
FROM l LEFT JOIN j ON l.file_id = j.file_id WHERE l.n_landings >= 2"""

LEDGER_FILE_RECONCILIATION = _LANDING_AND_JOBS + r"""
SELECT * FROM (
  SELECT coalesce(l.file_id, j.file_id) AS file_id, coalesce(l.n_landings, 0) AS n_landings,
         coalesce(j.n_jobs, 0) AS n_jobs,
         CASE WHEN coalesce(l.n_landings, 0) > coalesce(j.n_jobs, 0) THEN 'unregistered'
              ELSE 'missing file' END AS state
  FROM l FULL JOIN j ON l.file_id = j.file_id)
WHERE n_landings <> n_jobs"""

DUPLICATE_TRANSACTION_IDS = "WITH " + LINES + r"""
SELECT id, count(*) AS n_lines, count(DISTINCT (file_id, landed_at)) AS n_versions,
       count(DISTINCT file_id) AS n_files
FROM lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

_LINE_TUPLE = ("id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, "
               "merchant_state, zip, mcc, errors")

REPEATED_LINES_IN_FILES = "WITH " + LINES + r"""
SELECT file_id, landed_at, sum(n) AS n_lines, count(*) AS n_distinct, sum(n) - count(*) AS n_extra
FROM (SELECT file_id, landed_at, count(*) AS n FROM lines
      GROUP BY file_id, landed_at, """ + _LINE_TUPLE + r""")
GROUP BY file_id, landed_at HAVING sum(n) > count(*)"""

RESENT_FILE_CHANGES = "WITH " + LINES + "," + LANDED + r""",
chain AS (
  SELECT file_id, landed_at, lag(landed_at) OVER (PARTITION BY file_id ORDER BY landed_at) AS prev_landed_at
  FROM (SELECT DISTINCT file_id, landed_at FROM landed)),
counts AS (
  SELECT file_id, landed_at, """ + _LINE_TUPLE + r""", count(*) AS n FROM lines GROUP BY ALL),
stacked AS (
  SELECT c.file_id, c.landed_at, """ + _LINE_TUPLE + r""", c.n AS n_new, 0 AS n_old
  FROM counts c JOIN chain ch ON ch.file_id = c.file_id AND ch.landed_at = c.landed_at
  WHERE ch.prev_landed_at IS NOT NULL
  UNION ALL
  SELECT ch.file_id, ch.landed_at, """ + _LINE_TUPLE + r""", 0 AS n_new, c.n AS n_old
  FROM counts c JOIN chain ch ON ch.file_id = c.file_id AND ch.prev_landed_at = c.landed_at),
per_line AS (
  SELECT file_id, landed_at, """ + _LINE_TUPLE + r""", sum(n_new) AS n_new, sum(n_old) AS n_old
  FROM stacked GROUP BY ALL)
SELECT ch.file_id, ch.landed_at, ch.prev_landed_at,
       coalesce(sum(greatest(p.n_new - p.n_old, 0)), 0) AS lines_added,
       coalesce(sum(greatest(p.n_old - p.n_new, 0)), 0) AS lines_removed,
       coalesce(sum(least(p.n_new, p.n_old)), 0) AS lines_kept
FROM chain ch LEFT JOIN per_line p ON p.file_id = ch.file_id AND p.landed_at = ch.landed_at
WHERE ch.prev_landed_at IS NOT NULL
GROUP BY ch.file_id, ch.landed_at, ch.prev_landed_at"""

MERCHANT_ID_MISMATCH = "WITH " + LINES + r"""
SELECT file_id, landed_at, mk AS merchant_key, count(*) AS n_lines,
       count(*) FILTER (WHERE merchant_id IS NULL) AS n_null,
       count(*) FILTER (WHERE merchant_id IS NOT NULL AND merchant_id <> mk) AS n_other
FROM (SELECT *, """ + _mk() + r""" AS mk FROM lines)
GROUP BY file_id, landed_at, mk
HAVING count(*) FILTER (WHERE merchant_id IS NULL OR merchant_id <> mk) > 0"""

MERCHANT_QUALITY_SCORECARD = "WITH " + TAGGED + r"""
SELECT merchant_key, count(DISTINCT (file_id, landed_at)) AS n_versions, count(*) AS n_lines,
       count(*) FILTER (WHERE reject_reason = '-') AS n_accepted,
       count(*) FILTER (WHERE reject_reason <> '-') AS n_rejected,
       (count(*) FILTER (WHERE reject_reason <> '-')) / count(*) AS reject_rate,
       count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid Amount') AS bad_amount,
       count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid client_id') AS bad_client,
       count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid Date') AS bad_date,
       count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid card_id') AS bad_card
FROM (SELECT *, """ + _mk() + r""" AS merchant_key FROM tagged) GROUP BY merchant_key"""

TOP_REJECTING_MERCHANTS = r"""
SELECT CAST(row_number() OVER (ORDER BY reject_rate DESC, n_rejected DESC, merchant_key ASC) AS INT) AS rank,
       merchant_key, n_lines, n_rejected, reject_rate
FROM (""" + MERCHANT_QUALITY_SCORECARD + r""") s
WHERE n_lines >= 100
ORDER BY reject_rate DESC, n_rejected DESC, merchant_key ASC LIMIT 20"""

DAILY_REJECTION_TREND = "WITH " + TAGGED + r"""
SELECT CAST(landed_at AS DATE) AS landing_day, reject_reason, count(*) AS n_lines,
       count(DISTINCT (file_id, landed_at)) AS n_versions
FROM tagged GROUP BY 1, 2"""

UNKNOWN_MCC_CODES = "WITH " + TAGGED + r"""
SELECT mcc, count(*) AS n_lines, count(DISTINCT """ + _mk() + r""") AS n_merchants
FROM tagged WHERE reject_reason = '-' AND mcc IS NOT NULL
  AND mcc NOT IN (SELECT mcc_code FROM mcc_codes)
GROUP BY mcc"""

LATE_ROWS_BY_FILE = "WITH " + CONFORMED + r""",
dated AS (SELECT file_id, landed_at, date_value FROM conformed WHERE date_value IS NOT NULL)
SELECT file_id, landed_at, count(*) AS n_dated,
       count(*) FILTER (WHERE date_value < landed_at - INTERVAL 30 DAY) AS n_late,
       min(date_value) AS oldest
FROM dated GROUP BY file_id, landed_at
HAVING count(*) FILTER (WHERE date_value < landed_at - INTERVAL 30 DAY) > 0"""

DATE_SHAPE_PROFILE = "WITH " + LINES + r"""
SELECT """ + _mk() + r""" AS merchant_key,
       CASE WHEN date IS NULL THEN 'null'
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'standard'
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date only'
            WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN 'slash'
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso'
            ELSE 'other' END AS shape,
       count(*) AS n_lines
FROM lines GROUP BY 1, 2"""

ERRORS_FIELD_PROFILE = "WITH " + TAGGED + r"""
SELECT errors, count(*) AS n_lines, count(*) FILTER (WHERE amount < 0) AS n_negative,
       coalesce(errors = 'Insufficient Balance', false) AS exempting,
       count(*) FILTER (WHERE reject_reason = 'Rejected due to Invalid Amount') AS n_rejected_amount
FROM tagged GROUP BY errors"""

MERCHANT_COMPLETENESS_SCORECARD = "WITH " + TAGGED + r"""
SELECT """ + _mk() + r""" AS merchant_key, count(*) AS n_accepted,
       count(*) FILTER (WHERE use_chip IS NULL) AS chip_missing,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(zip, '[0-9]{5}'), false)) AS zip_invalid,
       count(*) FILTER (WHERE merchant_state IS NULL AND merchant_city IS NOT NULL AND merchant_city <> 'ONLINE') AS state_invalid,
       count(*) FILTER (WHERE merchant_state IS NULL AND merchant_city IS NULL) AS state_unknown
FROM tagged WHERE reject_reason = '-' GROUP BY 1"""

MERCHANT_REJECT_FEEDBACK = "WITH " + TAGGED.replace(
    "SELECT file_id, landed_at, id, date, client_id, card_id,\n         regexp_replace",
    "SELECT file_id, landed_at, id, date, client_id, card_id, amount AS raw_amount, zip AS raw_zip,\n         regexp_replace").replace(
    "THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,",
    "THEN TRY_CAST(amount_text AS DOUBLE) END AS amount, raw_amount, raw_zip,") + r"""
SELECT """ + _mk() + r""" AS merchant_key, file_id, landed_at, reject_reason, id, date, client_id,
       card_id, raw_amount AS amount, use_chip, merchant_id, merchant_city, merchant_state,
       raw_zip AS zip, mcc, errors
FROM tagged WHERE reject_reason <> '-'"""

STREAM_QUALITY_SUMMARY = ("SELECT * FROM (" + QUALITY_SUMMARY + ") q WHERE (file_id, landed_at) IN "
                          "(SELECT (CASE WHEN starts_with(path, 'landing/') THEN substr(path, 9) ELSE path END, landed_at) "
                          "FROM submission_rows WHERE NOT coalesce(id = 'id' AND date = 'date' AND client_id = 'client_id' "
                          "AND card_id = 'card_id' AND amount = 'amount' AND use_chip = 'use_chip' "
                          "AND merchant_id = 'merchant_id' AND merchant_city = 'merchant_city' "
                          "AND merchant_state = 'merchant_state' AND zip = 'zip' AND mcc = 'mcc' "
                          "AND errors = 'errors', false))")

STREAM_REJECT_RATE_ALERTS = "WITH " + TAGGED + r"""
SELECT file_id, landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reject_reason <> '-') AS n_rejected,
       (count(*) FILTER (WHERE reject_reason <> '-')) / count(*) AS reject_rate
FROM tagged GROUP BY file_id, landed_at
HAVING count(*) >= 50 AND (count(*) FILTER (WHERE reject_reason <> '-')) / count(*) > 0.2"""

STREAM_LANDING_HOURLY_VOLUME = "WITH " + TAGGED + r"""
SELECT date_trunc('hour', landed_at) AS window_start, count(DISTINCT (file_id, landed_at)) AS n_versions,
       count(*) AS n_lines, count(*) FILTER (WHERE reject_reason <> '-') AS n_rejected
FROM tagged GROUP BY 1"""

STREAM_INGEST_LANDING_ZONE = ("WITH " + STATUS + r""",
firsts AS (SELECT file_id, min(landed_at) AS landed_at FROM landed GROUP BY file_id)
SELECT file_id, landed_at, final_status AS status,
       CASE WHEN header_ok THEN n_lines ELSE 0 END AS rows_total,
       CASE WHEN header_ok THEN accepted ELSE 0 END AS rows_accepted,
       CASE WHEN header_ok THEN rejected ELSE 0 END AS rows_rejected,
       CASE WHEN header_ok AND NOT gated THEN accepted ELSE 0 END AS rows_loaded,
       header_ok AND NOT gated AND matched AS reported
FROM outcome WHERE (file_id, landed_at) IN (SELECT (file_id, landed_at) FROM firsts)""")

REGISTER_LANDED_FILES = "WITH " + LANDED + r""",
ranked AS (
  SELECT file_id, landed_at, row_number() OVER (PARTITION BY file_id ORDER BY landed_at) AS k
  FROM landed),
jobs AS (SELECT file_id, count(*) AS n FROM job_info GROUP BY file_id),
fresh AS (
  SELECT r.file_id, r.landed_at FROM ranked r LEFT JOIN jobs j ON j.file_id = r.file_id
  WHERE r.k > coalesce(j.n, 0))
SELECT CASE WHEN length(file_id) > 100 THEN 'MERCHANT_ID INVALID' ELSE 'RECEIVED' END AS status,
       current_date AS time_updated,
       (SELECT coalesce(max(job_id), 0) FROM job_info)
         + row_number() OVER (ORDER BY landed_at, file_id) AS job_id,
       file_id
FROM fresh"""

BY_QUERY = {
    "register_landed_files": REGISTER_LANDED_FILES,
    "read_submission_files": READ_SUBMISSION_FILES,
    "tag_reject_reason": TAG_REJECT_REASON,
    "accepted_rows": ACCEPTED_ROWS,
    "rejected_rows": REJECTED_ROWS,
    "rule_violation_flags": RULE_VIOLATION_FLAGS,
    "clean_amount": CLEAN_AMOUNT,
    "clean_zip": CLEAN_ZIP,
    "validate_submissions": VALIDATE_SUBMISSIONS,
    "quality_summary": QUALITY_SUMMARY,
    "completeness_profile": COMPLETENESS_PROFILE,
    "file_row_counts": FILE_ROW_COUNTS,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "conform_types": CONFORM_TYPES,
    "unloadable_files": UNLOADABLE_FILES,
    "load_accepted_transactions": LOAD_ACCEPTED_TRANSACTIONS,
    "upsert_transactions_by_file": UPSERT_TRANSACTIONS_BY_FILE,
    "monthly_spend_by_category": MONTHLY_SPEND_BY_CATEGORY,
    "landed_file_manifest": LANDED_FILE_MANIFEST,
    "validate_file_headers": VALIDATE_FILE_HEADERS,
    "file_name_check": FILE_NAME_CHECK,
    "empty_and_header_only_files": EMPTY_AND_HEADER_ONLY_FILES,
    "merchant_info_dedup": MERCHANT_INFO_DEDUP,
    "merchant_lookup": MERCHANT_LOOKUP,
    "unknown_merchant_files": UNKNOWN_MERCHANT_FILES,
    "merchant_info_quality": MERCHANT_INFO_QUALITY,
    "file_failure_reasons": FILE_FAILURE_REASONS,
    "generate_file_reports": GENERATE_FILE_REPORTS,
    "stream_card_travel_alerts": CARD_TRAVEL_ALERTS,
    "ingest_batch_end_to_end": INGEST_BATCH_END_TO_END,
    "close_out_ledger": CLOSE_OUT_LEDGER,
    "apply_status_changes": APPLY_STATUS_CHANGES,
    "ledger_current_state": LEDGER_CURRENT_STATE,
    "ledger_status_as_of": LEDGER_STATUS_AS_OF,
    "newest_jobs_by_status": NEWEST_JOBS_BY_STATUS,
    "ledger_export": LEDGER_EXPORT,
    "stuck_jobs": STUCK_JOBS,
    "ledger_status_daily": LEDGER_STATUS_DAILY,
    "invalid_status_transitions": INVALID_STATUS_TRANSITIONS,
    "processing_latency_per_job": PROCESSING_LATENCY_PER_JOB,
    "latest_file_version": LATEST_FILE_VERSION,
    "resend_history": RESEND_HISTORY,
    "ledger_file_reconciliation": LEDGER_FILE_RECONCILIATION,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS,
    "repeated_lines_in_files": REPEATED_LINES_IN_FILES,
    "resent_file_changes": RESENT_FILE_CHANGES,
    "merchant_id_mismatch": MERCHANT_ID_MISMATCH,
    "merchant_quality_scorecard": MERCHANT_QUALITY_SCORECARD,
    "top_rejecting_merchants": TOP_REJECTING_MERCHANTS,
    "daily_rejection_trend": DAILY_REJECTION_TREND,
    "unknown_mcc_codes": UNKNOWN_MCC_CODES,
    "late_rows_by_file": LATE_ROWS_BY_FILE,
    "date_shape_profile": DATE_SHAPE_PROFILE,
    "errors_field_profile": ERRORS_FIELD_PROFILE,
    "merchant_completeness_scorecard": MERCHANT_COMPLETENESS_SCORECARD,
    "merchant_reject_feedback": MERCHANT_REJECT_FEEDBACK,
    "stream_quality_summary": STREAM_QUALITY_SUMMARY,
    "stream_ledger_current": APPLY_STATUS_CHANGES,
    "stream_reject_rate_alerts": STREAM_REJECT_RATE_ALERTS,
    "stream_landing_hourly_volume": STREAM_LANDING_HOURLY_VOLUME,
}
