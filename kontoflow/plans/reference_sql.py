"""Reference SQL for DuckDB: each query of the jobs stated a second time.

Every constant computes one job's result from the same tables, registered
as views under their table names, written independently of the Spark code
(plain SQL, no shared helpers beyond the common CTEs below). ``tests/``
compares the jobs with them.
"""

from __future__ import annotations

# Distinct export lines split into fields, typed, and flagged as bookings.
_LEDGER_CTE = r"""
WITH lines AS (SELECT DISTINCT * FROM ledger_lines),
f AS (SELECT *, string_split(line, ';') AS p FROM lines),
g AS (
  SELECT *, len(p) AS n_fields, p[1] AS d, p[2] AS text, p[4] AS amount,
         replace(p[4], ',', '') AS digits
  FROM f
),
h AS (
  SELECT *,
    coalesce(n_fields >= 4 AND regexp_full_match(d, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
      AND TRY_CAST(substr(d, 1, 2) AS INT) BETWEEN 1 AND 31
      AND TRY_CAST(substr(d, 4, 2) AS INT) BETWEEN 1 AND 12, false) AS date_ok,
    CASE WHEN n_fields >= 4 AND regexp_full_match(digits, '[+-]?[0-9]+')
         THEN TRY_CAST(digits AS BIGINT) END AS cents0
  FROM g
),
parsed AS (
  SELECT *,
    date_ok AND cents0 IS NOT NULL AS is_booking,
    CASE
      WHEN regexp_full_match(line, '[\t\n\x0B\f\r \x{85}\p{Z}]*') THEN 'blank'
      WHEN n_fields < 4 THEN 'short'
      WHEN NOT date_ok THEN 'date'
      WHEN cents0 IS NULL THEN 'amount'
    END AS reason
  FROM h
),
bookings AS (
  SELECT line_id, account_id, export_name, line_no, exported_at, line, text, cents0 AS cents,
    least(
      make_date(CAST(substr(d, 7, 4) AS INT), CAST(substr(d, 4, 2) AS INT), 1)
        + (CAST(substr(d, 1, 2) AS INT) - 1),
      last_day(make_date(CAST(substr(d, 7, 4) AS INT), CAST(substr(d, 4, 2) AS INT), 1))
    ) AS booked,
    split_part(text, ' ', 1) AS category
  FROM parsed WHERE is_booking
),
b AS (SELECT *, CAST(date_trunc('month', booked) AS DATE) AS month FROM bookings)
"""

LEDGER_MONTHLY_TOTALS_SQL = _LEDGER_CTE + """
SELECT month, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings FROM b GROUP BY month
"""

LEDGER_CATEGORY_TOTALS_SQL = _LEDGER_CTE + """
SELECT category, total_cents, n_bookings,
       CAST(row_number() OVER (ORDER BY total_cents, category COLLATE "C") AS INT) AS position
FROM (SELECT category, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings
      FROM b GROUP BY category)
"""

LEDGER_REPORT_SQL = _LEDGER_CTE + """
, m AS (SELECT month, CAST(sum(cents) AS BIGINT) AS t FROM b GROUP BY month),
c AS (SELECT category, CAST(sum(cents) AS BIGINT) AS t FROM b GROUP BY category)
SELECT 'month' AS section, CAST(row_number() OVER (ORDER BY month) AS INT) AS position,
       strftime(month, '%Y-%m-%d') AS key, t AS total_cents, CAST(t AS DECIMAL(20,0)) / 100 AS total FROM m
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY t, category COLLATE "C") AS INT),
       category, t, CAST(t AS DECIMAL(20,0)) / 100 FROM c
"""

INGEST_LEDGER_EXPORTS_SQL = _LEDGER_CTE + """
SELECT line_id, account_id, export_name, line_no, exported_at, booked, month, text, cents, category FROM b
"""

QUARANTINE_LEDGER_LINES_SQL = _LEDGER_CTE + """
SELECT line_id, account_id, export_name, line_no, line, reason FROM parsed WHERE NOT is_booking
"""

SCAN_LEDGER_SQL = _LEDGER_CTE + """
SELECT line_id, d AS booking_date, text, amount, CAST(n_fields AS INT) AS n_fields FROM parsed WHERE n_fields >= 4
"""

NORMALIZE_CENTS_SQL = _LEDGER_CTE + """
SELECT line_id, amount, cents0 AS cents FROM parsed WHERE n_fields >= 4
"""

EXPORT_FILE_VALIDATION_SQL = _LEDGER_CTE + """
, rows_per_file AS (SELECT export_name, count(*) AS n_rows FROM ledger_lines GROUP BY export_name),
per_file AS (
  SELECT p.export_name, any_value(p.account_id) AS account_id, count(*) AS n_lines,
         count(*) FILTER (WHERE is_booking) AS n_bookings,
         count(*) FILTER (WHERE NOT is_booking) AS n_rejected,
         CAST(coalesce(sum(bb.cents), 0) AS BIGINT) AS total_cents,
         min(bb.booked) AS first_booked, max(bb.booked) AS last_booked
  FROM parsed p LEFT JOIN bookings bb USING (line_id)
  GROUP BY p.export_name
)
SELECT export_name, account_id, n_rows, n_lines, n_bookings, n_rejected,
       n_rows - n_lines AS n_duplicate_rows, total_cents, first_booked, last_booked
FROM per_file JOIN rows_per_file USING (export_name)
"""

ACCOUNT_RUNNING_BALANCE_SQL = _LEDGER_CTE + """
SELECT account_id, booked, day_cents, n_bookings,
       CAST(sum(day_cents) OVER (PARTITION BY account_id ORDER BY booked) AS BIGINT) AS balance_cents
FROM (SELECT account_id, booked, CAST(sum(cents) AS BIGINT) AS day_cents, count(*) AS n_bookings
      FROM b GROUP BY account_id, booked)
"""

CATEGORY_MONTH_TOTALS_SQL = _LEDGER_CTE + """
SELECT category, month, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings
FROM b GROUP BY category, month
"""

INCOME_EXPENSE_BY_MONTH_SQL = _LEDGER_CTE + """
SELECT month,
  CAST(coalesce(sum(cents) FILTER (WHERE cents > 0), 0) AS BIGINT) AS income_cents,
  CAST(coalesce(sum(cents) FILTER (WHERE cents < 0), 0) AS BIGINT) AS expense_cents,
  count(*) FILTER (WHERE cents > 0) AS n_income,
  count(*) FILTER (WHERE cents < 0) AS n_expense,
  count(*) FILTER (WHERE cents = 0) AS n_zero
FROM b GROUP BY month
"""

TOP_CATEGORIES_PER_MONTH_SQL = _LEDGER_CTE + """
SELECT month, rank, category, total_cents FROM (
  SELECT month, category, total_cents,
         CAST(row_number() OVER (PARTITION BY month ORDER BY total_cents, category COLLATE "C") AS INT) AS rank
  FROM (SELECT month, category, CAST(sum(cents) AS BIGINT) AS total_cents FROM b GROUP BY month, category)
) WHERE rank <= 5
"""

BOOKINGS_OUTSIDE_ACCOUNT_LIFE_SQL = _LEDGER_CTE + """
SELECT line_id, b.account_id, booked, cents,
  CASE WHEN a.account_id IS NULL THEN 'unknown_account'
       WHEN booked < a.opened_on THEN 'before_open'
       WHEN a.closed_on IS NOT NULL AND booked > a.closed_on THEN 'after_close' END AS issue
FROM b LEFT JOIN accounts a ON a.account_id = b.account_id
WHERE a.account_id IS NULL OR booked < a.opened_on OR (a.closed_on IS NOT NULL AND booked > a.closed_on)
"""

ACCOUNT_MONTH_SUMMARY_SQL = _LEDGER_CTE + """
SELECT s.account_id, month, a.holder, upper(trim(a.currency)) AS currency,
       income_cents, expense_cents, net_cents, n_bookings
FROM (
  SELECT account_id, month,
    CAST(coalesce(sum(cents) FILTER (WHERE cents > 0), 0) AS BIGINT) AS income_cents,
    CAST(coalesce(sum(cents) FILTER (WHERE cents < 0), 0) AS BIGINT) AS expense_cents,
    CAST(sum(cents) AS BIGINT) AS net_cents, count(*) AS n_bookings
  FROM b GROUP BY account_id, month
) s LEFT JOIN accounts a ON a.account_id = s.account_id
"""

LATE_LEDGER_LINES_SQL = _LEDGER_CTE + """
SELECT line_id, account_id, export_name, booked, file_month,
       CAST(datediff('month', month, file_month) AS INT) AS months_late, cents
FROM (SELECT *, CAST(strptime(regexp_extract(export_name, '([0-9]{6})\\.csv$', 1) || '01', '%Y%m%d') AS DATE) AS file_month FROM b)
WHERE month < file_month
"""

_FIRST_DELIVERY = """
, k AS (
  SELECT *, row_number() OVER (PARTITION BY export_name, account_id, booked, text, cents ORDER BY line_no, line_id) AS occ
  FROM b
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY account_id, booked, text, cents, occ ORDER BY exported_at, export_name, line_no, line_id) AS pick,
    count(*) OVER (PARTITION BY account_id, booked, text, cents, occ) AS n_copies
  FROM k
)
"""

DEDUPE_OVERLAPPING_EXPORTS_SQL = _LEDGER_CTE + _FIRST_DELIVERY + """
SELECT line_id, account_id, export_name, booked, text, cents, CAST(n_copies AS INT) AS n_copies FROM ranked WHERE pick = 1
"""

UPSERT_LEDGER_BOOKINGS_SQL = _LEDGER_CTE + _FIRST_DELIVERY + """
SELECT line_id, account_id, booked, text, cents, export_name, exported_at FROM ranked WHERE pick = 1
"""

LEDGER_RECONCILIATION_SQL = _LEDGER_CTE + """
SELECT (SELECT count(DISTINCT line_id) FROM ledger_lines) AS n_lines,
       count(*) AS n_bookings,
       (SELECT count(DISTINCT line_id) FROM ledger_lines) - count(*) AS n_rejected,
       CAST(sum(cents) AS BIGINT) AS month_total_cents,
       CAST(sum(cents) AS BIGINT) AS category_total_cents,
       true AS balanced
FROM b
"""

STREAM_LEDGER_MONTHLY_TOTALS_SQL = _LEDGER_CTE + """
SELECT account_id, month, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings FROM b GROUP BY account_id, month
"""

STREAM_CATEGORY_TOTALS_SQL = _LEDGER_CTE + """
SELECT category, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings FROM b GROUP BY category
"""

COUNT_ROWS_SQL = """
SELECT 'ledger_lines' AS table_name, count(*) AS n_rows, count(DISTINCT line_id) AS n_distinct_ids FROM ledger_lines
UNION ALL SELECT 'annotated_bookings', count(*), count(DISTINCT booking_id) FROM annotated_bookings
UNION ALL SELECT 'corpus_files', count(*), count(DISTINCT path) FROM corpus_files
"""

# Dates of annotated bookings: dd.MM.yyyy only, impossible days clamped.
_DATE = """CASE WHEN coalesce(regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
      AND TRY_CAST(substr({c}, 1, 2) AS INT) BETWEEN 1 AND 31
      AND TRY_CAST(substr({c}, 4, 2) AS INT) BETWEEN 1 AND 12, false)
  THEN least(make_date(CAST(substr({c}, 7, 4) AS INT), CAST(substr({c}, 4, 2) AS INT), 1) + (CAST(substr({c}, 1, 2) AS INT) - 1),
             last_day(make_date(CAST(substr({c}, 7, 4) AS INT), CAST(substr({c}, 4, 2) AS INT), 1))) END"""

NORMALIZE_BOOKING_DATES_SQL = f"""
SELECT booking_id, booked, valued, CAST(date_trunc('month', booked) AS DATE) AS month, booked IS NOT NULL AS valid
FROM (SELECT booking_id, {_DATE.format(c="booking_date")} AS booked, {_DATE.format(c="value_date")} AS valued
      FROM annotated_bookings)
"""

DERIVE_CATEGORIES_SQL = """
SELECT booking_id, split_part(text, ' ', 1) AS category FROM annotated_bookings
"""

# Lenient German amount: longest '-'? [0-9.]* (',' [0-9]*)? prefix.
_AMOUNT_CTE = r"""
WITH pre AS (
  SELECT *, regexp_extract(amount, '^-?[0-9.]*(,[0-9]*)?') AS pfx FROM annotated_bookings
),
val AS (
  SELECT *,
    CASE WHEN amount IS NULL OR NOT regexp_matches(pfx, '[0-9]')
           OR regexp_matches(substr(amount, length(pfx) + 1), '^[eE][0-9]') THEN NULL
         ELSE CAST(replace(replace(pfx, '.', ''), ',', '.') || CASE WHEN pfx LIKE '%,' THEN '0' ELSE '' END AS DOUBLE)
    END AS value
  FROM pre
)
"""

NORMALIZE_GERMAN_AMOUNTS_SQL = _AMOUNT_CTE + """
SELECT booking_id, amount, value, value < 0 AS is_expense FROM val
"""

FILTER_EXPENSES_SQL = _AMOUNT_CTE + """
SELECT booking_id, account_id, label, booking_date, text, value_date, amount, counterparty, counterparty_iban, purpose
FROM val WHERE value < 0
"""

VECTORIZE_AMOUNTS_SQL = _AMOUNT_CTE + """
SELECT booking_id, CASE WHEN value IS NOT NULL THEN [value] END AS amount_vector FROM val
"""

EXPENSE_LABEL_DISTRIBUTION_SQL = _AMOUNT_CTE + """
SELECT label, count(*) AS n_rows, count(*) FILTER (WHERE value < 0) AS n_expenses,
       coalesce(sum(value) FILTER (WHERE value < 0), 0.0) AS expense_total,
       count(*) FILTER (WHERE value IS NULL) AS n_bad_amount,
       count(*) / (SELECT count(*) FROM annotated_bookings) AS share
FROM val GROUP BY label
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT booking_id, CASE WHEN substr(md5('11:' || CAST(booking_id AS VARCHAR)), 1, 8) < '9999999a'
                        THEN 'train' ELSE 'test' END AS split
FROM annotated_bookings
"""

CLEAN_ANNOTATED_LABELS_SQL = r"""
WITH known(class) AS (VALUES ('food'), ('car'), ('home'), ('health'), ('leisure'), ('travel'),
                             ('insurance'), ('rent'), ('salary'), ('cash'), ('Büro'), ('other')),
t AS (SELECT booking_id, label,
             regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g') AS trimmed
      FROM annotated_bookings)
SELECT booking_id, label,
  CASE WHEN label IS NULL OR trimmed = '' THEN NULL ELSE k.class END AS class,
  CASE WHEN label IS NULL OR trimmed = '' THEN 'missing'
       WHEN k.class IS NULL THEN 'unknown'
       WHEN k.class = label THEN 'ok' ELSE 'fixed' END AS status
FROM t LEFT JOIN known k ON lower(k.class) = lower(t.trimmed)
"""

_SAME_BOOKING = """
SELECT min(booking_id) AS first_id, count(*) AS n_rows,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels,
       arg_min(booking_id, booking_id) AS keep_id
FROM annotated_bookings
GROUP BY account_id, booking_date, text, value_date, amount, counterparty, counterparty_iban, purpose
"""

ANNOTATED_LABEL_CONFLICTS_SQL = f"""
SELECT first_id, n_rows, coalesce(labels, []) AS labels, len(coalesce(labels, [])) > 1 AS conflict
FROM ({_SAME_BOOKING}) WHERE n_rows > 1
"""

DEDUPE_ANNOTATED_BOOKINGS_SQL = f"""
SELECT a.*, g.n_rows AS n_copies
FROM annotated_bookings a JOIN ({_SAME_BOOKING}) g ON a.booking_id = g.first_id
"""

# Java's String.hashCode over UTF-16 code units, wrapped to a signed int.
ENCODE_LABELS_BY_HASH_SQL = """
WITH u AS (
  SELECT booking_id, label,
    list_reduce(
      list_transform(string_split(label, ''), lambda c: unicode(c)),
      lambda h, cp: CASE WHEN cp < 65536 THEN (h * 31 + cp) % 4294967296
                      ELSE (((h * 31 + (55296 + ((cp - 65536) >> 10))) % 4294967296) * 31
                            + (56320 + ((cp - 65536) & 1023))) % 4294967296 END,
      CAST(0 AS BIGINT)) AS h
  FROM annotated_bookings
)
SELECT booking_id, label,
  CAST(CASE WHEN label IS NULL THEN NULL WHEN label = '' THEN 0
            WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INT) AS label_code
FROM u
"""

# Corpus files with the class directory decoded ('+' kept) and stray files apart.
_CORPUS_CTE = """
WITH r AS (
  SELECT *, CASE WHEN starts_with(path, 'file:/srv/corpus/') THEN substr(path, 18) END AS rel FROM corpus_files
),
lab AS (
  SELECT *,
    CASE WHEN len(string_split(rel, '/')) = 2 AND string_split(rel, '/')[1] <> '' AND string_split(rel, '/')[2] <> ''
         THEN url_decode(replace(string_split(rel, '/')[1], '+', '%2B')) END AS class,
    string_split(rel, '/')[-1] AS name
  FROM r
),
tok AS (
  SELECT *,
    CASE WHEN content = '' THEN ['']
         WHEN regexp_full_match(content, '[ \\t\\n\\x0B\\f\\r]+') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(content), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]')
    END AS words
  FROM lab
)
"""

LABEL_FROM_DIRECTORY_SQL = _CORPUS_CTE + "SELECT path, class, name FROM lab"

JOIN_TOKENS_SQL = _CORPUS_CTE + """
SELECT path, array_to_string(words, ',') AS joined, CAST(len(words) AS INT) AS n_tokens FROM tok
"""

PREVIEW_ROWS_SQL = _CORPUS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY path COLLATE "C") AS INT) AS position, path,
       array_to_string(words, ',') AS joined, CAST(len(words) AS INT) AS n_tokens
FROM tok ORDER BY path COLLATE "C" LIMIT 5
"""

CORPUS_CLASS_COUNTS_SQL = _CORPUS_CTE + """
SELECT class, count(*) AS n_files, count(*) FILTER (WHERE content = '') AS n_empty,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, count(*) / (SELECT count(*) FROM corpus_files) AS share
FROM lab GROUP BY class
"""

DOCUMENT_LENGTH_STATS_SQL = _CORPUS_CTE + """
SELECT class, count(*) AS n_docs, count(*) FILTER (WHERE content = '') AS n_empty,
       CAST(sum(len(words)) AS BIGINT) AS total_tokens, CAST(min(len(words)) AS INT) AS min_tokens,
       CAST(max(len(words)) AS INT) AS max_tokens, sum(len(words)) / count(*) AS avg_tokens,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM tok WHERE class IS NOT NULL GROUP BY class
"""

CROSS_POSTED_DOCUMENTS_SQL = _CORPUS_CTE + """
SELECT min(path COLLATE "C") AS first_path, count(*) AS n_files,
       coalesce(list_sort(list_distinct(list(class) FILTER (WHERE class IS NOT NULL))), []) AS classes,
       CAST(any_value(octet_length(encode(content))) AS BIGINT) AS n_bytes
FROM lab WHERE content <> '' GROUP BY content HAVING count(*) > 1
"""

CORPUS_FILE_VALIDATION_SQL = _CORPUS_CTE + """
SELECT path, issue FROM (
  SELECT path,
    CASE WHEN rel IS NOT NULL AND rel <> '' AND len(string_split(rel, '/')) = 1 THEN 'stray'
         WHEN NOT coalesce(len(string_split(rel, '/')) = 2 AND string_split(rel, '/')[1] <> ''
                           AND string_split(rel, '/')[2] <> '', false) THEN 'bad_path'
         WHEN content = '' THEN 'empty'
         WHEN size_bytes <> octet_length(encode(content)) THEN 'size_mismatch'
         WHEN regexp_full_match(content, '[ \\t\\n\\x0B\\f\\r]+') THEN 'no_tokens' END AS issue
  FROM lab
) WHERE issue IS NOT NULL
"""

TERM_DOCUMENT_FREQUENCIES_SQL = _CORPUS_CTE + """
SELECT term, count(DISTINCT path) AS doc_freq, count(*) AS term_count
FROM (SELECT path, unnest(words) AS term FROM tok) GROUP BY term
"""

TOP_TERMS_PER_CLASS_SQL = _CORPUS_CTE + """
SELECT class, rank, term, n_docs, term_count FROM (
  SELECT class, term, n_docs, term_count,
    CAST(row_number() OVER (PARTITION BY class ORDER BY n_docs DESC, term_count DESC, term COLLATE "C") AS INT) AS rank
  FROM (SELECT class, term, count(DISTINCT path) AS n_docs, count(*) AS term_count
        FROM (SELECT class, path, unnest(words) AS term FROM tok WHERE class IS NOT NULL)
        WHERE term <> '' GROUP BY class, term)
) WHERE rank <= 10
"""

ENCODE_DIRECTORY_LABELS_SQL = """
WITH h AS (
  SELECT entry, is_dir,
    list_reduce(list_transform(string_split(entry, ''), lambda c: unicode(c)),
                lambda h, cp: (h * 31 + cp) % 4294967296, CAST(0 AS BIGINT)) AS hu,
    list_reduce(list_transform(range(0, octet_length(encode(entry))),
                               lambda i: CAST('0x' || substr(hex(encode(entry)), 2 * i + 1, 2) AS BIGINT)),
                lambda h, b: (h * 31 + b) % 4294967296, CAST(0 AS BIGINT)) AS hb
  FROM corpus_dirs
),
s AS (
  SELECT *, CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END AS su,
            CASE WHEN hb >= 2147483648 THEN hb - 4294967296 ELSE hb END AS sb
  FROM h
),
k AS (SELECT count(*) AS k FROM corpus_dirs),
m AS (SELECT min(sb % k) AS m FROM s, k)
SELECT entry AS class, su % k AS residue, su % k - m AS label_code,
       CAST(count(*) OVER (PARTITION BY su % k - m) AS INT) AS n_sharing
FROM s, k, m WHERE is_dir
"""

ORACLE_SQL = {
    "ledger_report": LEDGER_REPORT_SQL,
    "ledger_monthly_totals": LEDGER_MONTHLY_TOTALS_SQL,
    "ledger_category_totals": LEDGER_CATEGORY_TOTALS_SQL,
    "ingest_ledger_exports": INGEST_LEDGER_EXPORTS_SQL,
    "quarantine_ledger_lines": QUARANTINE_LEDGER_LINES_SQL,
    "export_file_validation": EXPORT_FILE_VALIDATION_SQL,
    "dedupe_overlapping_exports": DEDUPE_OVERLAPPING_EXPORTS_SQL,
    "upsert_ledger_bookings": UPSERT_LEDGER_BOOKINGS_SQL,
    "stream_ledger_monthly_totals": STREAM_LEDGER_MONTHLY_TOTALS_SQL,
    "late_ledger_lines": LATE_LEDGER_LINES_SQL,
    "scan_ledger": SCAN_LEDGER_SQL,
    "normalize_booking_dates": NORMALIZE_BOOKING_DATES_SQL,
    "normalize_cents": NORMALIZE_CENTS_SQL,
    "derive_categories": DERIVE_CATEGORIES_SQL,
    "account_running_balance": ACCOUNT_RUNNING_BALANCE_SQL,
    "category_month_totals": CATEGORY_MONTH_TOTALS_SQL,
    "income_expense_by_month": INCOME_EXPENSE_BY_MONTH_SQL,
    "top_categories_per_month": TOP_CATEGORIES_PER_MONTH_SQL,
    "bookings_outside_account_life": BOOKINGS_OUTSIDE_ACCOUNT_LIFE_SQL,
    "normalize_german_amounts": NORMALIZE_GERMAN_AMOUNTS_SQL,
    "filter_expenses": FILTER_EXPENSES_SQL,
    "clean_annotated_labels": CLEAN_ANNOTATED_LABELS_SQL,
    "annotated_label_conflicts": ANNOTATED_LABEL_CONFLICTS_SQL,
    "expense_label_distribution": EXPENSE_LABEL_DISTRIBUTION_SQL,
    "encode_labels_by_hash": ENCODE_LABELS_BY_HASH_SQL,
    "vectorize_amounts": VECTORIZE_AMOUNTS_SQL,
    "join_tokens": JOIN_TOKENS_SQL,
    "term_document_frequencies": TERM_DOCUMENT_FREQUENCIES_SQL,
    "top_terms_per_class": TOP_TERMS_PER_CLASS_SQL,
    "document_length_stats": DOCUMENT_LENGTH_STATS_SQL,
    "label_from_directory": LABEL_FROM_DIRECTORY_SQL,
    "encode_directory_labels": ENCODE_DIRECTORY_LABELS_SQL,
    "corpus_class_counts": CORPUS_CLASS_COUNTS_SQL,
    "cross_posted_documents": CROSS_POSTED_DOCUMENTS_SQL,
    "corpus_file_validation": CORPUS_FILE_VALIDATION_SQL,
    "count_rows": COUNT_ROWS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
    "stream_category_totals": STREAM_CATEGORY_TOTALS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "dedupe_annotated_bookings": DEDUPE_ANNOTATED_BOOKINGS_SQL,
}


def _tokens_sql(col: str) -> str:
    """Tokens of ``col`` in DuckDB: lower-case, trailing white space dropped, split at each."""
    return (
        f"CASE WHEN {col} IS NULL THEN []::VARCHAR[] WHEN {col} = '' THEN [''] "
        f"WHEN regexp_full_match({col}, '[ \\t\\n\\x0B\\f\\r]+') THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(regexp_replace(lower({col}), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END"
    )


# 32-bit Murmur3 with seed 42 over the UTF-8 bytes of each distinct term, with
# every byte past the last full 4-byte block mixed as its own sign-extended
# block; the bucket is the signed result's non-negative remainder by the width.
_MURMUR_TERMS = """
, mm_bytes AS (
  SELECT term, octet_length(encode(term)) AS n,
    list_transform(range(0, octet_length(encode(term))),
                   lambda i: CAST('0x' || substr(hex(encode(term)), 2 * i + 1, 2) AS BIGINT)) AS b
  FROM mm_terms
),
mm_blocks AS (
  SELECT term, n,
    list_concat(
      list_transform(range(0, n // 4), lambda j: b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536 + b[4 * j + 4] * 16777216),
      list_transform(range(4 * (n // 4), n), lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1] + 4294967040 ELSE b[i + 1] END)
    ) AS blocks
  FROM mm_bytes
),
mm_mixed AS (
  SELECT term, n,
    list_reduce(blocks, lambda h, blk:
      CAST(((
        (xor(h, CAST((((((CAST(blk AS HUGEINT) * 3432918353) % 4294967296) << 15) | ((((CAST(blk AS HUGEINT) * 3432918353) % 4294967296)) >> 17)) % 4294967296) * 461845907 % 4294967296 AS BIGINT)) << 13)
        | (xor(h, CAST((((((CAST(blk AS HUGEINT) * 3432918353) % 4294967296) << 15) | ((((CAST(blk AS HUGEINT) * 3432918353) % 4294967296)) >> 17)) % 4294967296) * 461845907 % 4294967296 AS BIGINT)) >> 19)
      ) % 4294967296 * 5 + 3864292196) % 4294967296 AS BIGINT),
      CAST(42 AS BIGINT)) AS h
  FROM mm_blocks
),
mm_f1 AS (SELECT term, xor(h, n) AS h FROM mm_mixed),
mm_f2 AS (SELECT term, CAST((CAST(xor(h, h >> 16) AS HUGEINT) * 2246822507) % 4294967296 AS BIGINT) AS h FROM mm_f1),
mm_f3 AS (SELECT term, CAST((CAST(xor(h, h >> 13) AS HUGEINT) * 3266489909) % 4294967296 AS BIGINT) AS h FROM mm_f2),
mm_hash AS (
  SELECT term, CASE WHEN xor(h, h >> 16) >= 2147483648 THEN xor(h, h >> 16) - 4294967296 ELSE xor(h, h >> 16) END AS hash
  FROM mm_f3
)
"""


def _bucketed(width: int) -> str:
    return f", mm_bucket AS (SELECT term, CAST(((hash % {width}) + {width}) % {width} AS INT) AS bucket FROM mm_hash)"


_CORPUS_TERMS = _CORPUS_CTE + """
, doc_terms AS (SELECT path, unnest(words) AS term FROM tok),
mm_terms AS (SELECT DISTINCT term FROM doc_terms)
""" + _MURMUR_TERMS + _bucketed(10_000_000) + """
, tf AS (SELECT path, bucket, count(*) AS tf FROM doc_terms JOIN mm_bucket USING (term) GROUP BY path, bucket),
idf AS (
  SELECT bucket, count(*) AS doc_freq,
         ln(((SELECT count(*) FROM corpus_files) + 1) / (count(*) + 1)) AS idf,
         (SELECT count(*) FROM corpus_files) AS n_docs
  FROM tf GROUP BY bucket
)
"""

HASHED_TERM_FREQUENCIES_SQL = _CORPUS_TERMS + "SELECT path, bucket, tf FROM tf"

FIT_IDF_SQL = _CORPUS_TERMS + "SELECT bucket, doc_freq, idf, n_docs FROM idf"

APPLY_IDF_SQL = _CORPUS_TERMS + "SELECT path, bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)"

FEATURIZE_SENTENCES_SQL = f"""
WITH doc_terms AS (SELECT booking_id, label, unnest({_tokens_sql('text')}) AS term FROM annotated_bookings),
mm_terms AS (SELECT DISTINCT term FROM doc_terms)
""" + _MURMUR_TERMS + _bucketed(20_000) + """
, tf AS (SELECT booking_id, any_value(label) AS label, bucket, count(*) AS tf
         FROM doc_terms JOIN mm_bucket USING (term) GROUP BY booking_id, bucket),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM annotated_bookings) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY bucket)
SELECT booking_id, label, bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)
"""

HASH_BUCKET_COLLISIONS_SQL = f"""
WITH mm_terms AS (SELECT DISTINCT unnest({_tokens_sql('text')}) AS term FROM annotated_bookings)
""" + _MURMUR_TERMS + _bucketed(100_000) + """
SELECT bucket, CAST(count(*) AS INT) AS n_terms, list_sort(list(term)) AS terms
FROM mm_bucket GROUP BY bucket HAVING count(*) >= 2
"""

ORACLE_SQL.update({
    "hashed_term_frequencies": HASHED_TERM_FREQUENCIES_SQL,
    "fit_idf": FIT_IDF_SQL,
    "apply_idf": APPLY_IDF_SQL,
    "featurize_sentences": FEATURIZE_SENTENCES_SQL,
    "hash_bucket_collisions": HASH_BUCKET_COLLISIONS_SQL,
})


# The expense classifier stated directly: every test booking scored against
# every class by a plain cross join, which is fine at test sizes.
def _expense_model(width: int = 100_000, lam: float = 1.0) -> str:
    return _AMOUNT_CTE + f"""
, doc_terms AS (SELECT booking_id, unnest({_tokens_sql('text')}) AS term FROM annotated_bookings),
mm_terms AS (SELECT DISTINCT term FROM doc_terms)
""" + _MURMUR_TERMS + _bucketed(width) + f"""
, tf AS (SELECT booking_id, bucket, count(*) AS tf FROM doc_terms JOIN mm_bucket USING (term) GROUP BY booking_id, bucket),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM annotated_bookings) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY bucket),
w AS (SELECT booking_id, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket)),
ex AS (
  SELECT booking_id, label,
         CASE WHEN substr(md5('11:' || CAST(booking_id AS VARCHAR)), 1, 8) < '9999999a' THEN 'train' ELSE 'test' END AS split
  FROM val WHERE label IS NOT NULL AND label <> '' AND value < 0
),
tr AS (SELECT * FROM ex WHERE split = 'train'),
te AS (SELECT * FROM ex WHERE split = 'test'),
pair AS (SELECT tr.label, w.bucket, sum(w.weight) AS w_cb FROM tr JOIN w USING (booking_id) GROUP BY tr.label, w.bucket),
cls AS (
  SELECT label, count(*) AS n_docs,
         ln(count(*) + {lam!r}) - ln((SELECT count(*) FROM tr) + (SELECT count(DISTINCT label) FROM tr) * {lam!r}) AS log_prior,
         ln(coalesce((SELECT sum(w_cb) FROM pair p WHERE p.label = tr.label), 0) + {width} * {lam!r}) AS log_denom
  FROM tr GROUP BY label
),
theta AS (SELECT pair.label, bucket, ln(w_cb + {lam!r}) - cls.log_denom AS theta FROM pair JOIN cls USING (label)),
scores AS (
  SELECT te.booking_id, te.label AS actual, c.label,
         c.log_prior + coalesce(sum(w.weight * coalesce(th.theta, ln({lam!r}) - c.log_denom)), 0) AS score
  FROM te CROSS JOIN cls c
  LEFT JOIN w ON w.booking_id = te.booking_id
  LEFT JOIN theta th ON th.label = c.label AND th.bucket = w.bucket
  GROUP BY te.booking_id, te.label, c.label, c.log_prior
),
best AS (
  SELECT booking_id, actual, label AS prediction, score FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY round(score, 9) DESC, label COLLATE "C") AS r FROM scores
  ) WHERE r = 1
)
"""


_EXPENSE_MODEL = _expense_model()

PREDICT_CLASSES_SQL = _EXPENSE_MODEL + "SELECT booking_id, actual AS label, prediction, score FROM best"

CLASSIFY_EXPENSES_SQL = _EXPENSE_MODEL + """
SELECT (SELECT count(*) FROM ex) AS n_examples, (SELECT count(*) FROM tr) AS n_train,
       (SELECT count(*) FROM te) AS n_test,
       (SELECT count(*) FROM best WHERE prediction = actual) AS n_correct,
       CASE WHEN (SELECT count(*) FROM te) = 0 THEN NULL
            ELSE (SELECT count(*) FROM best WHERE prediction = actual) / (SELECT count(*) FROM te) END AS accuracy
"""

ORACLE_SQL.update({
    "predict_classes": PREDICT_CLASSES_SQL,
    "classify_expenses": CLASSIFY_EXPENSES_SQL,
})


# The document classifier stated directly over class documents of the corpus.
_DOCUMENT_MODEL = _CORPUS_CTE + """
, docs AS (SELECT path, class, words FROM tok WHERE class IS NOT NULL),
doc_terms AS (SELECT path, unnest(words) AS term FROM docs),
mm_terms AS (SELECT DISTINCT term FROM doc_terms)
""" + _MURMUR_TERMS + _bucketed(10_000_000) + """
, tf AS (SELECT path, bucket, count(*) AS tf FROM doc_terms JOIN mm_bucket USING (term) GROUP BY path, bucket),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY bucket),
w AS (SELECT path, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket)),
ex AS (
  SELECT path, class AS label,
         CASE WHEN substr(md5('11:' || path), 1, 8) < '9999999a' THEN 'train' ELSE 'test' END AS split
  FROM docs
),
tr AS (SELECT * FROM ex WHERE split = 'train'),
te AS (SELECT * FROM ex WHERE split = 'test'),
pair AS (SELECT tr.label, w.bucket, sum(w.weight) AS w_cb FROM tr JOIN w USING (path) GROUP BY tr.label, w.bucket),
cls AS (
  SELECT label, count(*) AS n_docs,
         ln(count(*) + 1) - ln((SELECT count(*) FROM tr) + (SELECT count(DISTINCT label) FROM tr)) AS log_prior,
         ln(coalesce((SELECT sum(w_cb) FROM pair p WHERE p.label = tr.label), 0) + 10000000) AS log_denom
  FROM tr GROUP BY label
),
theta AS (SELECT pair.label, bucket, ln(w_cb + 1) - cls.log_denom AS theta FROM pair JOIN cls USING (label)),
scores AS (
  SELECT te.path, te.label AS actual, c.label,
         c.log_prior + coalesce(sum(w.weight * coalesce(th.theta, -c.log_denom)), 0) AS score
  FROM te CROSS JOIN cls c
  LEFT JOIN w ON w.path = te.path
  LEFT JOIN theta th ON th.label = c.label AND th.bucket = w.bucket
  GROUP BY te.path, te.label, c.label, c.log_prior
),
best AS (
  SELECT path, actual, label AS prediction, score FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, label COLLATE "C") AS r FROM scores
  ) WHERE r = 1
)
"""

PREDICT_DOCUMENT_CLASSES_SQL = _DOCUMENT_MODEL + "SELECT path, actual AS class, prediction, score FROM best"

CONFUSION_MATRIX_SQL = _DOCUMENT_MODEL + """
SELECT actual, prediction AS predicted, count(*) AS n_docs FROM best GROUP BY actual, prediction
"""

CLASSIFY_DOCUMENTS_SQL = _DOCUMENT_MODEL + """
SELECT (SELECT count(*) FROM ex) AS n_docs, (SELECT count(DISTINCT label) FROM tr) AS n_classes,
       (SELECT count(*) FROM tr) AS n_train, (SELECT count(*) FROM te) AS n_test,
       (SELECT count(*) FROM best WHERE prediction = actual) AS n_correct,
       CASE WHEN (SELECT count(*) FROM te) = 0 THEN NULL
            ELSE (SELECT count(*) FROM best WHERE prediction = actual) / (SELECT count(*) FROM te) END AS accuracy
"""

ORACLE_SQL.update({
    "predict_document_classes": PREDICT_DOCUMENT_CLASSES_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classify_documents": CLASSIFY_DOCUMENTS_SQL,
})

SCORE_WITH_SAVED_MODEL_SQL = _EXPENSE_MODEL + "SELECT booking_id, prediction, score FROM best"

LABELLED_EXAMPLES_SQL = _EXPENSE_MODEL + """
SELECT ex.booking_id, ex.label, w.bucket, w.weight FROM ex LEFT JOIN w USING (booking_id)
"""

TRAIN_NAIVE_BAYES_SQL = _EXPENSE_MODEL + """
SELECT cls.label, theta.bucket, theta.theta, cls.log_prior, cls.log_denom, cls.n_docs
FROM cls LEFT JOIN theta USING (label)
"""

TRAIN_DOCUMENT_NAIVE_BAYES_SQL = _DOCUMENT_MODEL + """
SELECT cls.label, theta.bucket, theta.theta, cls.log_prior, cls.log_denom, cls.n_docs
FROM cls LEFT JOIN theta USING (label)
"""

PER_CLASS_PRECISION_RECALL_SQL = _EXPENSE_MODEL + """
, classes AS (SELECT actual AS class FROM best UNION SELECT prediction FROM best),
counts AS (
  SELECT class,
    (SELECT count(*) FROM best WHERE actual = class AND prediction = class) AS tp,
    (SELECT count(*) FROM best WHERE actual = class) AS n_actual,
    (SELECT count(*) FROM best WHERE prediction = class) AS n_predicted
  FROM classes
),
pr AS (
  SELECT *, CASE WHEN n_predicted > 0 THEN tp / n_predicted END AS precision,
            CASE WHEN n_actual > 0 THEN tp / n_actual END AS recall
  FROM counts
)
SELECT class, tp, n_actual, n_predicted, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

ORACLE_SQL.update({
    "score_with_saved_model": SCORE_WITH_SAVED_MODEL_SQL,
    "labelled_examples": LABELLED_EXAMPLES_SQL,
    "train_naive_bayes": TRAIN_NAIVE_BAYES_SQL,
    "train_document_naive_bayes": TRAIN_DOCUMENT_NAIVE_BAYES_SQL,
    "per_class_precision_recall": PER_CLASS_PRECISION_RECALL_SQL,
})

# The same model trained on every labelled expense, scoring the unlabelled ones.
_FULL_EXPENSE_MODEL = _EXPENSE_MODEL.replace(
    "tr AS (SELECT * FROM ex WHERE split = 'train'),", "tr AS (SELECT * FROM ex),"
).replace(
    "te AS (SELECT * FROM ex WHERE split = 'test'),",
    "te AS (SELECT booking_id, CAST(NULL AS VARCHAR) AS label FROM val WHERE (label IS NULL OR label = '') AND value < 0),",
)

PREDICT_UNLABELLED_EXPENSES_SQL = _FULL_EXPENSE_MODEL + "SELECT booking_id, prediction, score FROM best"

ORACLE_SQL["predict_unlabelled_expenses"] = PREDICT_UNLABELLED_EXPENSES_SQL
ORACLE_SQL["stream_score_unlabelled_expenses"] = PREDICT_UNLABELLED_EXPENSES_SQL

# Examples restricted to the first copy of each booking, classed by the
# cleaned label; IDF still counts every row.
_EXAMPLES_ALL = """ex AS (
  SELECT booking_id, label,
         CASE WHEN substr(md5('11:' || CAST(booking_id AS VARCHAR)), 1, 8) < '9999999a' THEN 'train' ELSE 'test' END AS split
  FROM val WHERE label IS NOT NULL AND label <> '' AND value < 0
),"""

_EXAMPLES_CLEAN = r"""ex AS (
  SELECT booking_id, k.class AS label,
         CASE WHEN substr(md5('11:' || CAST(booking_id AS VARCHAR)), 1, 8) < '9999999a' THEN 'train' ELSE 'test' END AS split
  FROM val
  JOIN (SELECT min(booking_id) AS booking_id FROM annotated_bookings
        GROUP BY account_id, booking_date, text, value_date, amount, counterparty, counterparty_iban, purpose) f
    USING (booking_id)
  JOIN (VALUES ('food'), ('car'), ('home'), ('health'), ('leisure'), ('travel'),
               ('insurance'), ('rent'), ('salary'), ('cash'), ('Büro'), ('other')) k(class)
    ON lower(k.class) = lower(regexp_replace(val.label, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g'))
  WHERE value < 0
),"""

CLASSIFY_EXPENSES_CLEAN_LABELS_SQL = CLASSIFY_EXPENSES_SQL.replace(_EXAMPLES_ALL, _EXAMPLES_CLEAN)

ORACLE_SQL["classify_expenses_clean_labels"] = CLASSIFY_EXPENSES_CLEAN_LABELS_SQL


_ACCURACY = """
SELECT (SELECT count(*) FROM te) AS n_test,
       (SELECT count(*) FROM best WHERE prediction = actual) AS n_correct,
       CASE WHEN (SELECT count(*) FROM te) = 0 THEN NULL
            ELSE (SELECT count(*) FROM best WHERE prediction = actual) / (SELECT count(*) FROM te) END AS accuracy
"""

TUNE_HASH_WIDTH_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({v} AS INT) AS num_features, * FROM ({_expense_model(v)}{_ACCURACY})"
    for v in (100, 1_000, 20_000, 100_000, 1_000_000)
)

TUNE_SMOOTHING_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({lam!r} AS DOUBLE) AS smoothing, * FROM ({_expense_model(100_000, lam)}{_ACCURACY})"
    for lam in (0.01, 0.1, 0.5, 1.0, 2.0)
)

ORACLE_SQL["tune_hash_width"] = TUNE_HASH_WIDTH_SQL
ORACLE_SQL["tune_smoothing"] = TUNE_SMOOTHING_SQL


# Every raw ledger expense scored by the model trained on all labelled
# expenses; ledger buckets missing from the annotated IDF weigh ln(N + 1).
CATEGORIZE_LEDGER_BOOKINGS_SQL = _LEDGER_CTE + _AMOUNT_CTE.replace("WITH pre AS", ", pre AS", 1) + f"""
, exp AS (SELECT line_id, month, cents, text FROM b WHERE cents < 0),
doc_terms AS (SELECT booking_id, unnest({_tokens_sql('text')}) AS term FROM annotated_bookings),
led_terms AS (SELECT line_id, unnest({_tokens_sql('text')}) AS term FROM exp),
mm_terms AS (SELECT term FROM doc_terms UNION SELECT term FROM led_terms)
""" + _MURMUR_TERMS + _bucketed(100_000) + """
, tf AS (SELECT booking_id, bucket, count(*) AS tf FROM doc_terms JOIN mm_bucket USING (term) GROUP BY booking_id, bucket),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM annotated_bookings) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY bucket),
w AS (SELECT booking_id, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket)),
tr AS (SELECT booking_id, label FROM val WHERE label IS NOT NULL AND label <> '' AND value < 0),
pair AS (SELECT tr.label, w.bucket, sum(w.weight) AS w_cb FROM tr JOIN w USING (booking_id) GROUP BY tr.label, w.bucket),
cls AS (
  SELECT label,
         ln(count(*) + 1) - ln((SELECT count(*) FROM tr) + (SELECT count(DISTINCT label) FROM tr)) AS log_prior,
         ln(coalesce((SELECT sum(w_cb) FROM pair p WHERE p.label = tr.label), 0) + 100000) AS log_denom
  FROM tr GROUP BY label
),
theta AS (SELECT pair.label, bucket, ln(w_cb + 1) - cls.log_denom AS theta FROM pair JOIN cls USING (label)),
led_tf AS (SELECT line_id, bucket, count(*) AS tf FROM led_terms JOIN mm_bucket USING (term) GROUP BY line_id, bucket),
led_w AS (
  SELECT line_id, bucket, tf * coalesce(idf.idf, ln((SELECT count(*) FROM annotated_bookings) + 1)) AS weight
  FROM led_tf LEFT JOIN idf USING (bucket)
),
scores AS (
  SELECT exp.line_id, c.label,
         c.log_prior + coalesce(sum(lw.weight * coalesce(th.theta, -c.log_denom)), 0) AS score
  FROM exp CROSS JOIN cls c
  LEFT JOIN led_w lw ON lw.line_id = exp.line_id
  LEFT JOIN theta th ON th.label = c.label AND th.bucket = lw.bucket
  GROUP BY exp.line_id, c.label, c.log_prior
),
best AS (
  SELECT line_id, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 9) DESC, label COLLATE "C") AS r FROM scores
  ) WHERE r = 1
)
SELECT month, prediction AS class, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings
FROM exp JOIN best USING (line_id) GROUP BY month, prediction
"""

ORACLE_SQL["categorize_ledger_bookings"] = CATEGORIZE_LEDGER_BOOKINGS_SQL


TOKENIZE_SQL = _CORPUS_CTE + "SELECT path, words, CAST(len(words) AS INT) AS n_tokens FROM tok"

# Exact term counts over every token of the corpus; terms with at least one
# percent of all tokens.
HEAVY_HITTER_TERMS_SQL = _CORPUS_CTE + """
, t AS (SELECT unnest(words) AS term FROM tok),
c AS (SELECT term, count(*) AS n FROM t GROUP BY term),
total AS (SELECT sum(n) AS n_all FROM c)
SELECT term, CAST(n AS DOUBLE) AS est_count, n / n_all AS share FROM c, total WHERE n >= 0.01 * n_all
"""

# The document classifier with each directory's numeric code as the class;
# documents of directories sharing a code train and score as one class.
_CODE_MODEL = (
    _CORPUS_CTE.replace("WITH r AS", "WITH codes AS (" + ENCODE_DIRECTORY_LABELS_SQL + "),\nr AS", 1)
    + _DOCUMENT_MODEL[len(_CORPUS_CTE):]
    .replace(
        "docs AS (SELECT path, class, words FROM tok WHERE class IS NOT NULL)",
        "docs AS (SELECT path, codes.label_code, words FROM tok JOIN codes USING (class))",
    )
    .replace("SELECT path, class AS label,", "SELECT path, label_code AS label,")
    .replace('label COLLATE "C"', "label")
)

CLASSIFY_DOCUMENTS_WITH_DIRECTORY_CODES_SQL = _CODE_MODEL + """
SELECT (SELECT count(DISTINCT label) FROM tr) AS n_codes,
       (SELECT count(*) FROM tr) AS n_train, (SELECT count(*) FROM te) AS n_test,
       (SELECT count(*) FROM best WHERE prediction = actual) AS n_correct,
       CASE WHEN (SELECT count(*) FROM te) = 0 THEN NULL
            ELSE (SELECT count(*) FROM best WHERE prediction = actual) / (SELECT count(*) FROM te) END AS accuracy
"""

ORACLE_SQL.update({
    "tokenize": TOKENIZE_SQL,
    "heavy_hitter_terms": HEAVY_HITTER_TERMS_SQL,
    "account_month_summary": ACCOUNT_MONTH_SUMMARY_SQL,
    "classify_documents_with_directory_codes": CLASSIFY_DOCUMENTS_WITH_DIRECTORY_CODES_SQL,
})

# Category totals with the first word trimmed of Unicode white space (the
# White_Space property, no-break space included) and upper-cased. DuckDB maps
# each character to one upper-case character, so 'ß', the one Latin-1 letter
# whose upper case is two letters, is spelled out as 'SS' first.
_WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_NOT_WHITE_SPACE_CLASS = "[^" + _WHITE_SPACE_CLASS[1:]

NORMALIZED_CATEGORY_TOTALS_SQL = _LEDGER_CTE + f"""
, one AS (SELECT DISTINCT line_id, text, cents FROM b),
w AS (
  SELECT upper(replace(regexp_extract(regexp_replace(text, '^{_WHITE_SPACE_CLASS}+', ''),
                                      '^{_NOT_WHITE_SPACE_CLASS}*'), 'ß', 'SS')) AS category, cents
  FROM one
)
SELECT category, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings FROM w GROUP BY category
"""

ORACLE_SQL["normalized_category_totals"] = NORMALIZED_CATEGORY_TOTALS_SQL

# Expense bookings counted once however many files carried them, with the normalised first word.
_EXPENSES_ONCE = f"""
WITH e AS (
  SELECT account_id, cents, CAST(date_trunc('month', booked) AS DATE) AS month,
         upper(replace(regexp_extract(regexp_replace(text, '^{_WHITE_SPACE_CLASS}+', ''),
                                      '^{_NOT_WHITE_SPACE_CLASS}*'), 'ß', 'SS')) AS word
  FROM ({DEDUPE_OVERLAPPING_EXPORTS_SQL}) WHERE cents < 0
)
"""

RECURRING_PAYMENTS_SQL = _EXPENSES_ONCE + """
, m AS (SELECT account_id, word, cents, month, count(*) AS n FROM e GROUP BY ALL),
starts AS (
  SELECT * FROM m WHERE NOT EXISTS (
    SELECT 1 FROM m p WHERE p.account_id = m.account_id AND p.word = m.word AND p.cents = m.cents
                        AND p.month = m.month - INTERVAL 1 MONTH)
),
runs AS (
  SELECT m.*, (SELECT max(s.month) FROM starts s WHERE s.account_id = m.account_id AND s.word = m.word
                                                   AND s.cents = m.cents AND s.month <= m.month) AS first_month
  FROM m
)
SELECT account_id, word AS merchant, cents, first_month, max(month) AS last_month,
       CAST(count(*) AS INT) AS n_months, CAST(sum(n) AS BIGINT) AS n_bookings
FROM runs GROUP BY account_id, word, cents, first_month HAVING count(*) >= 3
"""

ACCOUNT_CATEGORY_MONTH_BUDGET_SQL = _EXPENSES_ONCE + """
, m AS (SELECT account_id, word AS category, month, CAST(-sum(cents) AS BIGINT) AS outflow_cents FROM e GROUP BY ALL)
SELECT m.account_id, m.category, m.month, m.outflow_cents, CAST(count(h.month) AS INT) AS n_history,
       median(h.outflow_cents) AS median_cents, m.outflow_cents > 2 * median(h.outflow_cents) AS unusual
FROM m LEFT JOIN m h ON h.account_id = m.account_id AND h.category = m.category
  AND h.month < m.month AND h.month >= m.month - INTERVAL 12 MONTH
GROUP BY m.account_id, m.category, m.month, m.outflow_cents
"""

MISSING_EXPORTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT account_id, strptime(regexp_extract(export_name, '_([0-9]{6})\.csv$', 1), '%Y%m') AS month
  FROM ledger_lines WHERE regexp_matches(export_name, '_[0-9]{4}(0[1-9]|1[0-2])\.csv$')
),
span AS (SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM c GROUP BY account_id),
gone AS (SELECT * FROM span ANTI JOIN c USING (account_id, month)),
gaps AS (SELECT *, (SELECT max(c.month) FROM c WHERE c.account_id = gone.account_id AND c.month < gone.month) AS prior FROM gone)
SELECT account_id, CAST(min(month) AS DATE) AS first_missing, CAST(max(month) AS DATE) AS last_missing,
       CAST(count(*) AS INT) AS n_months
FROM gaps GROUP BY account_id, prior
"""

MERCHANT_ALIAS_CLUSTERS_SQL = (
    "WITH both_tables AS (SELECT * FROM ("
    + _LEDGER_CTE + "SELECT DISTINCT line_id, text, category, cents FROM b) UNION ALL SELECT * FROM ("
    + _LEDGER_CTE.replace("FROM ledger_lines", "FROM legacy_ledger_lines")
    + f"""SELECT DISTINCT line_id, text, category, cents FROM b)),
w AS (
  SELECT category, cents, lower(regexp_extract(regexp_replace(text, '^{_WHITE_SPACE_CLASS}+', ''), '^{_NOT_WHITE_SPACE_CLASS}*')) AS w
  FROM both_tables
),
s AS (
  SELECT replace(replace(replace(replace(replace(replace(replace(w, 'a' || chr(776), 'ae'), 'o' || chr(776), 'oe'),
         'u' || chr(776), 'ue'), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss') AS merchant,
         category, count(*) AS n_bookings, CAST(sum(cents) AS BIGINT) AS total_cents
  FROM w GROUP BY ALL
),
per AS (
  SELECT merchant, CAST(sum(n_bookings) AS BIGINT) AS merchant_bookings, CAST(sum(total_cents) AS BIGINT) AS merchant_total_cents,
         list(category ORDER BY n_bookings DESC, category COLLATE "C")[1] AS suggested
  FROM s GROUP BY merchant HAVING count(*) > 1
)
SELECT merchant, category, n_bookings, total_cents, merchant_bookings, merchant_total_cents, suggested
FROM s JOIN per USING (merchant)
"""
)

ORACLE_SQL.update({
    "recurring_payments": RECURRING_PAYMENTS_SQL,
    "account_category_month_budget": ACCOUNT_CATEGORY_MONTH_BUDGET_SQL,
    "missing_exports": MISSING_EXPORTS_SQL,
    "merchant_alias_clusters": MERCHANT_ALIAS_CLUSTERS_SQL,
})


BOOKING_TEXT_TEMPLATES_SQL = _LEDGER_CTE + f"""
, spelled AS (
  SELECT line_id, cents, list_filter(string_split_regex(upper(replace(text, 'ß', 'SS')), '{_WHITE_SPACE_CLASS}+'), lambda w: w <> '') AS words
  FROM b
),
common AS (
  SELECT word FROM (SELECT DISTINCT line_id, unnest(words) AS word FROM spelled)
  GROUP BY word HAVING 1000 * count(*) >= (SELECT count(*) FROM b)
),
marked AS (
  SELECT line_id, spot, CASE WHEN word IN (SELECT word FROM common) THEN word END AS known
  FROM (SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) AS spot FROM spelled)
),
shown AS (
  SELECT *, known IS NULL AND coalesce(lag(known IS NULL) OVER (PARTITION BY line_id ORDER BY spot), false) AS hidden FROM marked
),
named AS (
  SELECT spelled.line_id, cents, coalesce(template, '') AS template
  FROM spelled LEFT JOIN (
    SELECT line_id, string_agg(coalesce(known, '*'), ' ' ORDER BY spot) AS template FROM shown WHERE NOT hidden GROUP BY line_id
  ) t USING (line_id)
)
SELECT line_id, template, count(*) OVER (PARTITION BY template) AS n_bookings,
       CAST(sum(cents) OVER (PARTITION BY template) AS BIGINT) AS total_cents
FROM named
"""

LEDGER_CUBE_SQL = _LEDGER_CTE + """
SELECT holder, category, month, grouping(holder) = 1 AS all_holders, grouping(category) = 1 AS all_categories,
       grouping(month) = 1 AS all_months, CAST(sum(cents) AS BIGINT) AS total_cents, count(*) AS n_bookings
FROM b LEFT JOIN accounts USING (account_id)
GROUP BY CUBE (holder, category, month) HAVING count(*) > 0
"""

ORACLE_SQL.update({
    "booking_text_templates": BOOKING_TEXT_TEMPLATES_SQL,
    "ledger_cube": LEDGER_CUBE_SQL,
})


_PAYMENT_MONTHS = _LEDGER_CTE.replace(
    "FROM ledger_lines", "FROM (SELECT * FROM ledger_lines UNION ALL SELECT * FROM standing_ledger_lines)"
) + f"""
, m AS (
  SELECT DISTINCT account_id, cents, month,
         upper(replace(regexp_extract(regexp_replace(text, '^{_WHITE_SPACE_CLASS}+', ''),
                                      '^{_NOT_WHITE_SPACE_CLASS}*'), 'ß', 'SS')) AS merchant
  FROM b WHERE cents < 0
)
"""

STANDING_PAYMENT_CHANGES_SQL = _PAYMENT_MONTHS + """
, marked AS (
  SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY account_id, merchant, cents ORDER BY month) AS INT)) AS anchor FROM m
),
series AS (
  SELECT account_id, merchant, cents, min(month) AS first_month, max(month) AS last_month
  FROM marked GROUP BY account_id, merchant, cents, anchor HAVING count(*) >= 3
),
ended AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, merchant, last_month ORDER BY cents DESC) AS size FROM series
),
begun AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, merchant, first_month ORDER BY cents DESC) AS size FROM series
)
SELECT n.account_id, n.merchant, n.first_month AS month, o.cents AS old_cents, n.cents AS new_cents, 12 * (n.cents - o.cents) AS yearly_cents
FROM ended o JOIN begun n ON o.account_id = n.account_id AND o.merchant = n.merchant AND o.size = n.size
  AND n.first_month = o.last_month + INTERVAL 1 MONTH
"""

SPENDING_BURSTS_SQL = _LEDGER_CTE + """
, e AS (SELECT DISTINCT line_id, account_id, booked, cents FROM b WHERE cents < 0),
first_days AS (
  SELECT DISTINCT account_id, booked FROM e WHERE NOT EXISTS (
    SELECT 1 FROM e p WHERE p.account_id = e.account_id AND p.booked < e.booked AND p.booked >= e.booked - 3)
)
SELECT e.account_id, f.booked AS first_day, max(e.booked) AS last_day, count(*) AS n_bookings, CAST(-sum(cents) AS BIGINT) AS outflow_cents
FROM e ASOF JOIN first_days f ON e.account_id = f.account_id AND e.booked >= f.booked
GROUP BY e.account_id, f.booked
"""

ORACLE_SQL.update({
    "standing_payment_changes": STANDING_PAYMENT_CHANGES_SQL,
    "spending_bursts": SPENDING_BURSTS_SQL,
})


SEARCH_CORPUS_SQL = _CORPUS_CTE + """
, d AS (SELECT path, list_filter(words, lambda w: w <> '') AS words FROM tok),
q(search, terms) AS (VALUES
  ('Zürich-Nord Café', ['zürich-nord', 'café']), ('c++ x86_64', ['c++', 'x86_64']), ('naïve Ökonomie', ['naïve', 'ökonomie']),
  ('e-mail co-op 1999', ['e-mail', 'co-op', '1999']), ('größe', ['größe'])),
t AS (SELECT search, unnest(terms) AS term FROM q),
hits AS (SELECT search, term, path, words, len(list_filter(words, lambda w: w = term)) AS f FROM t CROSS JOIN d WHERE list_contains(words, term)),
n AS (SELECT term, count(*) AS n FROM hits GROUP BY term),
whole AS (SELECT count(*) AS docs, avg(len(words)) AS mean_length FROM d),
scored AS (
  SELECT search, path, any_value(words) AS words,
         sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean_length)) AS score
  FROM hits JOIN n USING (term) CROSS JOIN whole GROUP BY search, path
),
placed AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, path COLLATE "C") AS position FROM scored)
SELECT search, CAST(position AS INT) AS position, path, score,
       contains(' ' || array_to_string(words, ' ') || ' ', ' ' || array_to_string(terms, ' ') || ' ') AS phrase
FROM placed JOIN q USING (search) WHERE position <= 10
"""

ORACLE_SQL["search_corpus"] = SEARCH_CORPUS_SQL

# Everything but the account codes, which are random.
SHAREABLE_BOOKINGS_SQL = f"""
WITH w AS (
  SELECT *, list_filter(string_split_regex(text, '{_WHITE_SPACE_CLASS}+'), lambda w: w <> '') AS words FROM annotated_bookings
),
shown AS (
  SELECT word FROM (SELECT DISTINCT account_id, lower(unnest(words)) AS word FROM w) GROUP BY word HAVING count(*) >= 5
),
marked AS (
  SELECT booking_id, string_agg(CASE WHEN lower(word) IN (SELECT word FROM shown) THEN word ELSE '*' END, ' ' ORDER BY spot) AS masked
  FROM (SELECT booking_id, unnest(words) AS word, generate_subscripts(words, 1) AS spot FROM w) GROUP BY booking_id
)
SELECT booking_id, label, month, CASE WHEN text IS NOT NULL THEN coalesce(masked, '') END AS text, amount
FROM w LEFT JOIN marked USING (booking_id) JOIN ({NORMALIZE_BOOKING_DATES_SQL}) USING (booking_id)
"""
