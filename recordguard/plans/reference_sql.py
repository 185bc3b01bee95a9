"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query reads the input tables registered as views under their own names
and returns the same columns as the job of the same name. Tests compare both.
Regular expressions here use RE2, where ``$`` without the multiline flag is
the true end of the text, like ``\\z`` in Java.
"""

from __future__ import annotations

# Customers: balance > 0 (NaN fails) and segment of at most 9 characters.
CUSTOMER_SPLIT = """
SELECT c_custkey,
       CASE WHEN c_acctbal IS NOT NULL AND NOT isnan(c_acctbal) AND c_acctbal > 0
                 AND c_mktsegment IS NOT NULL AND length(c_mktsegment) <= 9
            THEN 'clean' ELSE 'quarantine' END AS side
FROM customer
"""

CUSTOMER_FAIL_FAST = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment
FROM customer
WHERE c_acctbal > 0 AND length(c_mktsegment) <= 9
"""

USERNAME_LENGTH = """
SELECT member_id, updated_at, CAST(length(username) AS INTEGER) AS n_chars,
       CASE WHEN length(username) < 3 THEN 'min_length'
            WHEN length(username) > 10 THEN 'max_length' END AS code
FROM member_records
"""

FAVORITES_LENGTH = """
SELECT member_id, updated_at, CAST(len(favorite_numbers) AS INTEGER) AS n_elements,
       CASE WHEN favorite_numbers IS NULL THEN 'null'
            WHEN len(favorite_numbers) < 1 THEN 'min_length' END AS code
FROM member_records
"""

MIN_AGE = """
SELECT member_id, updated_at, (2026 - birth_year) >= 18 AS ok,
       CASE WHEN (2026 - birth_year) < 18 THEN 'Person must be 18 years or older' END AS message
FROM member_records
"""

EVENT_PROPS_BREAKAGE = """
WITH parsed AS (
  SELECT event_type, json_extract(props, '$.k') AS k, json_type(json_extract(props, '$.k')) AS kind
  FROM events
), coded AS (
  SELECT event_type,
         CASE WHEN kind IS NULL THEN 'missing'
              WHEN kind = 'NULL' THEN 'null'
              WHEN kind NOT IN ('UBIGINT', 'BIGINT') THEN 'type'
              WHEN CAST(k AS HUGEINT) <= 0 THEN 'gt'
              WHEN CAST(k AS HUGEINT) > 80 THEN 'le' END AS code
  FROM parsed
)
SELECT event_type, 'k' AS loc, code, CAST(count(*) AS BIGINT) AS n_errors
FROM coded WHERE code IS NOT NULL
GROUP BY ALL
"""

ALIAS_CHOICES = """
WITH cand AS (
  SELECT service_id, lower(trim(key)) AS key, value, source_rank, line
  FROM setting_pairs WHERE value IS NOT NULL
), win AS (
  SELECT service_id, key, arg_max(value, (source_rank, line)) AS value
  FROM cand WHERE key IN ('env1', 'env2') GROUP BY ALL
), per AS (
  SELECT service_id,
         max(CASE WHEN key = 'env1' THEN value END) AS env1,
         max(CASE WHEN key = 'env2' THEN value END) AS env2
  FROM win GROUP BY ALL
)
SELECT s.service_id, coalesce(env1, env2) AS url,
       CASE WHEN env1 IS NOT NULL THEN 'env1' WHEN env2 IS NOT NULL THEN 'env2' END AS source_key,
       CASE WHEN coalesce(env1, env2) IS NULL THEN 'missing' END AS error
FROM (SELECT DISTINCT service_id FROM setting_pairs) s LEFT JOIN per USING (service_id)
"""

WEBSITE_URL = r"""
SELECT listing_id,
       regexp_full_match(website, '(?i)(https?)://([a-z0-9]([a-z0-9.-]*[a-z0-9])?)(:[0-9]{1,5})?([/?#][^ \t\r\n]*)?') AS ok,
       CASE WHEN regexp_full_match(website, '(?i)(https?)://([a-z0-9]([a-z0-9.-]*[a-z0-9])?)(:[0-9]{1,5})?([/?#][^ \t\r\n]*)?')
            THEN lower(regexp_extract(website, '(?i)^(https?)://', 1)) || '://'
                 || lower(regexp_extract(website, '(?i)^https?://([a-z0-9.-]+)', 1))
                 || regexp_extract(website, '(?i)^https?://[a-z0-9.-]+(:[0-9]{1,5})?', 1)
                 || CASE WHEN regexp_extract(website, '(?i)^https?://[a-z0-9.-]+(:[0-9]{1,5})?(.*)$', 2) = '' THEN '/'
                         ELSE regexp_extract(website, '(?i)^https?://[a-z0-9.-]+(:[0-9]{1,5})?(.*)$', 2) END
       END AS normalised
FROM restaurant_listings
"""

# Usernames: letters, numbers or underscore, to the true end of the value.
USERNAME_PATTERN = r"""
SELECT member_id, updated_at, regexp_full_match(username, '[\pL\pN_]+') AS matches
FROM member_records
"""

# E-mail format (at most 254 characters); the domain of a passing address lower-cased.
EMAIL_FORMAT = r"""
WITH checked AS (
  SELECT member_id, updated_at, email,
         length(email) <= 254
         AND regexp_full_match(email, '[A-Za-z0-9_%+''-]+(\.[A-Za-z0-9_%+''-]+)*@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}') AS ok
  FROM member_records
)
SELECT member_id, updated_at, ok,
       CASE WHEN ok THEN split_part(email, '@', 1) || '@' || lower(substr(email, strpos(email, '@') + 1)) END AS normalised
FROM checked
"""

QUERIES = {
    "check_pattern": USERNAME_PATTERN,
    "check_email": EMAIL_FORMAT,
    "split_quarantine": CUSTOMER_SPLIT,
    "fail_fast": CUSTOMER_FAIL_FAST,
    "check_length": USERNAME_LENGTH,
    "check_list_length": FAVORITES_LENGTH,
    "check_min_age": MIN_AGE,
    "event_props_breakage": EVENT_PROPS_BREAKAGE,
    "check_url": WEBSITE_URL,
}
