"""Reference SQL (DuckDB dialect) for the payment jobs, over views named like the
raw tables. Each constant states what its job returns, in plain SQL."""

CLEAN_PAYMENTS_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM card_payments
  WHERE status IS DISTINCT FROM 'Refused'
    AND NOT coalesce(lower(issuer_id) LIKE '%na%', false)
    AND NOT coalesce(lower(mail_id) LIKE '%na%', false)
), conv AS (
  SELECT *,
    CASE currencycode WHEN 'SEK' THEN 0.09703::DOUBLE WHEN 'MXN' THEN 0.04358::DOUBLE
      WHEN 'AUD' THEN 0.63161::DOUBLE WHEN 'NZD' THEN 0.58377::DOUBLE WHEN 'GBP' THEN 1.13355::DOUBLE END AS rate,
    round_even(TRY_CAST(issuer_id AS DOUBLE), 0)::BIGINT AS issuer_num,
    trunc(TRY_CAST(regexp_replace(mail_id, '^email', '') AS DOUBLE))::BIGINT AS mail_num,
    trunc(TRY_CAST(regexp_replace(ip_id, '^ip', '') AS DOUBLE))::BIGINT AS ip_num,
    trunc(TRY_CAST(regexp_replace(card_id, '^card', '') AS DOUBLE))::BIGINT AS card_num
  FROM kept
)
SELECT txid, creationdate, strftime(creationdate, '%Y-%-m-%-d') AS day_key, issuercountry, txvariantcode,
  issuer_num AS issuer_bin, amount * rate AS amount_eur, currencycode, shoppercountry, interaction,
  verification, CASE WHEN cvcresponse > 2 THEN 3 ELSE cvcresponse END AS cvcresponse, accountcode,
  mail_num AS mail_id, ip_num AS ip_id, card_num AS card_id,
  CASE WHEN status = 'Chargeback' THEN 1 ELSE 0 END AS label
FROM conv
WHERE rate IS NOT NULL AND issuer_num IS NOT NULL AND mail_num IS NOT NULL AND ip_num IS NOT NULL
  AND card_num IS NOT NULL
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_PAYMENTS_SQL})\n{body}"


def _frame(days: int) -> str:
    return f"RANGE BETWEEN {(days + 1) * 86_400_000_000 - 1} PRECEDING AND CURRENT ROW"


CARD_HISTORY_SQL = _over_clean(f"""
, m AS (SELECT *, amount_eur::DECIMAL(38,6) AS a, epoch_us(creationdate) AS t,
               creationdate::DATE AS d FROM clean)
SELECT txid,
  count(*) OVER c30 - 1 AS card_count_30d,
  round_even(sum(a) OVER c30 / count(*) OVER c30, 0)::DOUBLE AS card_mean_30d,
  round_even(sum(a) OVER c90 / 12, 0)::DOUBLE AS card_weekly_90d,
  round_even(sum(a) OVER c30 / 30, 0)::DOUBLE AS card_daily_30d,
  round_even((sum(a) OVER m30 - a) / 30, 0)::DOUBLE AS card_merchant_daily_30d,
  count(*) OVER m30 - 1 AS card_merchant_count_30d,
  round_even((sum(a) OVER m90 - a) / 12, 0)::DOUBLE AS card_merchant_weekly_90d,
  (sum(a) OVER sd - a)::DOUBLE AS card_same_day_amount,
  count(*) OVER sd - 1 AS card_same_day_count,
  round_even((sum(a) OVER u30 - a) / 30, 0)::DOUBLE AS card_currency_daily_30d,
  count(*) OVER u30 - 1 AS card_currency_count_30d,
  round_even((sum(a) OVER s30 - a) / 30, 0)::DOUBLE AS card_country_daily_30d,
  count(*) OVER s30 - 1 AS card_country_count_30d
FROM m
WINDOW c30 AS (PARTITION BY card_id ORDER BY t {_frame(30)}),
       c90 AS (PARTITION BY card_id ORDER BY t {_frame(90)}),
       m30 AS (PARTITION BY card_id, accountcode ORDER BY t {_frame(30)}),
       m90 AS (PARTITION BY card_id, accountcode ORDER BY t {_frame(90)}),
       u30 AS (PARTITION BY card_id, currencycode ORDER BY t {_frame(30)}),
       s30 AS (PARTITION BY card_id, shoppercountry ORDER BY t {_frame(30)}),
       sd AS (PARTITION BY card_id, d)
""")

MERCHANT_HISTORY_SQL = _over_clean(f"""
, m AS (SELECT *, amount_eur::DECIMAL(38,6) AS a, epoch_us(creationdate) AS t FROM clean)
SELECT txid,
  round_even((sum(a) OVER w30 - a) / 30, 0)::DOUBLE AS merchant_daily_30d,
  count(*) OVER w30 - 1 AS merchant_count_30d,
  round_even((sum(a) OVER w90 - a) / 12, 0)::DOUBLE AS merchant_weekly_90d,
  count(*) OVER w90 - 1 AS merchant_count_90d
FROM m
WINDOW w30 AS (PARTITION BY accountcode ORDER BY t {_frame(30)}),
       w90 AS (PARTITION BY accountcode ORDER BY t {_frame(90)})
""")

PAYMENT_DAY_KEY_SQL = _over_clean("""
SELECT txid, day_key, count(*) OVER (PARTITION BY card_id, day_key) AS payments FROM clean
""")

CATEGORY_CODES_SQL = _over_clean("""
, v AS (
  SELECT DISTINCT column_name, value FROM (
    UNPIVOT (SELECT issuercountry, txvariantcode, currencycode, shoppercountry, interaction, verification,
                    accountcode FROM clean)
    ON issuercountry, txvariantcode, currencycode, shoppercountry, interaction, verification, accountcode
    INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL)
SELECT column_name, value,
  (dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INT AS code
FROM v
""")

RARE_VALUE_COLLAPSE_SQL = _over_clean("""
SELECT txid,
  CASE WHEN count(*) OVER (PARTITION BY issuer_bin) > 3 THEN issuer_bin::VARCHAR ELSE 'dk' END AS issuer_code,
  CASE WHEN count(*) OVER (PARTITION BY card_id) > 10 THEN card_id::VARCHAR ELSE 'dk' END AS card_code
FROM clean
""")

CLASS_BALANCE_SQL = _over_clean("""
, c AS (SELECT label, count(*) AS rows FROM clean GROUP BY label)
SELECT label, rows, (sum(rows) OVER ())::DOUBLE / (count(*) OVER () * rows) AS weight FROM c
""")

CLASS_SHARES_SQL = _over_clean("""
, s AS (
  SELECT 'cvcresponse' AS feature, cvcresponse::VARCHAR AS value, label FROM clean
  UNION ALL SELECT 'issuercountry', issuercountry, label FROM clean
  UNION ALL SELECT 'shoppercountry', shoppercountry, label FROM clean),
 g AS (SELECT feature, value, label, count(*) AS rows FROM s GROUP BY ALL)
SELECT feature, value, label, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY feature, label) AS share FROM g
""")

BOX_STATS_SQL = _over_clean("""
, lv AS (
  SELECT label, accountcode, amount_eur FROM clean
  UNION ALL SELECT label, NULL, amount_eur FROM clean),
 q AS (
  SELECT label, accountcode, count(*) AS n,
    quantile_cont(amount_eur, 0.25) AS q1, quantile_cont(amount_eur, 0.5) AS median,
    quantile_cont(amount_eur, 0.75) AS q3
  FROM lv GROUP BY label, accountcode)
SELECT q.label, q.accountcode, q.n, q.q1, q.median, q.q3,
  min(amount_eur) FILTER (WHERE amount_eur >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(amount_eur) FILTER (WHERE amount_eur <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE amount_eur < q1 - 1.5 * (q3 - q1) OR amount_eur > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN lv ON q.label = lv.label AND q.accountcode IS NOT DISTINCT FROM lv.accountcode
GROUP BY q.label, q.accountcode, q.n, q.q1, q.median, q.q3
""")

STRATIFIED_FOLDS_SQL = _over_clean("""
, p AS (
  SELECT txid, label, row_number() OVER (PARTITION BY label ORDER BY creationdate, txid) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS n FROM clean)
SELECT txid, label,
  (CASE WHEN r < (n % 10) * (n // 10 + 1) THEN r // (n // 10 + 1)
        ELSE (n % 10) + (r - (n % 10) * (n // 10 + 1)) // (n // 10) END)::INT AS fold
FROM p
""")
