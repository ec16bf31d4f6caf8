"""DuckDB SQL over the input tables (registered as views under their names) stating
independently what some jobs return. The load plan is a recursive query over the runs;
the probing look-back is a brute-force self-join."""

# Valid feed files: <feed>?DDMMYYYY<ext>, first matching feed wins.
MANIFEST = """
mf AS (
  SELECT file_name, arrived_at,
    CASE
      WHEN starts_with(file_name, 'transactions') AND ends_with(file_name, '.txt') AND length(file_name) = 25
           AND regexp_full_match(substr(file_name, 14, 8), '[0-9]{8}')
           AND try_strptime(substr(file_name, 14, 8), '%d%m%Y') IS NOT NULL THEN 'transactions'
      WHEN starts_with(file_name, 'passport_blacklist') AND ends_with(file_name, '.xlsx') AND length(file_name) = 32
           AND regexp_full_match(substr(file_name, 20, 8), '[0-9]{8}')
           AND try_strptime(substr(file_name, 20, 8), '%d%m%Y') IS NOT NULL THEN 'passport_blacklist'
      WHEN starts_with(file_name, 'terminals') AND ends_with(file_name, '.xlsx') AND length(file_name) = 23
           AND regexp_full_match(substr(file_name, 11, 8), '[0-9]{8}')
           AND try_strptime(substr(file_name, 11, 8), '%d%m%Y') IS NOT NULL THEN 'terminals'
    END AS feed
  FROM feed_files
),
mfd AS (
  SELECT file_name, arrived_at, feed,
    CAST(try_strptime(CASE feed WHEN 'transactions' THEN substr(file_name, 14, 8)
                                WHEN 'passport_blacklist' THEN substr(file_name, 20, 8)
                                WHEN 'terminals' THEN substr(file_name, 11, 8) END, '%d%m%Y') AS DATE) AS file_date
  FROM mf
)"""

# Days loaded by the nightly runs and the run that loaded each.
LOADED = MANIFEST + """,
arr AS (SELECT file_date, feed, min(arrived_at) AS a FROM mfd WHERE feed IS NOT NULL GROUP BY ALL),
days AS (SELECT file_date, min(a) AS first_a, CASE WHEN count(*) = 3 THEN max(a) END AS done FROM arr GROUP BY ALL),
runs AS (
  SELECT run, row_number() OVER (ORDER BY run) AS i FROM (
    SELECT pulled_at AS run FROM holder_pulls UNION SELECT pulled_at FROM account_pulls
    UNION SELECT pulled_at FROM card_pulls)
),
blockers AS (
  SELECT r.i, d.file_date, d.first_a, d.done, r.run FROM runs r JOIN days d ON d.first_a <= r.run
),
plan AS (
  WITH RECURSIVE p(i, mark) AS (
    SELECT 0, DATE '1900-01-01'
    UNION ALL
    SELECT r.i, coalesce((
        SELECT max(b.file_date) FROM blockers b
        WHERE b.i = r.i AND b.file_date > p.mark AND b.done IS NOT NULL AND b.done <= r.run
          AND b.file_date < coalesce((SELECT min(c.file_date) FROM blockers c
                                      WHERE c.i = r.i AND c.file_date > p.mark
                                        AND (c.done IS NULL OR c.done > r.run)), DATE '9999-12-31')), p.mark)
    FROM p JOIN runs r ON r.i = p.i + 1
  )
  SELECT * FROM p
),
loaded AS (
  SELECT d.file_date, r.run AS load_run
  FROM plan p JOIN plan pp ON pp.i = p.i - 1 JOIN runs r ON r.i = p.i
  JOIN days d ON d.file_date > pp.mark AND d.file_date <= p.mark
)"""

FACTS = LOADED + """,
lines AS (
  SELECT t.*, m.file_date FROM card_txns t
  JOIN mfd m ON m.file_name = t.file_name AND m.feed = 'transactions'
  JOIN loaded l ON l.file_date = m.file_date
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trans_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    (amt IS NULL OR trim(amt) = '') AS blank,
    CASE WHEN regexp_full_match(amt, '[0-9]+(,[0-9]{1,2})?')
         THEN TRY_CAST(replace(amt, ',', '.') AS DECIMAL(18,2)) END AS amount
  FROM lines
),
ok AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND (blank OR amount IS NOT NULL)),
dedup AS (
  SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal,
         min(file_date) AS file_date, any_value(ts) AS ts, any_value(amount) AS amount
  FROM ok GROUP BY trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal
),
facts AS (
  SELECT trans_id, ts AS trans_date, card_num, oper_type, amount AS amt, oper_result, terminal, file_date
  FROM dedup WHERE trans_id IN (SELECT trans_id FROM dedup GROUP BY trans_id HAVING count(*) = 1)
)"""

# Facts of every validly named transaction file, with no load gating (the stream's view).
STREAM_FACTS = MANIFEST + """,
lines AS (
  SELECT t.*, m.file_date FROM card_txns t JOIN mfd m ON m.file_name = t.file_name AND m.feed = 'transactions'
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trans_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    (amt IS NULL OR trim(amt) = '') AS blank,
    CASE WHEN regexp_full_match(amt, '[0-9]+(,[0-9]{1,2})?')
         THEN TRY_CAST(replace(amt, ',', '.') AS DECIMAL(18,2)) END AS amount
  FROM lines
),
ok AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND (blank OR amount IS NOT NULL)),
dedup AS (
  SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal,
         min(file_date) AS file_date, any_value(ts) AS ts, any_value(amount) AS amount
  FROM ok GROUP BY trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal
),
facts AS (
  SELECT trans_id, ts AS trans_date, card_num, oper_type, amount AS amt, oper_result, terminal, file_date
  FROM dedup WHERE trans_id IN (SELECT trans_id FROM dedup GROUP BY trans_id HAVING count(*) = 1)
)"""

ORACLES: dict[str, str] = {
    "file_manifest": "WITH " + MANIFEST + """
SELECT file_name, feed, file_date, feed IS NOT NULL AS valid, arrived_at FROM mfd""",
    "day_completeness": "WITH " + MANIFEST + """
SELECT file_date, count(DISTINCT feed) = 3 AS complete,
       list_sort(list(DISTINCT feed)) AS present,
       list_sort(list_filter(['passport_blacklist', 'terminals', 'transactions'],
                             lambda x: NOT list_contains(list(DISTINCT feed), x))) AS missing
FROM mfd WHERE feed IS NOT NULL GROUP BY file_date""",
    "read_transaction_feed": "WITH " + MANIFEST + """
SELECT t.trans_id,
  CASE WHEN regexp_full_match(t.trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(t.trans_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
  CASE WHEN regexp_full_match(t.amt, '[0-9]+(,[0-9]{1,2})?')
       THEN TRY_CAST(replace(t.amt, ',', '.') AS DECIMAL(18,2)) END AS amt,
  t.card_num, t.oper_type, t.oper_result, t.terminal, m.file_date,
  (regexp_full_match(t.trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND try_strptime(t.trans_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  AND (t.amt IS NULL OR trim(t.amt) = '' OR TRY_CAST(replace(t.amt, ',', '.') AS DECIMAL(18,2)) IS NOT NULL
       AND regexp_full_match(t.amt, '[0-9]+(,[0-9]{1,2})?')) AS parse_ok
FROM card_txns t JOIN mfd m ON m.file_name = t.file_name AND m.feed = 'transactions'""",
    "load_transaction_facts": "WITH " + FACTS + " SELECT * FROM facts",
    "late_transactions": "WITH " + FACTS + """
SELECT trans_id, trans_date AS event_dt, file_date, CAST(file_date - CAST(trans_date AS DATE) AS INTEGER) AS days_late
FROM facts WHERE CAST(trans_date AS DATE) < file_date""",
    "card_daily_activity": "WITH " + FACTS + """
SELECT card_num, CAST(trans_date AS DATE) AS event_date, count(*) AS attempts,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS successes,
       CAST(sum(amt) FILTER (WHERE oper_result = 'SUCCESS') AS DECIMAL(28,2)) AS success_amt,
       count(DISTINCT terminal) AS terminals
FROM facts GROUP BY ALL""",
    "reject_rate_by_terminal": "WITH " + FACTS + """
SELECT terminal, CAST(trans_date AS DATE) AS event_date, count(*) AS attempts,
       count(*) FILTER (WHERE oper_result IS DISTINCT FROM 'SUCCESS') AS rejects,
       CAST(count(*) FILTER (WHERE oper_result IS DISTINCT FROM 'SUCCESS') AS DOUBLE) / count(*) AS reject_rate
FROM facts GROUP BY ALL""",
    "transaction_quarantine": "WITH " + FACTS + """,
raw AS (SELECT DISTINCT * FROM parsed),
conflicts AS (SELECT trans_id FROM dedup GROUP BY trans_id HAVING count(*) > 1)
SELECT file_name, trans_id, trans_date, amt, CASE WHEN ts IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM raw WHERE ts IS NULL OR (NOT blank AND amount IS NULL)
UNION ALL
SELECT r.file_name, r.trans_id, r.trans_date, r.amt, 'conflicting_id' FROM raw r
JOIN conflicts c ON r.trans_id IS NOT DISTINCT FROM c.trans_id
WHERE r.ts IS NOT NULL AND (r.blank OR r.amount IS NOT NULL)""",
    "blacklist_daily_delta": "WITH " + MANIFEST + """
SELECT m.file_date, b.passport_num, b.entry_dt FROM blacklist_rows b
JOIN mfd m ON m.file_name = b.file_name AND m.feed = 'passport_blacklist' WHERE b.entry_dt = m.file_date""",
    "load_blacklist_facts": "WITH " + LOADED + """
SELECT b.passport_num, b.entry_dt FROM blacklist_rows b
JOIN mfd m ON m.file_name = b.file_name AND m.feed = 'passport_blacklist'
JOIN loaded l ON l.file_date = m.file_date WHERE b.entry_dt = m.file_date""",
    "read_terminal_feed": "WITH " + MANIFEST + """
SELECT DISTINCT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address, m.file_date
FROM terminal_snapshots s JOIN mfd m ON m.file_name = s.file_name AND m.feed = 'terminals'""",
    "card_session_windows": "WITH " + STREAM_FACTS + """,
g AS (
  SELECT card_num, trans_date, oper_result,
         CASE WHEN lag(trans_date) OVER w IS NULL
                OR trans_date - lag(trans_date) OVER w > INTERVAL 1200 SECOND THEN 1 ELSE 0 END AS new_session
  FROM facts WHERE trans_date IS NOT NULL
  WINDOW w AS (PARTITION BY card_num ORDER BY trans_date)
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY card_num ORDER BY trans_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end, count(*) AS attempts,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS successes
FROM s GROUP BY card_num, session""",
    "approx_heavy_cards": """
SELECT card_num, CAST(count(*) AS DOUBLE) AS approx_rows FROM card_txns GROUP BY card_num
HAVING count(*) >= 0.01 * (SELECT count(*) FROM card_txns)""",
    "stream_card_minute_counts": "WITH " + STREAM_FACTS + """
SELECT card_num, time_bucket(INTERVAL 1 MINUTE, trans_date) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE oper_result IS DISTINCT FROM 'SUCCESS') AS rejects
FROM facts WHERE trans_date IS NOT NULL GROUP BY ALL""",
    "duplicate_transaction_lines": """
SELECT file_name, trans_id, count(*) AS copies FROM card_txns
GROUP BY trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_name HAVING count(*) > 1""",
    "key_uniqueness_check": """
SELECT source, pulled_at, key, count(*) AS rows FROM (
  SELECT 'cards' AS source, pulled_at, rtrim(card_num) AS key FROM card_pulls
  UNION ALL SELECT 'accounts', pulled_at, rtrim(account) FROM account_pulls
  UNION ALL SELECT 'holders', pulled_at, rtrim(client_id) FROM holder_pulls)
GROUP BY ALL HAVING key IS NULL OR count(*) > 1""",
    "extract_keys": """
SELECT DISTINCT 'cards' AS source, pulled_at, rtrim(card_num) AS key FROM card_pulls WHERE card_num IS NOT NULL
UNION SELECT DISTINCT 'accounts', pulled_at, rtrim(account) FROM account_pulls WHERE account IS NOT NULL
UNION SELECT DISTINCT 'holders', pulled_at, rtrim(client_id) FROM holder_pulls WHERE client_id IS NOT NULL""",
}
