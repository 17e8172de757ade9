"""Reference SQL (DuckDB dialect) for the feed queries in ``feed``.

The views are the stored tables.  Decoding uses the same line grammar as
``functions.csvline``.  Invoice assembly is stated independently of the
Spark plan: sessions by ``lag``, then a recursive walk along "next opening
session" pointers found with a range join.
"""

from tillwatch.plans.history_sql import ASSIGNED_CTE, DESCENT_CTE, NEAREST_CTE, NODES_CTE, _hour

# One CSV field, a line of them, and the numbers in fields 3 and 5; stated
# apart from the patterns that the feed is decoded with.
FIELD = r' *(?:"(?:[^"]|"")*" *|[^," ][^,]*|)'
LINE_PATTERN = f"{FIELD}(?:,{FIELD})*"
FIELD_PATTERN = f",({FIELD})"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"

GAP_US = 40 * 1_000_000
RETENTION_US = 480 * 1_000_000


def _unquote(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"nullif(CASE WHEN starts_with({t}, '\"') THEN replace(substring({t}, 2, length({t}) - 2), '\"\"', '\"') "
        f"ELSE {t} END, '')"
    )


DECODED_CTE = f"""
records AS (SELECT DISTINCT * FROM feed_messages WHERE topic = 'purchases'),
split AS (
  SELECT *, CASE WHEN regexp_full_match(value, '{LINE_PATTERN}')
                 THEN regexp_extract_all(',' || value, '{FIELD_PATTERN}', 1) END AS parts
  FROM records),
fields AS (
  SELECT *, {_unquote('parts[1]')} AS f0, {_unquote('parts[2]')} AS f1, {_unquote('parts[3]')} AS f2,
    {_unquote('parts[4]')} AS f3, {_unquote('parts[5]')} AS f4, {_unquote('parts[6]')} AS f5,
    {_unquote('parts[7]')} AS f6, {_unquote('parts[8]')} AS f7
  FROM split),
decoded AS (
  SELECT *, CASE
    WHEN coalesce(len(parts), -1) <> 8 THEN 'field_count'
    WHEN f0 IS NULL THEN 'missing_invoice'
    WHEN NOT coalesce(regexp_full_match(f3, '{INTEGER_PATTERN}') AND TRY_CAST(f3 AS INTEGER) IS NOT NULL, false)
      THEN 'bad_quantity'
    WHEN NOT coalesce(regexp_full_match(f5, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST(f5 AS DOUBLE)), false)
      THEN 'bad_price'
    END AS reason
  FROM fields),
purchases AS MATERIALIZED (
  SELECT partition, "offset", f0 AS invoice_no, f1 AS stock_code, f2 AS description,
    CAST(f3 AS INTEGER) AS quantity, f4 AS invoice_date, CAST(f5 AS DOUBLE) AS unit_price,
    f6 AS customer_id, f7 AS country, msg_ts AS event_ts, epoch_us(msg_ts) AS us
  FROM decoded WHERE reason IS NULL)"""


def _sessions_cte(source: str = "purchases") -> str:
    return f"""
ordered AS (
  SELECT *, us - lag(us) OVER (PARTITION BY invoice_no ORDER BY us, partition, "offset") AS gap_us
  FROM {source}),
sessioned AS MATERIALIZED (
  SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us > {GAP_US} THEN 1 ELSE 0 END)
    OVER (PARTITION BY invoice_no ORDER BY us, partition, "offset" ROWS UNBOUNDED PRECEDING) AS sno
  FROM ordered),
bounds AS (SELECT invoice_no, sno, min(us) AS s, max(us) AS e FROM sessioned GROUP BY ALL)"""


def _chain_cte(source: str = "purchases") -> str:
    return f"""{_sessions_cte(source)},
nxt AS MATERIALIZED (
  SELECT a.invoice_no, a.sno, a.e, b.sno AS next_sno, b.s AS next_s
  FROM bounds a ASOF JOIN bounds b ON a.invoice_no = b.invoice_no AND a.e + {RETENTION_US} < b.e),
chain AS (
  SELECT invoice_no, CAST(1 AS BIGINT) AS sno, CAST(NULL AS BIGINT) AS tau FROM bounds WHERE sno = 1
  UNION ALL
  SELECT n.invoice_no, n.next_sno, CASE WHEN n.next_s <= n.e + {RETENTION_US} THEN n.e + {RETENTION_US} END
  FROM chain c JOIN nxt n ON n.invoice_no = c.invoice_no AND n.sno = c.sno),
accepted AS (
  SELECT p.* FROM sessioned p JOIN chain c ON c.invoice_no = p.invoice_no AND c.sno = p.sno
  WHERE c.tau IS NULL OR p.us > c.tau),
invoices AS (
  SELECT invoice_no, min(event_ts) AS first_ts, max(event_ts) AS last_updated, count(*) AS lines,
    CAST(sum(quantity) AS DOUBLE) AS number_items,
    CAST(sum(CAST(unit_price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_unit_price,
    min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
    first({_hour('invoice_date')} ORDER BY us, partition, "offset") AS invoice_hour,
    first(customer_id ORDER BY us, partition, "offset") AS customer_id
  FROM accepted GROUP BY invoice_no, sno)"""


ASSEMBLED = f"WITH RECURSIVE {DECODED_CTE},{_chain_cte()}"

# Squared distance of an invoice row ``t`` to centre ``c`` and nearest leaf of one model.
_FEATS = ["avg_unit_price", "min_unit_price", "max_unit_price", "invoice_hour", "number_items"]
_DIST = " + ".join(f"(t.{n} - c.center[{i + 1}]) * (t.{n} - c.center[{i + 1}])" for i, n in enumerate(_FEATS))


def _nearest_cte(model: str) -> str:
    return f"""
nodes AS (SELECT DISTINCT ON (model_name, node_id) * FROM cluster_centers ORDER BY model_name, node_id),
scored AS (
  SELECT * FROM (
    SELECT t.invoice_no, t.first_ts, c.leaf_index, {_DIST} AS distance,
      row_number() OVER (PARTITION BY t.invoice_no, t.first_ts ORDER BY {_DIST}, c.leaf_index) AS rn
    FROM invoices t JOIN nodes c ON c.model_name = '{model}' AND c.leaf_index IS NOT NULL)
  WHERE rn = 1),
flagged AS (
  SELECT s.*, s.distance > r.threshold AS anomalous
  FROM scored s JOIN model_registry r ON r.model_name = '{model}')"""


READ_FEED_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", msg_ts FROM feed_messages WHERE topic = 'purchases'"""

DECODE_PURCHASES_SQL = f"""WITH {DECODED_CTE}
SELECT partition, "offset", invoice_no, stock_code, description, quantity, invoice_date, unit_price,
  customer_id, country, event_ts FROM purchases"""

FEED_REJECTS_SQL = f"""WITH {DECODED_CTE}
SELECT partition, "offset", value, reason FROM decoded WHERE reason IS NOT NULL"""

REJECT_RATE_PER_MINUTE_SQL = f"""WITH {DECODED_CTE}
SELECT make_timestamp(epoch_us(msg_ts) - epoch_us(msg_ts) % 60000000) AS minute_start, count(*) AS records,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM decoded GROUP BY 1"""

FEED_REJECTS_BY_PARTITION_MINUTE_SQL = f"""WITH {DECODED_CTE},
tagged AS (
  SELECT partition, make_timestamp(epoch_us(msg_ts) - epoch_us(msg_ts) % 60000000) AS minute_start, reason
  FROM decoded),
counted AS (SELECT partition, minute_start, reason, count(*) AS rejected FROM tagged GROUP BY partition, minute_start, reason)
SELECT partition, minute_start, reason, rejected,
  CAST(sum(rejected) OVER (PARTITION BY partition, minute_start) AS BIGINT) AS records
FROM counted QUALIFY reason IS NOT NULL"""

FEED_QUALITY_BY_PARTITION_SQL = f"""WITH {DECODED_CTE},
rows_ AS (SELECT partition, count(*) AS rows FROM feed_messages WHERE topic = 'purchases' GROUP BY partition),
late AS (
  SELECT partition, "offset", reason,
    epoch_us(max(msg_ts) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
      - epoch_us(msg_ts) AS short_us
  FROM decoded)
SELECT r.partition, r.rows, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE short_us > 0) AS backwards,
  coalesce(max(short_us / 1e6) FILTER (WHERE short_us > 0), 0.0) AS max_lateness_seconds
FROM rows_ r JOIN late l USING (partition) GROUP BY r.partition, r.rows"""

INVOICE_SESSIONS_SQL = f"""WITH {DECODED_CTE},{_sessions_cte()}
SELECT invoice_no, min(event_ts) AS session_start, max(event_ts) + INTERVAL 40 SECOND AS session_end,
  count(*) AS lines, CAST(sum(quantity) AS DOUBLE) AS number_items,
  CAST(sum(CAST(unit_price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_unit_price,
  min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
  first({_hour('invoice_date')} ORDER BY us, partition, "offset") AS invoice_hour
FROM sessioned GROUP BY invoice_no, sno"""

SESSION_GAP_PROFILE_SQL = f"""WITH {DECODED_CTE},{_sessions_cte()},
labelled AS (
  SELECT invoice_no, CASE WHEN gap_us IS NULL THEN 'first' WHEN gap_us <= {GAP_US} THEN 'le_40s'
    WHEN gap_us <= {RETENTION_US} THEN 'le_480s' ELSE 'gt_480s' END AS bucket FROM ordered),
names AS (SELECT unnest(['first', 'le_40s', 'le_480s', 'gt_480s']) AS bucket)
SELECT n.bucket, count(l.invoice_no) AS gaps, count(DISTINCT l.invoice_no) AS invoice_numbers
FROM names n LEFT JOIN labelled l USING (bucket) GROUP BY n.bucket"""

ASSEMBLE_INVOICES_SQL = f"{ASSEMBLED} SELECT * FROM invoices"

LATE_LINES_DROPPED_SQL = f"""{ASSEMBLED},
walked AS (
  SELECT p.*, max(CASE WHEN a.us IS NOT NULL THEN p.us END)
    OVER (PARTITION BY p.invoice_no ORDER BY p.us, p.partition, p."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_acc,
    a.us IS NOT NULL AS ok
  FROM sessioned p LEFT JOIN accepted a ON a.partition = p.partition AND a."offset" = p."offset")
SELECT partition, "offset", invoice_no, event_ts, (us - last_acc) / 1e6 AS gap_seconds FROM walked WHERE NOT ok"""

REOPENED_INVOICES_SQL = f"""{ASSEMBLED}
SELECT invoice_no, count(*) AS invoices, (list(first_ts ORDER BY first_ts))[2] AS first_reopen_ts
FROM invoices GROUP BY invoice_no HAVING count(*) >= 2"""

INVOICE_INIT_SQL = f"""{ASSEMBLED},
first_batch AS (SELECT invoice_no, sno, min(us) // 20000000 AS b FROM accepted GROUP BY ALL)
SELECT a.invoice_no, min(a.event_ts) AS first_ts, count(*) AS lines, CAST(sum(quantity) AS DOUBLE) AS number_items,
  CAST(sum(CAST(unit_price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_unit_price,
  min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
  first({_hour('invoice_date')} ORDER BY us, partition, "offset") AS invoice_hour,
  first(customer_id ORDER BY us, partition, "offset") AS customer_id, max(a.event_ts) AS last_updated
FROM accepted a JOIN first_batch f ON f.invoice_no = a.invoice_no AND f.sno = a.sno AND a.us // 20000000 = f.b
GROUP BY a.invoice_no, a.sno"""

RUNNING_INVOICE_STATE_SQL = f"""{ASSEMBLED},
per_batch AS (
  SELECT invoice_no, sno, us // 20000000 AS b, min(event_ts) AS f, max(event_ts) AS l, count(*) AS n,
    sum(quantity) AS q, sum(CAST(unit_price AS DECIMAL(18,4))) AS ps, min(unit_price) AS mn, max(unit_price) AS mx
  FROM accepted GROUP BY ALL)
SELECT invoice_no, min(f) OVER w_all AS first_ts, make_timestamp((b + 1) * 20000000) AS batch_end,
  sum(n) OVER w AS lines, CAST(sum(q) OVER w AS DOUBLE) AS number_items,
  CAST(sum(ps) OVER w AS DOUBLE) / sum(n) OVER w AS avg_unit_price,
  min(mn) OVER w AS min_unit_price, max(mx) OVER w AS max_unit_price, max(l) OVER w AS last_updated
FROM per_batch
WINDOW w AS (PARTITION BY invoice_no, sno ORDER BY b ROWS UNBOUNDED PRECEDING), w_all AS (PARTITION BY invoice_no, sno)"""

COMPLETED_INVOICES_SQL = f"""WITH RECURSIVE {DECODED_CTE},
seen AS (SELECT * FROM purchases WHERE event_ts <= TIMESTAMPTZ '2026-11-05 00:00:00+00'),
{_chain_cte('seen')}
SELECT * FROM invoices WHERE last_updated + INTERVAL 40 SECOND < TIMESTAMPTZ '2026-11-05 00:00:00+00'"""

INVALID_INVOICES_SQL = f"""{ASSEMBLED}
SELECT * FROM invoices WHERE customer_id IS NULL OR avg_unit_price <= 0 OR invoice_hour < 0
  OR number_items <= 0 OR lines <= 0"""

INVALID_INVOICES_STRICT_SQL = f"""{ASSEMBLED}
SELECT * FROM invoices WHERE customer_id IS NULL OR avg_unit_price <= 0 OR min_unit_price <= 0
  OR max_unit_price <= 0 OR invoice_hour < 0 OR number_items <= 0 OR lines <= 0"""

CANCELLED_INVOICES_SQL = f"""{ASSEMBLED}
SELECT invoice_no, first_ts, last_updated, last_updated + INTERVAL 40 SECOND AS close_ts
FROM invoices WHERE starts_with(invoice_no, 'C')"""

_WINDOWS = """
wins AS (
  SELECT x.*, make_timestamp(w * 60000000) AS window_start, make_timestamp(w * 60000000 + 480000000) AS window_end
  FROM ev x, range(CAST(ceil((x.t_us - 480000000) / 60000000) AS BIGINT), CAST(ceil(x.t_us / 60000000) AS BIGINT)) r(w))"""

CANCELLATION_COUNTS_SQL = f"""{ASSEMBLED},
ev AS (SELECT invoice_no, epoch_us(last_updated) + 40000000 AS t_us FROM invoices),{_WINDOWS}
SELECT window_start, window_end, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled
FROM wins GROUP BY ALL"""

CANCELLATION_MESSAGES_SQL = f"""{ASSEMBLED},
ev AS (SELECT invoice_no, epoch_us(last_updated) + 40000000 AS t_us FROM invoices),{_WINDOWS},
counts AS (SELECT window_end, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled FROM wins GROUP BY ALL)
SELECT window_end, 'cancelations_ma' AS topic, CAST(cancelled AS VARCHAR) AS key,
  'Facturas canceladas en 8 minutos: ' || cancelled AS value FROM counts"""

CANCELLATION_COUNTS_BY_SESSION_SQL = f"""WITH {DECODED_CTE},{_sessions_cte()},
ev AS (SELECT invoice_no, max(us) + 40000000 AS t_us FROM sessioned GROUP BY invoice_no, sno),{_WINDOWS}
SELECT window_start, window_end, count(*) AS sessions, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled
FROM wins GROUP BY ALL"""

STREAM_INVOICE_VECTORS_SQL = f"""{ASSEMBLED}
SELECT invoice_no, first_ts, [avg_unit_price, min_unit_price, max_unit_price, invoice_hour, number_items] AS features
FROM invoices"""

HOURLY_INVOICE_ACTIVITY_SQL = f"""{ASSEMBLED},{_nearest_cte('kmeans_main')}
SELECT make_timestamp((epoch_us(i.last_updated) + 40000000) - (epoch_us(i.last_updated) + 40000000) % 3600000000) AS hour_start,
  count(*) AS invoices, count(*) FILTER (WHERE starts_with(i.invoice_no, 'C')) AS cancelled,
  count(*) FILTER (WHERE i.customer_id IS NULL OR i.avg_unit_price <= 0 OR i.invoice_hour < 0 OR i.number_items <= 0) AS invalid,
  count(*) FILTER (WHERE f.anomalous) AS anomalous, sum(i.number_items) AS items
FROM invoices i JOIN flagged f ON f.invoice_no = i.invoice_no AND f.first_ts = i.first_ts
GROUP BY 1"""

CUSTOMER_ANOMALY_COUNTS_SQL = f"""{ASSEMBLED},{_nearest_cte('kmeans_main')}
SELECT i.customer_id, count(*) AS invoices, count(*) FILTER (WHERE f.anomalous) AS anomalous,
  max(f.distance) FILTER (WHERE f.anomalous) AS max_distance
FROM invoices i JOIN flagged f ON f.invoice_no = i.invoice_no AND f.first_ts = i.first_ts
WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id HAVING count(*) FILTER (WHERE f.anomalous) > 0"""

APPROX_DISTINCT_CHECK_SQL = f"""WITH {DECODED_CTE}
SELECT make_timestamp(us - us % 3600000000) AS hour_start, count(*) AS purchases,
  count(DISTINCT invoice_no) AS invoice_numbers FROM purchases GROUP BY 1"""

# The feed invoices that pass the training rule, under the name the scoring
# CTEs read; an invoice number can open several invoices, so the key pairs
# it with the invoice's first time.
_FEED_TRAINING_CTE = f"""
training AS (
  SELECT invoice_no || '@' || CAST(epoch_us(first_ts) AS VARCHAR) AS invoice_no,
    CAST(DATE '1970-01-01' + CAST(floor((epoch_us(last_updated) + {GAP_US}) / 86400000000) AS INTEGER) AS DATE) AS day,
    avg_unit_price, min_unit_price, max_unit_price, invoice_hour, number_items
  FROM invoices
  WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND invoice_hour >= 0
    AND number_items > 0 AND avg_unit_price > 0 AND min_unit_price > 0 AND max_unit_price > 0)"""

MODEL_DRIFT_COST_SQL = f"""{ASSEMBLED},{_FEED_TRAINING_CTE},{NODES_CTE},{NEAREST_CTE},{DESCENT_CTE},{ASSIGNED_CTE}
SELECT a.model_name, t.day, count(*) AS invoices, sum(a.distance) AS cost, sum(a.distance) / count(*) AS mean_distance,
  count(*) FILTER (WHERE a.distance > r.threshold) AS anomalies
FROM assigned a JOIN training t USING (invoice_no) JOIN model_registry r USING (model_name)
GROUP BY a.model_name, t.day"""

# Dropped purchases with the invoice that was opened last before them, and both taken together.
_RESTATED_CTE = f"""
dropped AS (SELECT p.* FROM sessioned p ANTI JOIN accepted a ON a.partition = p.partition AND a."offset" = p."offset"),
owned AS (
  SELECT d.invoice_no, d.quantity, d.unit_price, i.first_ts
  FROM dropped d ASOF JOIN invoices i ON i.invoice_no = d.invoice_no AND d.event_ts >= i.first_ts),
late AS (
  SELECT invoice_no, first_ts, count(*) AS n, sum(quantity) AS items, sum(unit_price) AS total,
    min(unit_price) AS low, max(unit_price) AS high
  FROM owned GROUP BY ALL),
restated AS (
  SELECT i.invoice_no, i.first_ts, l.n AS dropped_lines, i.lines + l.n AS lines, i.number_items + l.items AS number_items,
    (i.avg_unit_price * i.lines + l.total) / (i.lines + l.n) AS avg_unit_price,
    least(i.min_unit_price, l.low) AS min_unit_price, greatest(i.max_unit_price, l.high) AS max_unit_price,
    i.invoice_hour
  FROM invoices i JOIN late l ON l.invoice_no = i.invoice_no AND l.first_ts = i.first_ts)"""

RESTATE_LATE_INVOICES_SQL = f"""{ASSEMBLED},{_nearest_cte('kmeans_main')},{_RESTATED_CTE},
again AS (
  SELECT t.invoice_no, t.first_ts, min({_DIST}) AS distance
  FROM restated t JOIN nodes c ON c.model_name = 'kmeans_main' AND c.leaf_index IS NOT NULL GROUP BY ALL)
SELECT t.* EXCLUDE (invoice_hour), f.distance AS old_distance, a.distance AS new_distance,
  f.anomalous AS old_anomalous, a.distance > r.threshold AS new_anomalous
FROM restated t JOIN flagged f ON f.invoice_no = t.invoice_no AND f.first_ts = t.first_ts
JOIN again a ON a.invoice_no = t.invoice_no AND a.first_ts = t.first_ts
JOIN model_registry r ON r.model_name = 'kmeans_main'"""

_PARTS = ", ".join(f"(i.{n} - c.center[{i + 1}]) * (i.{n} - c.center[{i + 1}])" for i, n in enumerate(_FEATS))

ANOMALY_CASE_REPORT_SQL = f"""{ASSEMBLED},{_nearest_cte('kmeans_main')},
past AS (
  SELECT customer_id, count(*) AS past_invoices, max(items) AS past_max_items FROM (
    SELECT first(customer_id ORDER BY line_no) AS customer_id, CAST(sum(quantity) AS DOUBLE) AS items
    FROM training_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
  GROUP BY customer_id),
cases AS (
  SELECT i.*, f.distance, [{_PARTS}] AS parts
  FROM invoices i JOIN flagged f ON f.invoice_no = i.invoice_no AND f.first_ts = i.first_ts AND f.anomalous
  JOIN nodes c ON c.model_name = 'kmeans_main' AND c.leaf_index = f.leaf_index)
SELECT invoice_no, first_ts, customer_id, number_items, distance,
  {_FEATS}[list_position(parts, list_max(parts))] AS top_feature, list_max(parts) / nullif(distance, 0) AS top_share,
  coalesce(p.past_invoices, 0) AS past_invoices, p.past_max_items
FROM cases LEFT JOIN past p USING (customer_id)"""

ORACLES = {
    "read_feed": READ_FEED_SQL,
    "decode_purchases": DECODE_PURCHASES_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "reject_rate_per_minute": REJECT_RATE_PER_MINUTE_SQL,
    "feed_quality_by_partition": FEED_QUALITY_BY_PARTITION_SQL,
    "invoice_sessions": INVOICE_SESSIONS_SQL,
    "session_gap_profile": SESSION_GAP_PROFILE_SQL,
    "assemble_invoices": ASSEMBLE_INVOICES_SQL,
    "late_lines_dropped": LATE_LINES_DROPPED_SQL,
    "reopened_invoices": REOPENED_INVOICES_SQL,
    "invoice_init": INVOICE_INIT_SQL,
    "running_invoice_state": RUNNING_INVOICE_STATE_SQL,
    "completed_invoices": COMPLETED_INVOICES_SQL,
    "invalid_invoices": INVALID_INVOICES_SQL,
    "invalid_invoices_strict": INVALID_INVOICES_STRICT_SQL,
    "cancelled_invoices": CANCELLED_INVOICES_SQL,
    "cancellation_counts": CANCELLATION_COUNTS_SQL,
    "cancellation_messages": CANCELLATION_MESSAGES_SQL,
    "cancellation_counts_by_session": CANCELLATION_COUNTS_BY_SESSION_SQL,
    "stream_invoice_vectors": STREAM_INVOICE_VECTORS_SQL,
    "hourly_invoice_activity": HOURLY_INVOICE_ACTIVITY_SQL,
    "customer_anomaly_counts": CUSTOMER_ANOMALY_COUNTS_SQL,
    "feed_rejects_by_partition_minute": FEED_REJECTS_BY_PARTITION_MINUTE_SQL,
    "model_drift_cost": MODEL_DRIFT_COST_SQL,
    "restate_late_invoices": RESTATE_LATE_INVOICES_SQL,
    "anomaly_case_report": ANOMALY_CASE_REPORT_SQL,
}
