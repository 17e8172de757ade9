"""Reference SQL (DuckDB dialect) for the history and stored-model queries.

Each constant states what one query in ``history`` returns, over views
named after the stored tables.  Tests run both and compare the rows.
Means use the same exact decimal sum as the Spark side, and distances
add the squared differences in feature order, so doubles match exactly.
"""

# Real hour of a date column: digits after the first space or 'T', before ':'.
def _hour(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NULL OR regexp_extract({col}, '[ T]([0-9]{{1,2}}):', 1) = '' THEN -1.0 "
        f"ELSE CAST(regexp_extract({col}, '[ T]([0-9]{{1,2}}):', 1) AS DOUBLE) END)"
    )


# Fixed-offset hour: from the 11th character, before the first ':', trimmed.
def _offset_hour(col: str) -> str:
    piece = f"trim(split_part(substring({col}, 11), ':', 1))"
    return (
        f"(CASE WHEN {col} IS NULL OR NOT regexp_full_match({piece}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN -1.0 ELSE CAST({piece} AS DOUBLE) END)"
    )


def _dist(t: str, c: str) -> str:
    cols = ["avg_unit_price", "min_unit_price", "max_unit_price", "invoice_hour", "number_items"]
    return " + ".join(f"({t}.{name} - {c}.center[{i + 1}]) * ({t}.{name} - {c}.center[{i + 1}])" for i, name in enumerate(cols))


GOOD_PRICE = "(unit_price IS NOT NULL AND NOT isnan(unit_price))"

FEATURES_CTE = f"""
features AS (
  SELECT invoice_no,
    CAST(sum(CAST(unit_price AS DECIMAL(18,4))) FILTER (WHERE {GOOD_PRICE}) AS DOUBLE)
      / count(*) FILTER (WHERE {GOOD_PRICE}) AS avg_unit_price,
    min(unit_price) FILTER (WHERE {GOOD_PRICE}) AS min_unit_price,
    max(unit_price) FILTER (WHERE {GOOD_PRICE}) AS max_unit_price,
    first({_hour('invoice_date')} ORDER BY line_no) AS invoice_hour,
    CAST(sum(quantity) AS DOUBLE) AS number_items,
    count(*) AS lines
  FROM training_lines GROUP BY invoice_no
),
training AS (
  SELECT invoice_no, avg_unit_price, min_unit_price, max_unit_price, invoice_hour, number_items
  FROM features
  WHERE invoice_no IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND invoice_hour >= 0
    AND number_items > 0 AND avg_unit_price > 0 AND min_unit_price > 0 AND max_unit_price > 0
)"""

NODES_CTE = """
nodes AS (SELECT DISTINCT ON (model_name, node_id) * FROM cluster_centers ORDER BY model_name, node_id)"""

# Nearest leaf of every k-means model, ties to the smaller leaf index.
NEAREST_CTE = f"""
nearest AS (
  SELECT t.invoice_no, c.model_name, c.leaf_index AS cluster, {_dist('t', 'c')} AS distance,
    row_number() OVER (PARTITION BY t.invoice_no, c.model_name ORDER BY {_dist('t', 'c')}, c.leaf_index) AS rn
  FROM training t JOIN nodes c ON c.leaf_index IS NOT NULL
)"""

# Tree descent of every model: from the root to the nearer child, ties to the smaller node id.
DESCENT_CTE = f"""
walk AS (
  SELECT t.invoice_no, c.model_name, c.node_id
  FROM training t JOIN nodes c ON c.parent_id IS NULL
  UNION ALL
  SELECT w.invoice_no, w.model_name, ch.node_id
  FROM walk w
  JOIN training t ON t.invoice_no = w.invoice_no
  JOIN nodes ch ON ch.model_name = w.model_name AND ch.parent_id = w.node_id
  WHERE NOT EXISTS (
    SELECT 1 FROM nodes s
    WHERE s.model_name = ch.model_name AND s.parent_id = ch.parent_id AND s.node_id <> ch.node_id
      AND ({_dist('t', 's')} < {_dist('t', 'ch')}
           OR ({_dist('t', 's')} = {_dist('t', 'ch')} AND s.node_id < ch.node_id)))
),
descent AS (
  SELECT w.invoice_no, w.model_name, c.leaf_index AS cluster, {_dist('t', 'c')} AS distance
  FROM walk w JOIN nodes c ON c.model_name = w.model_name AND c.node_id = w.node_id
  JOIN training t ON t.invoice_no = w.invoice_no
  WHERE NOT EXISTS (SELECT 1 FROM nodes k WHERE k.model_name = w.model_name AND k.parent_id = w.node_id)
)"""

ASSIGNED_CTE = """
assigned AS (
  SELECT n.invoice_no, n.model_name, n.cluster, n.distance FROM nearest n
  JOIN model_registry r ON r.model_name = n.model_name AND r.algorithm = 'kmeans' WHERE n.rn = 1
  UNION ALL
  SELECT d.invoice_no, d.model_name, d.cluster, d.distance FROM descent d
  JOIN model_registry r ON r.model_name = d.model_name AND r.algorithm = 'bisecting'
)"""

SCORED = f"WITH RECURSIVE {FEATURES_CTE},{NODES_CTE},{NEAREST_CTE},{DESCENT_CTE},{ASSIGNED_CTE}"

INVOICE_HOUR_SQL = f"SELECT line_no, {_hour('invoice_date')} AS invoice_hour FROM training_lines"

INVOICE_HOUR_OFFSET_SQL = f"SELECT line_no, {_offset_hour('invoice_date')} AS invoice_hour FROM training_lines"

READ_TRAINING_CSV_SQL = f"SELECT *, {_hour('invoice_date')} AS invoice_hour FROM training_lines"

VALIDATE_TRAINING_LINES_SQL = f"""
SELECT line_no, reason FROM (
  SELECT line_no, CASE
    WHEN invoice_no IS NULL OR regexp_full_match(invoice_no, '\\s*') THEN 'missing_invoice'
    WHEN NOT {GOOD_PRICE} THEN 'missing_price'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN {_hour('invoice_date')} = -1.0 THEN 'no_hour' END AS reason
  FROM training_lines) WHERE reason IS NOT NULL"""

INVOICE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

TRAINING_FILTER_SQL = f"WITH {FEATURES_CTE} SELECT * FROM training"

FEATURE_VECTORS_SQL = f"""WITH {FEATURES_CTE}
SELECT invoice_no, [avg_unit_price, min_unit_price, max_unit_price, invoice_hour, number_items] AS features
FROM training"""

INVOICE_PREVIEW_SQL = f"""WITH {FEATURES_CTE}
SELECT invoice_no, avg_unit_price, min_unit_price, max_unit_price, invoice_hour, number_items
FROM features WHERE invoice_no IS NOT NULL ORDER BY invoice_no LIMIT 5"""

INVOICE_LINE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT invoice_no,
    count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
    count(DISTINCT invoice_date) + max(CASE WHEN invoice_date IS NULL THEN 1 ELSE 0 END) AS dates,
    first(customer_id ORDER BY line_no) AS first_customer_id
  FROM training_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
WHERE customers > 1 OR dates > 1"""

DUPLICATE_TRAINING_LINES_SQL = """
SELECT min(line_no) AS first_line_no, count(*) AS copies FROM training_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
HAVING count(*) >= 2"""

HOUR_RULE_DIFFERENCES_SQL = f"""
SELECT * FROM (
  SELECT invoice_no, {_hour('d')} AS invoice_hour, {_offset_hour('d')} AS offset_hour FROM (
    SELECT invoice_no, first(invoice_date ORDER BY line_no) AS d FROM training_lines
    WHERE invoice_no IS NOT NULL GROUP BY invoice_no))
WHERE invoice_hour <> offset_hour"""

CENTER_DISTANCES_SQL = f"""WITH {FEATURES_CTE},{NODES_CTE}
SELECT t.invoice_no, c.leaf_index, {_dist('t', 'c')} AS sq_distance
FROM training t JOIN nodes c ON c.model_name = 'kmeans_main' AND c.leaf_index IS NOT NULL"""

KMEANS_SCORE_SQL = f"""WITH {FEATURES_CTE},{NODES_CTE},{NEAREST_CTE}
SELECT invoice_no, cluster, distance FROM nearest WHERE model_name = 'kmeans_main' AND rn = 1"""

BISECTING_SCORE_SQL = f"""{SCORED}
SELECT invoice_no, cluster, distance FROM descent WHERE model_name = 'bisect_main'"""

CLUSTERING_COST_SQL = f"""{SCORED}
SELECT model_name, count(*) AS invoices, sum(distance) AS cost FROM assigned GROUP BY model_name"""

ANOMALY_THRESHOLD_SQL = f"""{SCORED},
ranked AS (
  SELECT a.model_name, a.distance, r.distance_rank AS n,
    row_number() OVER (PARTITION BY a.model_name ORDER BY a.distance DESC) AS pos,
    count(*) OVER (PARTITION BY a.model_name) AS total
  FROM assigned a JOIN model_registry r USING (model_name))
SELECT model_name, n, distance AS threshold FROM ranked WHERE pos = least(n, total)"""

ANOMALY_FILTER_SQL = f"""{SCORED}
SELECT a.invoice_no, a.model_name, a.cluster, a.distance
FROM assigned a JOIN model_registry r USING (model_name)
WHERE a.model_name IN ('kmeans_main', 'bisect_main') AND a.distance > r.threshold"""

ANOMALY_AGREEMENT_SQL = f"""{SCORED},
pair AS (
  SELECT k.invoice_no, k.distance > rk.threshold AS flagged_kmeans, b.distance > rb.threshold AS flagged_bisecting,
    k.distance AS kmeans_distance, b.distance AS bisecting_distance
  FROM assigned k JOIN assigned b ON b.invoice_no = k.invoice_no AND b.model_name = 'bisect_main'
  JOIN model_registry rk ON rk.model_name = 'kmeans_main'
  JOIN model_registry rb ON rb.model_name = 'bisect_main'
  WHERE k.model_name = 'kmeans_main')
SELECT * FROM pair WHERE flagged_kmeans OR flagged_bisecting"""

CLUSTER_SUMMARY_SQL = f"""{SCORED}
SELECT a.model_name, a.cluster AS leaf_index, count(*) AS members, avg(t.number_items) AS mean_number_items,
  avg(a.distance) AS mean_distance, max(a.distance) AS max_distance
FROM assigned a JOIN training t USING (invoice_no) GROUP BY a.model_name, a.cluster"""

THRESHOLD_SENSITIVITY_SQL = f"""WITH {FEATURES_CTE},{NODES_CTE},{NEAREST_CTE},
d AS (SELECT distance, row_number() OVER (ORDER BY distance DESC) AS pos, count(*) OVER () AS total
      FROM nearest WHERE model_name = 'kmeans_main' AND rn = 1),
ns AS (SELECT unnest([100, 500, 1000, 2000, 5000]) AS n),
th AS (SELECT ns.n, d.distance AS threshold FROM ns JOIN d ON d.pos = least(ns.n, d.total))
SELECT th.n, th.threshold, (SELECT count(*) FROM d WHERE d.distance > th.threshold) AS flagged FROM th"""

ANOMALY_RATE_BY_COUNTRY_HOUR_SQL = f"""WITH {FEATURES_CTE},{NODES_CTE},{NEAREST_CTE},
country AS (SELECT invoice_no, upper(trim(first(country ORDER BY line_no))) AS country
            FROM training_lines GROUP BY invoice_no)
SELECT c.country, t.invoice_hour, count(*) AS invoices,
  count(*) FILTER (WHERE n.distance > r.threshold) AS anomalies,
  count(*) FILTER (WHERE n.distance > r.threshold) / count(*) AS rate
FROM training t JOIN country c USING (invoice_no)
JOIN nearest n ON n.invoice_no = t.invoice_no AND n.model_name = 'kmeans_main' AND n.rn = 1
JOIN model_registry r ON r.model_name = 'kmeans_main'
GROUP BY c.country, t.invoice_hour"""

TOP_ANOMALIES_SQL = f"""{SCORED}
SELECT * FROM (
  SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY distance DESC, invoice_no) AS INTEGER) AS rank,
    invoice_no, distance
  FROM assigned WHERE model_name IN ('kmeans_main', 'bisect_main'))
WHERE rank <= 20"""

TREE_VS_NEAREST_LEAF_SQL = f"""{SCORED}
SELECT d.model_name, d.invoice_no, d.cluster AS tree_leaf, n.cluster AS nearest_leaf,
  d.distance AS tree_distance, n.distance AS nearest_distance
FROM descent d JOIN nearest n ON n.invoice_no = d.invoice_no AND n.model_name = d.model_name AND n.rn = 1
WHERE d.model_name IN ('bisect_main', 'bisect_deep') AND n.distance < d.distance"""

VALIDATE_MODELS_SQL = f"""WITH {NODES_CTE.strip()},
kids AS (SELECT model_name, parent_id AS node_id, count(*) AS children FROM nodes
         WHERE parent_id IS NOT NULL GROUP BY ALL),
per_node AS (
  SELECT n.*, coalesce(k.children, 0) AS children,
    n.parent_id IS NULL OR EXISTS (SELECT 1 FROM nodes p WHERE p.model_name = n.model_name AND p.node_id = n.parent_id) AS parent_known,
    coalesce(len(n.center) = 5 AND list_bool_and(list_transform(n.center, lambda v: v IS NOT NULL AND NOT isnan(v))), false) AS dims
  FROM nodes n LEFT JOIN kids k USING (model_name, node_id)),
per_model AS (
  SELECT model_name, count(leaf_index) AS leaves, count(DISTINCT leaf_index) AS distinct_leaves,
    min(leaf_index) AS min_leaf, max(leaf_index) AS max_leaf, bool_and(dims) AS dims_ok,
    count(*) FILTER (WHERE parent_id IS NULL) AS roots,
    bool_and(parent_id IS NULL AND leaf_index IS NOT NULL) AS flat_ok,
    bool_and(parent_known AND CASE WHEN children > 0 THEN children = 2 AND leaf_index IS NULL
                                   ELSE leaf_index IS NOT NULL END) AS tree_nodes_ok
  FROM per_node GROUP BY model_name),
checks AS (
  SELECT r.model_name, coalesce(p.leaves, 0) AS leaves,
    coalesce(coalesce(p.leaves, 0) = r.k AND coalesce(p.distinct_leaves, 0) = r.k
             AND (r.k = 0 OR (p.min_leaf = 0 AND p.max_leaf = r.k - 1)), false) AS leaves_ok,
    coalesce(p.dims_ok, false) AS dims_ok,
    CASE WHEN r.algorithm = 'kmeans' THEN coalesce(p.flat_ok, false)
         WHEN r.algorithm = 'bisecting' THEN coalesce(p.roots = 1 AND p.tree_nodes_ok, false)
         ELSE false END AS tree_ok
  FROM model_registry r LEFT JOIN per_model p USING (model_name))
SELECT *, leaves_ok AND dims_ok AND tree_ok AS valid FROM checks"""

LOAD_SCORING_MODEL_SQL = f"""WITH {NODES_CTE.strip()}
SELECT r.model_name, r.algorithm, n.leaf_index, n.center, r.threshold
FROM model_registry r JOIN nodes n USING (model_name)
WHERE r.model_name = 'kmeans_main' AND n.leaf_index IS NOT NULL"""

MODEL_ROUNDTRIP_SQL = f"""{SCORED}
SELECT a.model_name, a.invoice_no, a.cluster, a.distance, r.threshold, a.distance > r.threshold AS anomalous
FROM assigned a JOIN model_registry r USING (model_name)
WHERE a.model_name IN ('kmeans_main', 'bisect_main', 'kmeans_single')"""

ELBOW_SELECTION_SQL = """
WITH d AS (SELECT DISTINCT run_id, algorithm, k, cost FROM sweep_costs WHERE cost IS NOT NULL),
r AS (SELECT *, lead(cost) OVER (PARTITION BY run_id, algorithm ORDER BY k) / nullif(cost, 0) AS ratio FROM d)
SELECT run_id, algorithm,
  CAST(coalesce(min(k) FILTER (WHERE ratio > 0.7 AND NOT isnan(ratio)), max(k)) AS INTEGER) AS chosen_k,
  count(*) AS candidates
FROM r GROUP BY run_id, algorithm"""

SWEEP_CURVE_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sweep_costs WHERE cost IS NOT NULL),
s AS (SELECT *, cost > lag(cost) OVER (PARTITION BY run_id, algorithm ORDER BY k) AS rise FROM d),
runs AS (SELECT DISTINCT run_id, algorithm FROM sweep_costs)
SELECT r.run_id, r.algorithm, count(s.k) AS present,
  20 - count(DISTINCT s.k) FILTER (WHERE s.k BETWEEN 1 AND 20) AS missing,
  count(*) FILTER (WHERE s.rise) AS rises, count(*) FILTER (WHERE s.cost = 0) AS zeros
FROM runs r LEFT JOIN s USING (run_id, algorithm) GROUP BY r.run_id, r.algorithm"""

ORACLES = {
    "model_roundtrip": MODEL_ROUNDTRIP_SQL,
    "elbow_selection": ELBOW_SELECTION_SQL,
    "sweep_curve_checks": SWEEP_CURVE_CHECKS_SQL,
    "read_training_csv": READ_TRAINING_CSV_SQL,
    "validate_training_lines": VALIDATE_TRAINING_LINES_SQL,
    "invoice_hour": INVOICE_HOUR_SQL,
    "invoice_hour_offset": INVOICE_HOUR_OFFSET_SQL,
    "invoice_features": INVOICE_FEATURES_SQL,
    "training_filter": TRAINING_FILTER_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
    "invoice_preview": INVOICE_PREVIEW_SQL,
    "invoice_line_conflicts": INVOICE_LINE_CONFLICTS_SQL,
    "duplicate_training_lines": DUPLICATE_TRAINING_LINES_SQL,
    "hour_rule_differences": HOUR_RULE_DIFFERENCES_SQL,
    "validate_models": VALIDATE_MODELS_SQL,
    "load_scoring_model": LOAD_SCORING_MODEL_SQL,
    "center_distances": CENTER_DISTANCES_SQL,
    "kmeans_score": KMEANS_SCORE_SQL,
    "bisecting_score": BISECTING_SCORE_SQL,
    "clustering_cost": CLUSTERING_COST_SQL,
    "anomaly_threshold": ANOMALY_THRESHOLD_SQL,
    "anomaly_filter": ANOMALY_FILTER_SQL,
    "anomaly_agreement": ANOMALY_AGREEMENT_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "anomaly_rate_by_country_hour": ANOMALY_RATE_BY_COUNTRY_HOUR_SQL,
    "top_anomalies": TOP_ANOMALIES_SQL,
    "tree_vs_nearest_leaf": TREE_VS_NEAREST_LEAF_SQL,
}
