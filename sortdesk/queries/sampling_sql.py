"""DuckDB reference SQL for class weights and stratified folds, used to validate the Spark queries."""

_KNOWN_LABELS = """(
    SELECT row_id, 'board' AS target, sr_board_recid AS label FROM tickets WHERE sr_board_recid IN (36, 41, 43)
    UNION ALL SELECT row_id, 'severity', sr_severity_recid - 1 FROM tickets WHERE sr_severity_recid IN (1, 2, 3)
    UNION ALL SELECT row_id, 'impact', sr_impact_recid - 1 FROM tickets WHERE sr_impact_recid IN (1, 2, 3)
)"""

CLASS_WEIGHTS = f"""
SELECT target, label, (row_number() OVER (PARTITION BY target ORDER BY label) - 1)::INTEGER AS class_index, n,
       (sum(n) OVER per_target)::DOUBLE / (count(*) OVER per_target * n) AS weight
FROM (SELECT target, label, count(*) AS n FROM {_KNOWN_LABELS} GROUP BY ALL)
WINDOW per_target AS (PARTITION BY target)
"""

# Fold IDs are allocated round-robin, then sorted within each class: its r-th row gets its r-th smallest fold ID.
STRATIFIED_FOLDS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY first_row, row_id) - 1 AS place
    FROM (SELECT *, min(row_id) OVER (PARTITION BY target, label) AS first_row FROM {_KNOWN_LABELS})
    WHERE target <> 'board'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target, label ORDER BY row_id) AS by_row,
           row_number() OVER (PARTITION BY target, label ORDER BY place % 5, place) AS by_five,
           row_number() OVER (PARTITION BY target, label ORDER BY place % 10, place) AS by_ten
    FROM placed
)
SELECT r.row_id, r.target, r.label, (five.place % 5)::INTEGER AS fold_5, (ten.place % 10)::INTEGER AS fold_10
FROM ranked r
JOIN ranked five ON five.target = r.target AND five.label = r.label AND five.by_five = r.by_row
JOIN ranked ten ON ten.target = r.target AND ten.label = r.label AND ten.by_ten = r.by_row
"""
