"""DuckDB reference SQL for the evaluation reports, used to validate the Spark queries."""

LABELLED_PREDICTIONS = """
SELECT model_name, p.row_id, subset, t.row_id IS NOT NULL AS ticket_found,
       sr_board_recid AS board, sr_severity_recid - 1 AS severity, sr_impact_recid - 1 AS impact,
       predicted_board, predicted_severity, predicted_impact
FROM past_predictions p LEFT JOIN tickets t ON p.row_id = t.row_id
"""

_LABEL_PAIRS_CTE = f"""
WITH results AS ({LABELLED_PREDICTIONS}), pairs AS (
    SELECT * FROM (
        SELECT *, 'board' AS target, board AS actual, predicted_board AS predicted, [36, 41, 43] AS classes FROM results
        UNION ALL SELECT *, 'severity', severity, predicted_severity, [0, 1, 2] FROM results
        UNION ALL SELECT *, 'impact', impact, predicted_impact, [0, 1, 2] FROM results
    )
    WHERE list_contains(classes, actual) AND list_contains(classes, predicted)
)"""

_ACCURACY = "count(*) FILTER (actual = predicted) / count(*)"
_TOLERANT_ACCURACY_EXPR = "count(*) FILTER (predicted - actual IN (0, 1)) / count(*)"

CONFUSION_MATRIX = f"""{_LABEL_PAIRS_CTE}
SELECT model_name, subset, target, a AS actual, p AS predicted, count(*) FILTER (c.actual = a AND c.predicted = p) AS n
FROM (SELECT *, unnest(classes) AS p FROM (SELECT *, unnest(classes) AS a FROM pairs)) c
GROUP BY model_name, subset, target, a, p
"""

CLASS_REPORT = f"""{_LABEL_PAIRS_CTE}
SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS precision,
       if(n_actual = 0, 0, n_correct / n_actual) AS recall,
       if(n_actual + n_predicted = 0, 0, 2 * n_correct / (n_actual + n_predicted)) AS f1
FROM (
    SELECT model_name, subset, target, label, count(*) FILTER (actual = label) AS n_actual,
           count(*) FILTER (predicted = label) AS n_predicted,
           count(*) FILTER (actual = label AND predicted = label) AS n_correct
    FROM (SELECT *, unnest(classes) AS label FROM pairs) GROUP BY ALL
)
"""

ACCURACY_AND_F1 = f"""
SELECT model_name, subset, target, sum(n_actual)::BIGINT AS n, sum(n_correct)::DOUBLE / n AS accuracy,
       2 * sum(n_correct)::DOUBLE / sum(n_actual + n_predicted) AS f1_micro,
       sum(n_actual * f1 ORDER BY label) / n AS f1_by_actual,
       sum(n_predicted * f1 ORDER BY label) / n AS f1_by_predicted
FROM ({CLASS_REPORT}) GROUP BY model_name, subset, target
"""

TOLERANT_ACCURACY = f"""{_LABEL_PAIRS_CTE}
SELECT model_name, subset, target, count(*) AS n, {_TOLERANT_ACCURACY_EXPR} AS score,
       sum(CASE WHEN predicted = actual THEN 1 WHEN predicted = actual + 1 THEN 0.5
                WHEN actual = 2 AND predicted = 1 THEN -0.5 WHEN actual = 2 AND predicted = 0 THEN -1
                ELSE 0 END::DOUBLE) / count(*) AS strict_score,
       count(*) FILTER (actual <= 1) / count(*) AS always_medium_score
FROM pairs WHERE target <> 'board' GROUP BY ALL
"""

CLASS_COUNTS = f"""
SELECT model_name, subset, count(*) AS size,
       count(*) FILTER (board = 36) AS brd_36, count(*) FILTER (board = 41) AS brd_41,
       count(*) FILTER (board = 43) AS brd_43,
       count(*) FILTER (severity = 0) AS low_sev, count(*) FILTER (severity = 1) AS med_sev,
       count(*) FILTER (severity = 2) AS high_sev,
       count(*) FILTER (impact = 0) AS low_imp, count(*) FILTER (impact = 1) AS med_imp,
       count(*) FILTER (impact = 2) AS high_imp,
       low_sev / nullif(count(severity), 0) AS low_severity_share,
       low_imp / nullif(count(impact), 0) AS low_impact_share
FROM ({LABELLED_PREDICTIONS}) GROUP BY model_name, subset
"""

CASCADE_ERRORS = f"""{_LABEL_PAIRS_CTE}
SELECT model_name, subset, target, board = predicted_board AS board_correct, count(*) AS n,
       count(*) FILTER (predicted < actual) AS n_too_low, count(*) FILTER (predicted > actual) AS n_too_high,
       {_ACCURACY} AS accuracy
FROM pairs WHERE target <> 'board' AND board IN (36, 41, 43) AND predicted_board IN (36, 41, 43) GROUP BY ALL
"""

UNDERRATED_BY_COMPANY = """
SELECT model_name, company_name, count(*) AS n,
       count(*) FILTER (
           sr_board_recid IN (36, 41, 43) AND predicted_board IN (36, 41, 43) AND sr_board_recid <> predicted_board
       ) AS n_misrouted,
       count(*) FILTER (sr_severity_recid = 3) AS n_high_severity,
       count(*) FILTER (sr_severity_recid = 3 AND predicted_severity IN (0, 1)) AS n_missed_severity,
       count(*) FILTER (sr_impact_recid = 3) AS n_high_impact,
       count(*) FILTER (sr_impact_recid = 3 AND predicted_impact IN (0, 1)) AS n_missed_impact
FROM past_predictions JOIN tickets USING (row_id) WHERE subset = 'Test' GROUP BY ALL
"""

MONTHLY_ACCURACY = f"""{_LABEL_PAIRS_CTE}
SELECT *, lag(accuracy) OVER (PARTITION BY model_name, target ORDER BY month) AS previous_accuracy
FROM (
    SELECT model_name, target, strftime(make_timestamp(epoch_us(date_entered)), '%Y-%m') AS month,
           count(*) AS n, {_ACCURACY} AS accuracy
    FROM pairs JOIN tickets USING (row_id) WHERE subset = 'Test' AND date_entered IS NOT NULL GROUP BY ALL
)
"""

_VALID_PROBABILITIES = """(
    SELECT DISTINCT p.*,
           CASE target WHEN 'board' THEN list_position([36, 41, 43], sr_board_recid)
                       WHEN 'severity' THEN list_position([1, 2, 3], sr_severity_recid)
                       WHEN 'impact' THEN list_position([1, 2, 3], sr_impact_recid) END - 1 AS actual
    FROM past_probabilities p LEFT JOIN tickets USING (row_id)
    WHERE pr_0 BETWEEN 0 AND 1 AND pr_1 BETWEEN 0 AND 1 AND pr_2 BETWEEN 0 AND 1
)"""

_ARGMAX_CLASS = "list_position([mean_0, mean_1, mean_2], max_pr) - 1"

ENSEMBLE = f"""
SELECT * EXCLUDE (actual), greatest(mean_0, mean_1, mean_2) AS max_pr,
       if(max_pr < 0.5, 1, {_ARGMAX_CLASS}) AS predicted, actual
FROM (
    SELECT row_id, target, actual, sum(pr_0 ORDER BY model_name) / 3 AS mean_0,
           sum(pr_1 ORDER BY model_name) / 3 AS mean_1, sum(pr_2 ORDER BY model_name) / 3 AS mean_2
    FROM {_VALID_PROBABILITIES} WHERE model_name IN ('panel_a', 'panel_b', 'panel_c')
    GROUP BY ALL HAVING count(*) = 3
)
"""

THRESHOLD_SWEEP = f"""
SELECT target, threshold_percent, count(*) AS n, count(*) FILTER (defaulted) AS n_defaulted,
       {_ACCURACY} AS accuracy, {_TOLERANT_ACCURACY_EXPR} AS custom_metric
FROM (
    SELECT target, actual, threshold_percent, max_pr < threshold_percent / 100 AS defaulted,
           if(defaulted, 1, {_ARGMAX_CLASS}) AS predicted
    FROM (SELECT *, unnest(range(35, 91, 5))::INTEGER AS threshold_percent FROM ({ENSEMBLE}))
)
WHERE target IN ('severity', 'impact') AND actual IS NOT NULL GROUP BY ALL
"""

LOG_LOSS = f"""
SELECT model_name, target, count(*) AS n, count(*) FILTER (p < 1e-15) AS n_floored,
       avg(-ln(greatest(p, 1e-15))) AS log_loss
FROM (SELECT *, [pr_0, pr_1, pr_2][actual + 1] AS p FROM {_VALID_PROBABILITIES} WHERE actual IS NOT NULL)
GROUP BY ALL
"""

CALIBRATION = f"""
SELECT model_name, target, least(floor(10 * top), 9)::INTEGER AS band, count(*) AS n,
       sum(top) / count(*) AS mean_probability, {_ACCURACY} AS accuracy
FROM (
    SELECT *, greatest(pr_0, pr_1, pr_2) AS top, list_position([pr_0, pr_1, pr_2], top) - 1 AS predicted
    FROM {_VALID_PROBABILITIES} WHERE actual IS NOT NULL
)
GROUP BY ALL
"""
