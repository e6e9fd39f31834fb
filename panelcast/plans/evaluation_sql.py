"""DuckDB reference queries for :mod:`panelcast.plans.evaluation`."""

from panelcast.plans.common_sql import rounded_ratio_sql, season_sql

_RUN_KEY = "model, stage, split"
_VALID_SCORES = "SELECT DISTINCT * FROM scored_days WHERE prob BETWEEN 0 AND 1"
_EVALUABLE_SCORES = f"{_VALID_SCORES} AND y_true IN (0, 1)"
_IS_FALSE_POSITIVE = "prob >= 0.5 AND y_true = 0"
_IS_FALSE_NEGATIVE = "prob < 0.5 AND y_true = 1"
_ERROR_COUNTS = f"count(*) FILTER ({_IS_FALSE_POSITIVE}) AS fp, count(*) FILTER ({_IS_FALSE_NEGATIVE}) AS fn"
_ERROR_PERCENTAGES = f"""{rounded_ratio_sql("100 * fp", "n_rows", 1)} AS fp_pct,
    {rounded_ratio_sql("100 * fn", "n_rows", 1)} AS fn_pct"""


def _confusion_metrics_sql(threshold: str) -> str:
    return f"""
        count(*) FILTER (prob >= {threshold} AND y_true = 1) AS tp,
        count(*) FILTER (prob >= {threshold} AND y_true = 0) AS fp,
        count(*) FILTER (prob < {threshold} AND y_true = 0) AS tn,
        count(*) FILTER (prob < {threshold} AND y_true = 1) AS fn,
        {rounded_ratio_sql("tp + tn", "count(*)", 4)} AS accuracy,
        coalesce({rounded_ratio_sql("tp", "tp + fp", 4)}, 0) AS precision,
        coalesce({rounded_ratio_sql("tp", "tp + fn", 4)}, 0) AS recall,
        coalesce({rounded_ratio_sql("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1
    """


# Rank-sum (Mann-Whitney U) form of ROC AUC. Ranks are doubled so that tied ranks stay integers.
_CONCORDANT_PAIRS = f"""
    WITH ranked AS (
        SELECT *, rank() OVER by_prob + count(*) OVER by_prob AS twice_rank
        FROM ({_EVALUABLE_SCORES}) WINDOW by_prob AS (PARTITION BY {_RUN_KEY} ORDER BY prob)
    )
    SELECT {_RUN_KEY}, sum(twice_rank * y_true) - sum(y_true) * (sum(y_true) + 1) AS twice_won,
        2 * sum(y_true) * sum(1 - y_true) AS twice_pairs
    FROM ranked GROUP BY ALL
"""

SCORE_SANITY = f"""
    WITH logged AS (SELECT *, count(*) AS copies FROM scored_days GROUP BY ALL),
    runs AS (
        SELECT {_RUN_KEY}, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
            count(*) - count(prob) AS n_null_prob,
            count(*) FILTER (prob < 0 OR prob > 1) AS n_bad_prob,
            count(*) - count(y_true) AS n_unknown_label,
            count(*) FILTER (y_true NOT IN (0, 1)) AS n_bad_label
        FROM logged GROUP BY ALL
    ),
    lacking AS (
        SELECT {_RUN_KEY}, count(*) AS n
        FROM runs JOIN (SELECT DISTINCT split, location, date FROM logged) USING (split)
        ANTI JOIN logged USING ({_RUN_KEY}, location, date)
        GROUP BY ALL
    )
    SELECT runs.*, coalesce(n, 0) AS n_missing,
        n_repeats + n_null_prob + n_bad_prob + n_bad_label + n_missing = 0 AS passed
    FROM runs LEFT JOIN lacking USING ({_RUN_KEY})
"""

METRICS_TABLE = f"""
    WITH counted AS (
        SELECT {_RUN_KEY}, count(*) AS n_rows, {_confusion_metrics_sql("0.5")}
        FROM ({_EVALUABLE_SCORES}) GROUP BY {_RUN_KEY}
    )
    SELECT counted.*, {rounded_ratio_sql("twice_won", "twice_pairs", 4)} AS roc_auc
    FROM counted JOIN ({_CONCORDANT_PAIRS}) USING ({_RUN_KEY})
"""

_CURVE_POINTS = f"""
    WITH scores AS (
        SELECT {_RUN_KEY}, prob, sum(y_true) AS rain, sum(1 - y_true) AS dry
        FROM ({_EVALUABLE_SCORES}) GROUP BY ALL
    )
    SELECT {_RUN_KEY}, row_number() OVER falling - 1 AS point_no, prob AS threshold, rain,
        (sum(rain) OVER falling)::BIGINT AS tp, (sum(dry) OVER falling)::BIGINT AS fp,
        sum(rain) OVER run AS n_rain, sum(dry) OVER run AS n_dry
    FROM (SELECT * FROM scores UNION SELECT {_RUN_KEY}, NULL, 0, 0 FROM scores)
    WINDOW run AS (PARTITION BY {_RUN_KEY}),
        falling AS (PARTITION BY {_RUN_KEY} ORDER BY prob DESC NULLS FIRST)
"""

ROC_POINTS = f"""
    SELECT {_RUN_KEY}, point_no, threshold, tp, fp,
        tp / nullif(n_rain, 0) AS tpr, fp / nullif(n_dry, 0) AS fpr
    FROM ({_CURVE_POINTS})
"""

PRECISION_RECALL_POINTS = f"""
    SELECT {_RUN_KEY}, point_no, threshold, tp + fp AS n_flagged,
        if(point_no = 0, 1, tp / nullif(tp + fp, 0)) AS precision,
        coalesce(tp / nullif(n_rain, 0), 0) AS recall
    FROM ({_CURVE_POINTS})
"""

PROBABILITY_QUALITY = f"""
    WITH areas AS (
        SELECT {_RUN_KEY}, coalesce(sum(tp / (tp + fp) * rain / nullif(n_rain, 0)), 0) AS area
        FROM ({_CURVE_POINTS}) WHERE point_no > 0 GROUP BY ALL
    )
    SELECT {_RUN_KEY}, count(*) AS n_rows, avg(pow(prob - y_true, 2)) AS brier,
        any_value(area) AS average_precision, avg(y_true) AS no_skill
    FROM ({_EVALUABLE_SCORES}) JOIN areas USING ({_RUN_KEY}) GROUP BY ALL
"""

CALIBRATION_BINS = f"""
    SELECT {_RUN_KEY}, bin_no, count(*) AS n_rows, avg(prob) AS mean_prob, avg(y_true) AS rain_rate
    FROM (
        SELECT *, len([k FOR k IN range(1, 10) IF k / 10 < prob])::INT AS bin_no FROM ({_EVALUABLE_SCORES})
    )
    GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
    SELECT {_RUN_KEY}, threshold_pct, {_confusion_metrics_sql("threshold_pct::DOUBLE / 100")}
    FROM (SELECT *, unnest(range(10, 91, 5))::INT AS threshold_pct FROM ({_EVALUABLE_SCORES}))
    GROUP BY {_RUN_KEY}, threshold_pct
"""

STAGE_COMPARISON = f"""
    WITH measured AS (
        SELECT {_RUN_KEY}, metric, value FROM ({METRICS_TABLE})
        UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
    )
    SELECT model, split, metric, b.value AS baseline, t.value AS tuned,
        round(t.value - b.value, 4) AS gain
    FROM measured b JOIN measured t USING (model, split, metric)
    WHERE b.stage = 'baseline' AND t.stage = 'tuned'
"""

SELECT_BEST_MODEL = f"""
    WITH tuned AS (SELECT * FROM ({METRICS_TABLE}) WHERE stage = 'tuned')
    SELECT v.model, v.roc_auc AS val_auc, t.roc_auc AS test_auc, v.f1 AS val_f1, t.f1 AS test_f1,
        v.recall AS val_recall, t.recall AS test_recall,
        round(abs(t.roc_auc - v.roc_auc), 4) AS auc_delta,
        row_number() OVER (ORDER BY v.roc_auc DESC NULLS LAST, v.model DESC) = 1 AS selected
    FROM tuned v LEFT JOIN tuned t ON t.model = v.model AND t.split = 'test'
    WHERE v.split = 'val'
"""

ERROR_BREAKDOWN = f"""
    WITH best AS (
        SELECT {_RUN_KEY} FROM ({_CONCORDANT_PAIRS}) WHERE stage = 'tuned' AND split = 'val'
        ORDER BY twice_won / nullif(twice_pairs, 0) DESC NULLS LAST, model DESC LIMIT 1
    ),
    typed AS (
        SELECT model, location, date, y_true, prob,
            if(prob >= 0.5, if(y_true = 1, 'TP', 'FP'), if(y_true = 1, 'FN', 'TN')) AS outcome
        FROM ({_EVALUABLE_SCORES}) JOIN best USING ({_RUN_KEY})
    )
    SELECT * EXCLUDE (n, total), {rounded_ratio_sql("100 * n", "total", 1)} AS outcome_pct
    FROM (SELECT *, count(*) OVER (PARTITION BY outcome) AS n, count(*) OVER () AS total FROM typed)
"""

ERRORS_BY_STATION = f"""
    SELECT {_RUN_KEY}, location, count(*) AS n_rows, {_ERROR_COUNTS}, {_ERROR_PERCENTAGES},
        avg(prob) FILTER ({_IS_FALSE_POSITIVE}) AS mean_fp_prob,
        avg(prob) FILTER ({_IS_FALSE_NEGATIVE}) AS mean_fn_prob
    FROM ({_EVALUABLE_SCORES}) GROUP BY {_RUN_KEY}, location
"""

ERRORS_BY_MONTH = f"""
    WITH scores AS (SELECT *, month(date) AS month FROM ({_EVALUABLE_SCORES})),
    months AS (SELECT *, unnest(range(1, 13)) AS month FROM (SELECT DISTINCT {_RUN_KEY} FROM scores))
    SELECT {_RUN_KEY}, month::INT AS month, strftime(make_date(2000, month, 1), '%b') AS month_name,
        count(prob) AS n_rows, {_ERROR_COUNTS}
    FROM months LEFT JOIN scores USING ({_RUN_KEY}, month) GROUP BY ALL
"""

ERRORS_BY_SEASON = f"""
    SELECT {_RUN_KEY}, {season_sql("month(date)")} AS season, count(*) AS n_rows,
        count(*) FILTER (y_true = 1) AS n_rain, {_ERROR_COUNTS}, {_ERROR_PERCENTAGES},
        {rounded_ratio_sql("100 * fn", "n_rain", 1)} AS missed_rain_pct,
        avg(prob) FILTER ({_IS_FALSE_NEGATIVE}) AS mean_fn_prob
    FROM ({_EVALUABLE_SCORES}) GROUP BY {_RUN_KEY}, season
"""

ADVISORY_TIERS = f"""
    SELECT model, stage, location, date, prob, (prob >= 0.5)::INT AS predicted,
        100 * (prob - 0.5) AS margin_points,
        if(prob >= 0.7, 'high', if(prob >= 0.4, 'moderate', 'low')) AS advisory
    FROM ({_VALID_SCORES})
"""

MODEL_CONSENSUS = f"""
    SELECT location, date, count(*)::INT AS n_models,
        (count(*) FILTER (prob >= 0.5))::INT AS rain_votes,
        avg(prob) AS mean_prob, min(prob) AS min_prob, max(prob) AS max_prob,
        CASE WHEN min_prob >= 0.5 THEN 'RAIN' WHEN max_prob < 0.5 THEN 'NO RAIN' ELSE 'MIXED' END
            AS consensus
    FROM ({_VALID_SCORES}) WHERE stage = 'tuned' GROUP BY location, date
"""
