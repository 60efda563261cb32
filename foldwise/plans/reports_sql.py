"""Reference SQL (DuckDB dialect) for the report jobs: what each writes and reads back."""

from __future__ import annotations

from foldwise.plans.logged_run_sql import _BIAS, _BPM, _PW, _SUMMARY, _with
from foldwise.plans.screening_sql import LONG, SPLIT, VALIDATED

_D = ["f1_macro_mean", "f1_macro_std", "balanced_accuracy_mean", "recall_macro_mean", "precision_macro_mean",
      "stability_raw", "stability", "icn_raw", "icn", "selection_bias"]

SUMMARY_CSV_SQL = _with(*_SUMMARY, _BIAS, _PW, _BPM) + """, B1 AS (SELECT DISTINCT variant, target, model_key, selection_bias FROM BIAS),
MG AS (SELECT DISTINCT model_key, model_ord, display_name, implemented FROM model_grid)
SELECT i.target, coalesce(mg.display_name, i.model_key) AS model_name,
  CASE WHEN coalesce(mg.implemented, TRUE) THEN 'implemented' ELSE 'not implemented' END AS status,
  i.n_min, i.k_outer, """ + ", ".join(f"round({c}, 6) AS {c}" for c in _D) + """,
  bpm.best_params_mode,
  CASE WHEN coalesce(mg.implemented, TRUE) THEN NULL ELSE 'not implemented' END AS message
FROM ICN i LEFT JOIN B1 b USING (variant, target, model_key) LEFT JOIN BPM bpm USING (variant, target, model_key)
LEFT JOIN MG mg USING (model_key)
WHERE i.variant = 'base'"""

MODEL_STORE_SQL = """WITH P AS (SELECT count(*) AS n_terms, target, model_key, fold FROM fold_models GROUP BY ALL),
H AS (SELECT target, model_key, fold, count(DISTINCT screening_id) AS n_test FROM fold_predictions WHERE variant = 'base' GROUP BY ALL)
SELECT coalesce(P.target, H.target) AS target, coalesce(P.model_key, H.model_key) AS model_key,
       coalesce(P.fold, H.fold) AS fold, coalesce(n_terms, 0)::BIGINT AS n_terms, coalesce(n_test, 0)::BIGINT AS n_test
FROM P FULL JOIN H ON P.target = H.target AND P.model_key = H.model_key AND P.fold = H.fold"""

DETAIL_TABLES_SQL = """WITH P AS (SELECT DISTINCT * FROM fold_predictions WHERE pred IS NOT NULL AND variant = 'base'),
S AS (SELECT 'supports' AS output, target, NULL::VARCHAR AS model_key, count(DISTINCT label)::BIGINT AS n_rows FROM P GROUP BY target),
L AS (SELECT target, count(DISTINCT label) AS nl FROM P GROUP BY target),
M AS (SELECT DISTINCT target, model_key FROM P)
SELECT * FROM S
UNION ALL SELECT 'confusion', m.target, m.model_key, (nl * nl)::BIGINT FROM M m JOIN L USING (target)
UNION ALL SELECT 'report', m.target, m.model_key, (nl + 3)::BIGINT FROM M m JOIN L USING (target)"""

WARNINGS_LOG_SQL = _with(VALIDATED, LONG, SPLIT) + """, NOUT AS (SELECT target, count(*) AS n_outer FROM OUTER_FOLDS GROUP BY target),
M AS (SELECT target, train_fold, min(n) AS m FROM (SELECT target, train_fold, label, count(*) AS n FROM TRAIN GROUP BY ALL) GROUP BY ALL),
PL AS (SELECT m.*, greatest(2, least(3, n_outer)) AS req FROM M m JOIN NOUT USING (target)),
W AS (
  SELECT target, train_fold AS fold,
    CASE WHEN m >= req THEN NULL
         WHEN m >= 2 THEN target || ': k_inner reduced from ' || req || ' to ' || m || ' by minimum support ' || m || ' in outer training.'
         ELSE target || ': inner folds unstratified because a class has a single row in outer training.' END AS message
  FROM PL),
MG AS (SELECT DISTINCT model_key, model_ord, display_name FROM model_grid),
D AS (SELECT w.target, mg.model_ord, mg.display_name, w.message, min(w.fold) AS fold
      FROM W w CROSS JOIN MG mg WHERE w.message IS NOT NULL GROUP BY ALL),
LINES AS (SELECT row_number() OVER (ORDER BY target, model_ord, fold, message)::INT AS line_no,
                 '[' || target || ' | ' || display_name || '] ' || message AS line FROM D)
SELECT * FROM LINES
UNION ALL SELECT 1, 'No warnings recorded.' WHERE NOT EXISTS (SELECT 1 FROM LINES)"""
