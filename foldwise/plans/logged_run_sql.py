"""Reference SQL (DuckDB dialect) for the logged-run jobs.

Each constant states in plain SQL what one job of ``logged_run`` returns,
over views named after the tables. Tests run both and compare the rows. The
statements share common table expressions, composed below.
"""

from __future__ import annotations

_P = """P AS (SELECT DISTINCT * FROM fold_predictions WHERE pred IS NOT NULL)"""

_FM = """cells AS (
  SELECT variant, target, model_key, fold, label, pred, count(*) AS n FROM P GROUP BY ALL),
cls AS (
  SELECT variant, target, model_key, fold, cls, sum(tp) AS tp, sum(sup) AS support, sum(prd) AS predicted
  FROM (SELECT variant, target, model_key, fold, label AS cls,
               CASE WHEN label = pred THEN n ELSE 0 END AS tp, n AS sup, 0 AS prd FROM cells
        UNION ALL
        SELECT variant, target, model_key, fold, pred AS cls, 0, 0, n FROM cells)
  GROUP BY ALL),
scores AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec,
            CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0 END AS f1
  FROM cls),
FM AS (
  SELECT variant, target, model_key, fold, sum(support)::BIGINT AS n_rows,
         sum(tp) / sum(support) AS accuracy,
         avg(rec) FILTER (WHERE support > 0) AS balanced_accuracy,
         avg(prec) AS precision_macro, avg(rec) AS recall_macro, avg(f1) AS f1_macro
  FROM scores GROUP BY ALL)"""

_W = """TL AS (SELECT DISTINCT * FROM tuning_log),
TLR AS (
  SELECT *, row_number() OVER (PARTITION BY variant, target, model_key, fold
                               ORDER BY inner_score DESC, cand_ord) AS rn,
         count(DISTINCT cand_ord) OVER (PARTITION BY variant, target, model_key, fold) AS n_cand
  FROM TL),
W AS (
  SELECT variant, target, model_key, fold, cand_ord,
         CASE WHEN len(params) = 0 THEN 'default'
              ELSE array_to_string(list_transform(list_sort(params),
                     lambda x: x.name || '=' || coalesce(x.value, 'None')), ', ') END AS params_text,
         inner_score, n_cand::INT AS n_candidates
  FROM TLR WHERE rn = 1)"""


def _std(c: str) -> str:
    return f"CASE WHEN count({c}) > 1 THEN stddev_samp({c}) WHEN count({c}) = 1 THEN 0.0 END"


_METRICS = ["accuracy", "balanced_accuracy", "precision_macro", "recall_macro", "f1_macro"]

_CVS = (
    """CVS0 AS (
  SELECT variant, target, model_key, count(*)::INT AS k_outer, """
    + ", ".join(f"avg({m}) AS {m}_mean, {_std(m)} AS {m}_std" for m in _METRICS)
    + """
  FROM FM GROUP BY ALL),
NMIN AS (
  SELECT variant, target, model_key, min(n)::BIGINT AS n_min
  FROM (SELECT variant, target, model_key, label, count(DISTINCT screening_id) AS n FROM P GROUP BY ALL)
  GROUP BY ALL),
INNER_S AS (
  SELECT variant, target, model_key, avg(inner_score) AS inner_score_mean, """
    + _std("inner_score")
    + """ AS inner_score_std
  FROM W GROUP BY ALL),
CVS AS (
  SELECT c.variant, c.target, c.model_key, k_outer, n_min, """
    + ", ".join(f"{m}_mean, {m}_std" for m in _METRICS)
    + """, inner_score_mean, inner_score_std,
         least(1.0, greatest(0.0, 1 - f1_macro_std)) AS stability_raw
  FROM CVS0 c LEFT JOIN NMIN USING (variant, target, model_key)
  LEFT JOIN INNER_S USING (variant, target, model_key))"""
)

_ICN = """ICN0 AS (
  SELECT *,
    0.40 * f1_macro_mean + 0.25 * balanced_accuracy_mean + 0.20 * recall_macro_mean
      + 0.10 * precision_macro_mean + 0.05 * stability_raw AS icn_raw,
    count(*) OVER s AS n_models,
    (f1_macro_mean - min(f1_macro_mean) OVER s) / (max(f1_macro_mean) OVER s - min(f1_macro_mean) OVER s + 1e-12) AS n_f1,
    (balanced_accuracy_mean - min(balanced_accuracy_mean) OVER s) / (max(balanced_accuracy_mean) OVER s - min(balanced_accuracy_mean) OVER s + 1e-12) AS n_bal,
    (recall_macro_mean - min(recall_macro_mean) OVER s) / (max(recall_macro_mean) OVER s - min(recall_macro_mean) OVER s + 1e-12) AS n_rec,
    (precision_macro_mean - min(precision_macro_mean) OVER s) / (max(precision_macro_mean) OVER s - min(precision_macro_mean) OVER s + 1e-12) AS n_prec,
    1 - (f1_macro_std - min(f1_macro_std) OVER s) / (max(f1_macro_std) OVER s - min(f1_macro_std) OVER s + 1e-12) AS n_stab
  FROM CVS WINDOW s AS (PARTITION BY variant, target)),
ICN AS (
  SELECT *,
    CASE WHEN n_models = 1 THEN stability_raw ELSE n_stab END AS stability,
    CASE WHEN n_models = 1 THEN icn_raw
         ELSE 0.40 * n_f1 + 0.25 * n_bal + 0.20 * n_rec + 0.10 * n_prec + 0.05 * n_stab END AS icn,
    CASE model_key WHEN 'dummy' THEN 1 WHEN 'logistic' THEN 2 WHEN 'svm_linear' THEN 3
                   WHEN 'svm_rbf' THEN 4 WHEN 'tree' THEN 5 WHEN 'knn' THEN 6 ELSE 7 END AS m_ord
  FROM ICN0)"""

_BIAS = """BIAS AS (
  SELECT w.variant, w.target, w.model_key, w.fold, w.inner_score, f.f1_macro AS outer_f1,
         w.inner_score - f.f1_macro AS bias,
         avg(w.inner_score - f.f1_macro) OVER (PARTITION BY w.variant, w.target, w.model_key) AS selection_bias
  FROM W w JOIN FM f USING (variant, target, model_key, fold))"""

_L = """L AS (SELECT DISTINCT variant, target, label FROM P)"""

_CM = """GR AS (SELECT DISTINCT variant, target, model_key FROM P),
PC AS (SELECT variant, target, model_key, label AS true_label, pred AS pred_label, count(*) AS n FROM P GROUP BY ALL),
CM0 AS (
  SELECT g.variant, g.target, g.model_key, a.label AS true_label, b.label AS pred_label, coalesce(pc.n, 0) AS n
  FROM GR g JOIN L a USING (variant, target) JOIN L b USING (variant, target)
  LEFT JOIN PC pc ON pc.variant = g.variant AND pc.target = g.target AND pc.model_key = g.model_key
                 AND pc.true_label = a.label AND pc.pred_label = b.label),
CM AS (
  SELECT variant, target, model_key, true_label, pred_label, n::BIGINT AS n,
         n / (sum(n) OVER (PARTITION BY variant, target, model_key, true_label) + 1e-12) AS row_share
  FROM CM0)"""

_CR = """PCELL AS (SELECT variant, target, model_key, label, pred, count(*) AS n FROM P GROUP BY ALL),
PCLS AS (
  SELECT variant, target, model_key, cls, sum(tp) AS tp, sum(sup) AS support, sum(prd) AS predicted
  FROM (SELECT variant, target, model_key, label AS cls, CASE WHEN label = pred THEN n ELSE 0 END AS tp, n AS sup, 0 AS prd FROM PCELL
        UNION ALL
        SELECT variant, target, model_key, pred AS cls, 0, 0, n FROM PCELL)
  GROUP BY ALL),
PTOT AS (SELECT variant, target, model_key, sum(support) AS s_all, sum(tp) AS s_tp FROM PCLS GROUP BY ALL),
PSC AS (
  SELECT c.variant, c.target, c.model_key, c.cls, c.support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec,
         CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0 END AS f1
  FROM PCLS c JOIN L ON L.variant = c.variant AND L.target = c.target AND L.label = c.cls),
CR AS (
  SELECT variant, target, model_key, cls::VARCHAR AS row_name, prec AS precision, rec AS recall, f1, support::BIGINT AS support FROM PSC
  UNION ALL
  SELECT variant, target, model_key, 'accuracy', NULL, NULL, s_tp / s_all, s_all::BIGINT FROM PTOT
  UNION ALL
  SELECT variant, target, model_key, 'macro avg', avg(prec), avg(rec), avg(f1), sum(support)::BIGINT FROM PSC GROUP BY ALL
  UNION ALL
  SELECT variant, target, model_key, 'weighted avg',
         CASE WHEN sum(support) > 0 THEN sum(prec * support) / sum(support) ELSE 0 END,
         CASE WHEN sum(support) > 0 THEN sum(rec * support) / sum(support) ELSE 0 END,
         CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END,
         sum(support)::BIGINT FROM PSC GROUP BY ALL)"""

_PW = """PW AS (
  SELECT variant, target, model_key, params_text, count(*) AS wins, min(fold) AS first_fold,
         sum(count(*)) OVER (PARTITION BY variant, target, model_key) AS folds
  FROM W GROUP BY variant, target, model_key, params_text)"""

_BPM = """BPM AS (
  SELECT variant, target, model_key,
         params_text || ' (' || wins || '/' || folds::BIGINT || ')' AS best_params_mode
  FROM (SELECT *, row_number() OVER (PARTITION BY variant, target, model_key ORDER BY wins DESC, first_fold) AS rn FROM PW)
  WHERE rn = 1)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_SUMMARY = (_P, _FM, _W, _CVS, _ICN)

FOLD_METRICS_SQL = _with(_P, _FM) + "SELECT * FROM FM"

CONFUSION_MATRIX_SQL = _with(_P, _L, _CM) + "SELECT * FROM CM"

CLASS_REPORT_SQL = _with(_P, _L, _CR) + "SELECT * FROM CR"

TUNING_SELECTION_SQL = _with(_W) + "SELECT * FROM W"

CV_SUMMARY_SQL = _with(_P, _FM, _W, _CVS) + "SELECT * FROM CVS"

SELECTION_BIAS_SQL = _with(_P, _FM, _W, _BIAS) + "SELECT * FROM BIAS"

ICN_RAW_SQL = _with(*_SUMMARY) + "SELECT variant, target, model_key, icn_raw FROM ICN"

ICN_NORMALIZED_SQL = _with(*_SUMMARY) + "SELECT variant, target, model_key, stability, icn FROM ICN"

BEST_PARAMS_MODE_SQL = _with(_W, _PW, _BPM) + "SELECT * FROM BPM"

PARAM_STABILITY_SQL = (
    _with(_W, _PW)
    + "SELECT variant, target, model_key, params_text, wins, folds::BIGINT AS folds, wins / folds AS share FROM PW"
)

FOLD_SPREAD_SQL = _with(_P, _FM) + """, Q AS (
  SELECT variant, target, model_key, count(*)::INT AS n_folds,
         quantile_cont(f1_macro, 0.25) AS q1, quantile_cont(f1_macro, 0.5) AS median,
         quantile_cont(f1_macro, 0.75) AS q3, min(f1_macro) AS f1_min, max(f1_macro) AS f1_max
  FROM FM GROUP BY ALL)
SELECT q.variant, q.target, q.model_key, n_folds, q1, median, q3, q3 - q1 AS iqr,
       min(f1_macro) FILTER (WHERE f1_macro >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(f1_macro) FILTER (WHERE f1_macro <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE f1_macro < q1 - 1.5 * (q3 - q1) OR f1_macro > q3 + 1.5 * (q3 - q1))::INT AS n_outliers,
       f1_min, f1_max
FROM Q q JOIN FM f USING (variant, target, model_key)
GROUP BY q.variant, q.target, q.model_key, n_folds, q1, median, q3, f1_min, f1_max"""

BEST_MODEL_PER_TARGET_SQL = _with(*_SUMMARY) + """SELECT variant, target, model_key, icn, icn_raw, f1_macro_mean
FROM (SELECT *, row_number() OVER (PARTITION BY variant, target ORDER BY icn DESC, m_ord) AS rn FROM ICN)
WHERE rn = 1"""

MODEL_RANKING_SQL = _with(*_SUMMARY) + """SELECT variant, target, model_key, icn,
  row_number() OVER (PARTITION BY variant, target ORDER BY icn DESC, m_ord)::INT AS position,
  n_models::INT AS n_models
FROM ICN"""

METRIC_MATRIX_SQL = _with(*_SUMMARY) + """SELECT model_key,
  max(f1_macro_mean) FILTER (WHERE target = 'stage') AS stage,
  max(f1_macro_mean) FILTER (WHERE target = 'stage_r1') AS stage_r1,
  max(f1_macro_mean) FILTER (WHERE target = 'stage_r2') AS stage_r2,
  max(f1_macro_mean) FILTER (WHERE target = 'stage_r3') AS stage_r3,
  max(f1_macro_mean) FILTER (WHERE target = 'stage_r4') AS stage_r4,
  max(f1_macro_mean) FILTER (WHERE target = 'stage_r5') AS stage_r5
FROM ICN WHERE variant = 'base' GROUP BY model_key"""

METRIC_PROFILE_SQL = _with(*_SUMMARY, _BIAS) + """, B1 AS (SELECT DISTINCT variant, target, model_key, selection_bias FROM BIAS),
LONGM AS (
  SELECT i.variant, i.target, i.model_key, u.metric, u.value
  FROM ICN i LEFT JOIN B1 b USING (variant, target, model_key),
  LATERAL (VALUES ('accuracy_mean', i.accuracy_mean), ('balanced_accuracy_mean', i.balanced_accuracy_mean),
                  ('precision_macro_mean', i.precision_macro_mean), ('recall_macro_mean', i.recall_macro_mean),
                  ('f1_macro_mean', i.f1_macro_mean), ('icn_raw', i.icn_raw),
                  ('selection_bias', b.selection_bias)) AS u(metric, value))
SELECT variant, target, model_key, metric, value,
       avg(value) OVER (PARTITION BY variant, model_key, metric) AS model_mean
FROM LONGM"""

MODEL_PAIR_DELTA_SQL = _with(*_SUMMARY) + """SELECT a.variant, a.target, a.f1_macro_mean AS f1_a, b.f1_macro_mean AS f1_b,
       b.f1_macro_mean - a.f1_macro_mean AS delta
FROM ICN a JOIN ICN b ON a.variant = b.variant AND a.target = b.target
WHERE a.model_key = 'svm_linear' AND b.model_key = 'svm_rbf'"""

BEST_PER_VARIANT_SQL = _with(*_SUMMARY) + """, BV AS (
  SELECT target, variant, model_key AS best_model, f1_macro_mean AS best_f1, icn
  FROM (SELECT *, row_number() OVER (PARTITION BY target, variant ORDER BY f1_macro_mean DESC, m_ord) AS rn FROM ICN)
  WHERE rn = 1)
SELECT v.target, v.variant, v.best_model, v.best_f1, v.icn, v.best_f1 - b.best_f1 AS gain
FROM BV v LEFT JOIN (SELECT target, best_f1 FROM BV WHERE variant = 'base') b USING (target)"""

TARGET_DIFFICULTY_SQL = _with(*_SUMMARY) + """, TB AS (
  SELECT variant, target, model_key AS best_model, icn_raw AS best_icn_raw
  FROM (SELECT *, row_number() OVER (PARTITION BY variant, target ORDER BY icn_raw DESC, m_ord) AS rn FROM ICN)
  WHERE rn = 1)
SELECT *, rank() OVER (PARTITION BY variant ORDER BY best_icn_raw DESC)::INT AS difficulty_rank FROM TB"""

TOP_CONFUSIONS_SQL = _with(*_SUMMARY, _L, _CM) + """, BM AS (
  SELECT variant, target, model_key
  FROM (SELECT *, row_number() OVER (PARTITION BY variant, target ORDER BY icn DESC, m_ord) AS rn FROM ICN)
  WHERE rn = 1),
TC AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.variant, c.target ORDER BY n DESC, true_label, pred_label)::INT AS position
  FROM CM c JOIN BM USING (variant, target, model_key)
  WHERE true_label <> pred_label AND n > 0)
SELECT variant, target, position, model_key, true_label, pred_label, n, row_share FROM TC WHERE position <= 3"""

RESULTS_TABLE_SQL = _with(*_SUMMARY, _PW, _BPM) + """, MG AS (SELECT DISTINCT model_key, model_ord, display_name, implemented FROM model_grid)
SELECT i.target, coalesce(mg.display_name, i.model_key) AS model_name,
  printf('%.3f', f1_macro_mean) || ' +/- ' || printf('%.3f', f1_macro_std) AS f1,
  printf('%.3f', balanced_accuracy_mean) || ' +/- ' || printf('%.3f', balanced_accuracy_std) AS balanced_accuracy,
  printf('%.3f', recall_macro_mean) || ' +/- ' || printf('%.3f', recall_macro_std) AS recall,
  printf('%.3f', precision_macro_mean) || ' +/- ' || printf('%.3f', precision_macro_std) AS precision,
  printf('%.3f', icn) AS icn,
  bpm.best_params_mode AS best_params
FROM ICN i LEFT JOIN BPM bpm USING (variant, target, model_key) LEFT JOIN MG mg USING (model_key)
WHERE i.variant = 'base'"""

ZERO_RECALL_CLASSES_SQL = _with(_P, _L, _CR) + """SELECT variant, target, model_key, row_name::INT AS label, precision, f1, support
FROM CR WHERE row_name NOT IN ('accuracy', 'macro avg', 'weighted avg') AND recall = 0"""

LOW_SUPPORT_CLASSES_SQL = _with(_P, _L, _CR) + """, SUP AS (
  SELECT variant, target, label, count(DISTINCT screening_id) AS support FROM P GROUP BY ALL),
MODELS AS (SELECT DISTINCT variant, target, model_key FROM P),
CRC AS (SELECT variant, target, model_key, row_name::INT AS label, precision, recall, f1 FROM CR
        WHERE row_name NOT IN ('accuracy', 'macro avg', 'weighted avg'))
SELECT s.variant, s.target, s.label, m.model_key, s.support::BIGINT AS support,
       coalesce(c.precision, 0.0) AS precision, coalesce(c.recall, 0.0) AS recall, coalesce(c.f1, 0.0) AS f1,
       coalesce(c.recall, 0.0) = 0 AS zero_recall
FROM SUP s JOIN MODELS m USING (variant, target)
LEFT JOIN CRC c ON c.variant = s.variant AND c.target = s.target AND c.model_key = m.model_key AND c.label = s.label
WHERE s.support < 10"""

CANDIDATE_GRID_SQL = """WITH S AS (
  SELECT model_key, model_ord, param_name, param_values,
         row_number() OVER (PARTITION BY model_key ORDER BY param_name) AS j,
         count(param_name) OVER (PARTITION BY model_key) AS n_params
  FROM model_grid),
E AS (
  SELECT model_key, model_ord, n_params, param_name, param_values, j,
         coalesce(product(len(param_values)) OVER (PARTITION BY model_key ORDER BY j DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS stride,
         product(coalesce(len(param_values), 1)) OVER (PARTITION BY model_key) AS total
  FROM S),
C AS (
  SELECT e.*, i FROM E e, range(0, CAST(e.total AS BIGINT)) r(i))
SELECT model_key, model_ord, (i + 1)::INT AS cand_ord,
       CASE WHEN max(n_params) = 0 THEN 'default'
            ELSE string_agg(param_name || '=' || coalesce(param_values[(CAST(floor(i / stride) AS BIGINT) % len(param_values)) + 1], 'None'), ', ' ORDER BY param_name) END AS params_text,
       max(n_params)::INT AS n_params
FROM C GROUP BY model_key, model_ord, i"""

FOLD_BALANCE_AUDIT_SQL = """WITH P AS (SELECT DISTINCT * FROM fold_predictions),
IDS AS (SELECT variant, target, screening_id, count(DISTINCT fold) AS nf, count(DISTINCT label) AS nl FROM P GROUP BY ALL),
S1 AS (SELECT variant, target, count(*) AS n_rows, bool_and(nf = 1 AND nl = 1) AS consistent FROM IDS GROUP BY ALL),
PF AS (SELECT variant, target, fold, count(DISTINCT screening_id) AS n FROM P GROUP BY ALL),
S2 AS (SELECT variant, target, count(*)::INT AS n_folds, max(n) - min(n) AS fold_gap FROM PF GROUP BY ALL),
PLF AS (SELECT variant, target, label, fold, count(DISTINCT screening_id) AS n FROM P GROUP BY ALL),
PL AS (SELECT variant, target, label, max(n) AS mx, min(n) AS mn, count(*) AS nf FROM PLF GROUP BY ALL),
S3 AS (SELECT pl.variant, pl.target, max(mx - CASE WHEN pl.nf < s2.n_folds THEN 0 ELSE mn END) AS class_gap
       FROM PL pl JOIN S2 s2 USING (variant, target) GROUP BY ALL),
S4 AS (SELECT variant, target, count(DISTINCT model_key)::INT AS models FROM P GROUP BY ALL)
SELECT variant, target, n_rows::BIGINT AS n_rows, n_folds, fold_gap::BIGINT AS fold_gap,
       class_gap::BIGINT AS class_gap, consistent, models
FROM S1 JOIN S2 USING (variant, target) JOIN S3 USING (variant, target) JOIN S4 USING (variant, target)"""

FEATURE_IMPORTANCE_SQL = """WITH PF AS (
  SELECT target, model_key, fold, term AS item, avg(abs(weight)) AS w
  FROM fold_models WHERE term <> '(intercept)' GROUP BY ALL),
R AS (SELECT target, model_key, item, avg(w) AS raw FROM PF GROUP BY ALL),
N AS (SELECT r.*, g.item_ord, raw / (sum(raw) OVER (PARTITION BY target, model_key) + 1e-12) AS importance
      FROM R r LEFT JOIN item_groups g USING (item))
SELECT target, model_key, item, importance,
       row_number() OVER (PARTITION BY target, model_key ORDER BY importance DESC, item_ord)::INT AS rank
FROM N"""

GROUP_IMPORTANCE_SQL = """WITH FI AS (""" + FEATURE_IMPORTANCE_SQL + """),
J AS (SELECT f.*, g.item_ord, g.group_name, g.group_ord FROM FI f JOIN item_groups g USING (item)),
G AS (SELECT target, model_key, group_name, group_ord, sum(importance) AS importance, count(*)::INT AS n_items,
             arg_max(item, (importance, -item_ord)) AS top_item FROM J GROUP BY ALL)
SELECT target, model_key, group_name, importance, n_items, top_item,
       row_number() OVER (PARTITION BY target, model_key ORDER BY importance DESC, group_ord)::INT AS group_rank
FROM G"""

# Wilcoxon (exact enumeration up to 13 non-zero folds) and McNemar in SQL.
_SIG = _with(_P, _FM) + """, MO AS (
  SELECT * FROM (VALUES ('dummy', 1), ('logistic', 2), ('svm_linear', 3), ('svm_rbf', 4), ('tree', 5), ('knn', 6)) t(model_key, m_ord)),
FMO AS (SELECT f.*, m_ord FROM FM f JOIN MO USING (model_key)),
MEANS AS (SELECT variant, target, model_key, m_ord, avg(f1_macro) AS mean_f1 FROM FMO GROUP BY ALL),
PAIRS AS (SELECT a.variant, a.target, a.model_key AS model_a, b.model_key AS model_b, a.mean_f1 - b.mean_f1 AS f1_diff
          FROM MEANS a JOIN MEANS b ON a.variant = b.variant AND a.target = b.target AND a.m_ord < b.m_ord),
D AS (SELECT a.variant, a.target, a.model_key AS model_a, b.model_key AS model_b, a.fold, a.f1_macro - b.f1_macro AS d
      FROM FMO a JOIN FMO b ON a.variant = b.variant AND a.target = b.target AND a.fold = b.fold AND a.m_ord < b.m_ord),
DR AS (SELECT *, abs(d) AS ad FROM D),
RK AS (SELECT x.variant, x.target, x.model_a, x.model_b, x.fold, x.d,
              (SELECT count(*) FROM DR y WHERE y.variant = x.variant AND y.target = x.target AND y.model_a = x.model_a
                 AND y.model_b = x.model_b AND y.ad < x.ad - 1e-9)
              + ((SELECT count(*) FROM DR y WHERE y.variant = x.variant AND y.target = x.target AND y.model_a = x.model_a
                 AND y.model_b = x.model_b AND abs(y.ad - x.ad) <= 1e-9) + 1) / 2.0 AS r
       FROM DR x),
AGG AS (
  SELECT variant, target, model_a, model_b, count(*) AS n,
         coalesce(sum(r) FILTER (WHERE abs(d) <= 1e-9), 0) / 2.0 AS half_zero,
         coalesce(sum(r) FILTER (WHERE d > 1e-9), 0) AS w_pos,
         sum(r) AS total,
         list(r ORDER BY fold) FILTER (WHERE abs(d) > 1e-9) AS nz
  FROM RK GROUP BY ALL),
OBS AS (SELECT *, least(half_zero + w_pos, total - half_zero - w_pos) AS observed, coalesce(len(nz), 0) AS m FROM AGG),
ENUM AS (
  SELECT o.variant, o.target, o.model_a, o.model_b,
         avg(CASE WHEN least(o.half_zero + list_sum(list_transform(range(o.m), lambda i: CASE WHEN (s // (2 ** i)::BIGINT) % 2 = 1 THEN o.nz[i + 1] ELSE 0 END)),
                             o.total - o.half_zero - list_sum(list_transform(range(o.m), lambda i: CASE WHEN (s // (2 ** i)::BIGINT) % 2 = 1 THEN o.nz[i + 1] ELSE 0 END)))
                        <= o.observed + 1e-9 THEN 1.0 ELSE 0.0 END) AS p
  FROM OBS o, range(0, (2 ** o.m)::BIGINT) t(s)
  WHERE o.m > 0 AND o.n >= 2
  GROUP BY ALL),
WIL AS (
  SELECT o.variant, o.target, o.model_a, o.model_b, o.n::INT AS n_folds,
         CASE WHEN o.n < 2 THEN NULL WHEN o.m = 0 THEN 1.0 ELSE e.p END AS wilcoxon_p
  FROM OBS o LEFT JOIN ENUM e USING (variant, target, model_a, model_b)),
CORR AS (
  SELECT p.variant, p.target, p.screening_id, MO.model_key, (label = pred)::INT AS ok FROM P p JOIN MO USING (model_key)),
MC AS (
  SELECT a.variant, a.target, a.model_key AS model_a, b.model_key AS model_b,
         count(*) FILTER (WHERE a.ok = 1 AND b.ok = 0) AS b, count(*) FILTER (WHERE a.ok = 0 AND b.ok = 1) AS c
  FROM CORR a JOIN CORR b ON a.variant = b.variant AND a.target = b.target AND a.screening_id = b.screening_id
  JOIN MO ma ON ma.model_key = a.model_key JOIN MO mb ON mb.model_key = b.model_key
  WHERE ma.m_ord < mb.m_ord GROUP BY ALL),
SR AS (
  SELECT p.variant, p.target, p.model_a, p.model_b, coalesce(w.n_folds, 0) AS n_folds, w.wilcoxon_p,
         coalesce(mc.b, 0)::BIGINT AS mcnemar_b, coalesce(mc.c, 0)::BIGINT AS mcnemar_c, p.f1_diff
  FROM PAIRS p LEFT JOIN WIL w USING (variant, target, model_a, model_b)
  LEFT JOIN MC mc USING (variant, target, model_a, model_b)),
SR2 AS (
  SELECT *, CASE WHEN mcnemar_b + mcnemar_c = 0 THEN NULL
                 ELSE power(abs(mcnemar_b - mcnemar_c) - 1, 2) / (mcnemar_b + mcnemar_c) END AS mcnemar_stat FROM SR),
SR3 AS (
  SELECT *, 1.0 / (1.0 + 0.3275911 * sqrt(mcnemar_stat / 2.0)) AS t FROM SR2),
SIG AS (
  SELECT variant, target, model_a, model_b, n_folds, wilcoxon_p, mcnemar_b, mcnemar_c, mcnemar_stat,
         CASE WHEN mcnemar_b + mcnemar_c = 0 THEN 1.0
              ELSE t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
                   * exp(-(mcnemar_stat / 2.0)) END AS mcnemar_p,
         f1_diff
  FROM SR3),
REPORT AS (
  SELECT variant, target, model_a, model_b, n_folds, wilcoxon_p, mcnemar_b, mcnemar_c, mcnemar_stat, mcnemar_p,
         coalesce(wilcoxon_p < 0.05, FALSE) AS wilcoxon_sig, coalesce(mcnemar_p < 0.05, FALSE) AS mcnemar_sig, f1_diff
  FROM SIG)
"""

SIGNIFICANCE_REPORT_SQL = _SIG + "SELECT * FROM REPORT"

SIGNIFICANT_PAIR_SHARE_SQL = _SIG + """, T AS (
  SELECT variant, target, 'wilcoxon' AS test, wilcoxon_sig AS sig FROM REPORT
  UNION ALL SELECT variant, target, 'mcnemar', mcnemar_sig FROM REPORT)
SELECT variant, target, test, count(*)::BIGINT AS n_pairs, count(*) FILTER (WHERE sig)::BIGINT AS n_significant,
       count(*) FILTER (WHERE sig) / count(*) AS share
FROM T GROUP BY ALL"""

PVALUE_MATRIX_SQL = _SIG + """, T AS (
  SELECT variant, target, 'wilcoxon' AS test, model_a, model_b, wilcoxon_p AS p FROM REPORT
  UNION ALL SELECT variant, target, 'mcnemar', model_a, model_b, mcnemar_p FROM REPORT),
B AS (SELECT variant, target, test, model_a, model_b, p FROM T
      UNION ALL SELECT variant, target, test, model_b, model_a, p FROM T),
RW AS (SELECT DISTINCT variant, target, test FROM T)
SELECT r.variant, r.target, r.test, mo.model_key,
  max(p) FILTER (WHERE b.model_b = 'dummy') AS dummy,
  max(p) FILTER (WHERE b.model_b = 'logistic') AS logistic,
  max(p) FILTER (WHERE b.model_b = 'svm_linear') AS svm_linear,
  max(p) FILTER (WHERE b.model_b = 'svm_rbf') AS svm_rbf,
  max(p) FILTER (WHERE b.model_b = 'tree') AS tree,
  max(p) FILTER (WHERE b.model_b = 'knn') AS knn
FROM RW r CROSS JOIN MO mo
LEFT JOIN B b ON b.variant = r.variant AND b.target = r.target AND b.test = r.test AND b.model_a = mo.model_key
GROUP BY r.variant, r.target, r.test, mo.model_key"""
