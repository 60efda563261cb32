"""Reference SQL (DuckDB dialect) for the classifier jobs that SQL can state."""

from __future__ import annotations

from foldwise.plans.screening_sql import LONG, VALIDATED, _with
from foldwise.sources.tables import ITEMS

_UNPIVOT = " UNION ALL ".join(
    f"SELECT target, fold, screening_id, label, '{c}' AS item, {c} AS x FROM SPLIT" for c in ITEMS
)

RESCORE_FOLDS_SQL = _with(VALIDATED, LONG) + f""", SCORED AS (SELECT DISTINCT target, screening_id, fold FROM fold_predictions WHERE variant = 'base'),
SPLIT AS (SELECT l.*, s.fold FROM LONGC l JOIN SCORED s USING (target, screening_id)),
U AS ({_UNPIVOT}),
HEADS AS (SELECT DISTINCT target, model_key, fold, class_label, versus_label FROM fold_models),
CONTRIB AS (
  SELECT u.target, m.model_key, u.fold, u.screening_id, u.label, m.class_label, m.versus_label,
         sum(m.weight * (u.x - m.center) / m.scale) AS s
  FROM U u JOIN fold_models m ON m.target = u.target AND m.fold = u.fold AND m.term = u.item
  GROUP BY ALL),
SC AS (
  SELECT c.*, c.s + coalesce(i.weight, 0) AS score
  FROM CONTRIB c LEFT JOIN fold_models i
    ON i.term = '(intercept)' AND i.target = c.target AND i.model_key = c.model_key AND i.fold = c.fold
   AND i.class_label = c.class_label AND i.versus_label IS NOT DISTINCT FROM c.versus_label),
LABELS AS (SELECT target, list(DISTINCT label ORDER BY label) AS labels FROM SPLIT GROUP BY target),
SVM AS (
  SELECT target, model_key, fold, screening_id, label, v AS pred FROM (
    SELECT *, row_number() OVER (PARTITION BY target, model_key, fold, screening_id ORDER BY n DESC, v) AS rn FROM (
      SELECT target, model_key, fold, screening_id, label,
             CASE WHEN score > 0 THEN class_label ELSE versus_label END AS v, count(*) AS n
      FROM SC WHERE model_key = 'svm_linear' GROUP BY ALL))
  WHERE rn = 1),
LG AS (
  SELECT target, model_key, fold, screening_id, label, count(*) AS n_heads,
         arg_max(class_label, (score, -class_label)) AS top, any_value(score) AS s1, any_value(class_label) AS c1
  FROM SC WHERE model_key <> 'svm_linear' GROUP BY ALL),
LGP AS (
  SELECT g.target, g.model_key, g.fold, g.screening_id, g.label,
         CASE WHEN n_heads > 1 THEN top WHEN s1 > 0 THEN c1
              ELSE list_filter(l.labels, lambda v: v <> c1)[1] END AS pred
  FROM LG g JOIN LABELS l USING (target))
SELECT target, model_key, fold::INT AS fold, screening_id, label, pred::INT AS pred FROM SVM
UNION ALL
SELECT target, model_key, fold::INT, screening_id, label, pred::INT FROM LGP"""
