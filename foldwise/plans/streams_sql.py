"""Reference SQL (DuckDB dialect) for the latest-version jobs."""

from __future__ import annotations

from foldwise.sources.tables import ITEMS

LATEST_VERSION_SQL = """WITH S AS (SELECT DISTINCT * FROM screenings),
V AS (SELECT screening_id, count(DISTINCT version)::INT AS n_versions FROM S GROUP BY screening_id),
L AS (SELECT * FROM S QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY version DESC) = 1)
SELECT L.screening_id, L.version, L.received_at, V.n_versions FROM L JOIN V USING (screening_id)"""

STAGE_COUNTS_SQL = """WITH S AS (SELECT DISTINCT * FROM screenings),
L AS (SELECT * FROM S QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY version DESC) = 1)
SELECT site_code, date_trunc('month', timezone('UTC', assessed_at))::DATE AS month, stage,
       count(DISTINCT screening_id)::BIGINT AS n_screenings
FROM L GROUP BY ALL"""


_KNOWN = " AND ".join(f"coalesce({c} IN (0, 1), false)" for c in ITEMS)
_ITEMS = ", ".join(ITEMS)

STAGE_SCORES_SQL = f"""WITH S AS (SELECT DISTINCT screening_id, version, {_ITEMS} FROM screenings),
L AS (SELECT * FROM S QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY version DESC) = 1),
V AS (SELECT *, concat_ws('', {_ITEMS}) AS answers FROM L WHERE {_KNOWN}),
U AS (UNPIVOT (SELECT DISTINCT answers, {_ITEMS} FROM V) ON {_ITEMS} INTO NAME term VALUE x),
M AS (SELECT * FROM fold_models WHERE model_key = 'logistic'),
H AS (SELECT u.answers, m.target, m.fold, m.class_label, sum(m.weight * (u.x - m.center) / m.scale) AS s
  FROM U u JOIN M m USING (term) GROUP BY ALL),
R AS (SELECT h.answers, h.target, h.fold, h.class_label, round(h.s + coalesce(i.weight, 0), 9) AS score
  FROM H h LEFT JOIN M i ON i.term = '(intercept)' AND i.target = h.target AND i.fold = h.fold AND i.class_label = h.class_label),
B AS (SELECT *, count(*) OVER w AS heads FROM R
  WINDOW w AS (PARTITION BY answers, target, fold)
  QUALIFY row_number() OVER (PARTITION BY answers, target, fold ORDER BY score DESC, class_label) = 1),
P AS (SELECT answers, target, CASE WHEN heads > 1 OR score > 0 THEN class_label
    ELSE (SELECT min(grouped_class) FROM stage_groupings g WHERE g.target = B.target AND g.grouped_class <> B.class_label) END AS pred FROM B),
W AS (SELECT answers, target, pred, count(*) AS votes FROM P GROUP BY answers, target, pred
  QUALIFY row_number() OVER (PARTITION BY answers, target ORDER BY votes DESC, pred) = 1)
SELECT V.screening_id, W.target, V.version, W.pred::INT AS pred, W.votes::INT AS votes FROM V JOIN W USING (answers)"""
