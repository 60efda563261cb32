"""Reference SQL (DuckDB dialect) for the screening jobs.

``CURATED`` states the curated table: exact repeats once, the highest version
per screening, valid items (0 or 1), a stage of 1 to 7 and regrouped labels
that agree with the grouping table. Fold SQL uses the same seeded hash as the
jobs: the first 8 hex digits of an MD5, read as an integer.
"""

from __future__ import annotations

from foldwise.sources.tables import ITEMS, TARGETS

_ITEM_OK = " AND ".join(f"coalesce({c} IN (0, 1), FALSE)" for c in ITEMS)
_REGROUP_OK = " AND ".join(f"coalesce({t} = g_{t}, FALSE)" for t in TARGETS[1:])
_G_COLS = ", ".join(f"max(grouped_class) FILTER (WHERE target = '{t}') AS g_{t}" for t in TARGETS[1:])
_G_NAMES = ", ".join(f"g_{t}" for t in TARGETS[1:])

VALIDATED = f"""S AS (SELECT DISTINCT * FROM screenings),
LV AS (SELECT * FROM S QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY version DESC) = 1),
G AS (SELECT stage AS g_stage, {_G_COLS} FROM stage_groupings GROUP BY stage),
V AS (
  SELECT LV.*, CASE WHEN NOT ({_ITEM_OK}) THEN 'item'
                    WHEN NOT coalesce(stage BETWEEN 1 AND 7, FALSE) THEN 'stage'
                    WHEN NOT ({_REGROUP_OK}) THEN 'regroup' END AS reason
  FROM LV LEFT JOIN G ON G.g_stage = LV.stage),
C AS (SELECT * EXCLUDE (reason) FROM V WHERE reason IS NULL)"""

_STACK = " UNION ALL ".join(
    f"SELECT screening_id, '{t}' AS target, {t}::INT AS label, {', '.join(ITEMS)} FROM C" for t in TARGETS
)
LONG = f"""LONGC AS ({_STACK})"""

DIST = """DIST AS (
  SELECT target, label, count(*) AS support, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY target) AS pct
  FROM LONGC GROUP BY target, label)"""

SPLIT = """SCORED AS (SELECT DISTINCT target, screening_id, fold FROM fold_predictions WHERE variant = 'base'),
SPLIT AS (SELECT l.*, s.fold FROM LONGC l JOIN SCORED s USING (target, screening_id)),
OUTER_FOLDS AS (SELECT DISTINCT target, fold AS train_fold FROM SPLIT),
TRAIN AS (SELECT s.*, o.train_fold FROM SPLIT s JOIN OUTER_FOLDS o USING (target) WHERE s.fold <> o.train_fold)"""


def _hash(text: str) -> str:
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


INGEST_SCREENINGS_SQL = _with(VALIDATED) + """SELECT screening_id, version, reason IS NULL AS valid, reason FROM V"""

DATASET_QUALITY_SQL = (
    """SELECT count(*)::BIGINT AS n_rows, 15 AS n_features, ("""
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" for c in ITEMS)
    + """)::BIGINT AS missing_cells, ("""
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {c} NOT IN (0, 1))" for c in ITEMS)
    + """)::BIGINT AS out_of_range_cells,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM screenings)))::BIGINT AS duplicate_rows,
  (count(*) - count(DISTINCT screening_id))::BIGINT AS duplicate_ids,
  count(*) FILTER (WHERE stage IS NULL)::BIGINT AS missing_labels
FROM screenings"""
)

PREPARE_XY_SQL = _with(VALIDATED, LONG) + "SELECT * FROM LONGC"

CLASS_DISTRIBUTION_SQL = _with(VALIDATED, LONG, DIST) + "SELECT * FROM DIST"

TARGET_SUMMARY_SQL = _with(VALIDATED, LONG, DIST) + """SELECT target, count(*)::INT AS n_classes, min(support) AS n_min,
  max(support) AS n_max, least(5, min(support))::INT AS k_outer, max(support) / min(support) AS imbalance,
  string_agg(label || ':' || support, ', ' ORDER BY label) AS distribution
FROM DIST GROUP BY target"""

FOLD_PLAN_SQL = _with(VALIDATED, LONG, DIST) + """SELECT target, min(support)::BIGINT AS n_min,
  least(5, min(support))::INT AS k_outer, greatest(2, least(3, least(5, min(support))))::INT AS k_inner
FROM DIST GROUP BY target"""

STRATIFIED_FOLDS_SQL = _with(VALIDATED, LONG, DIST) + f""", K AS (SELECT target, least(5, min(support)) AS k FROM DIST GROUP BY target)
SELECT screening_id, target,
  ((row_number() OVER (PARTITION BY target ORDER BY label, {_hash("'fold:42:' || screening_id")}, screening_id) - 1) % k + 1)::INT AS fold
FROM LONGC JOIN K USING (target)"""

PLAIN_FOLDS_SQL = _with(VALIDATED) + f"""SELECT screening_id,
  ((row_number() OVER (ORDER BY {_hash("'fold:42:' || screening_id")}, screening_id) - 1) % 2 + 1)::INT AS fold
FROM C"""

INNER_FOLDS_SQL = _with(VALIDATED, LONG, SPLIT) + f""", NOUT AS (SELECT target, count(*) AS n_outer FROM OUTER_FOLDS GROUP BY target),
M AS (
  SELECT target, train_fold, min(n) AS m
  FROM (SELECT target, train_fold, label, count(*) AS n FROM TRAIN GROUP BY ALL) GROUP BY ALL),
PLAN AS (
  SELECT m.*, greatest(2, least(3, n_outer)) AS req FROM M m JOIN NOUT USING (target)),
PLAN2 AS (
  SELECT target, train_fold,
    CASE WHEN m >= req THEN req WHEN m >= 2 THEN m ELSE 2 END AS n_inner,
    m >= 2 AS stratified,
    CASE WHEN m >= req THEN NULL
         WHEN m >= 2 THEN target || ': k_inner reduced from ' || req || ' to ' || m || ' by minimum support ' || m || ' in outer training.'
         ELSE target || ': inner folds unstratified because a class has a single row in outer training.' END AS warning
  FROM PLAN)
SELECT t.target, t.train_fold AS fold, t.screening_id,
  ((row_number() OVER (PARTITION BY t.target, t.train_fold
      ORDER BY CASE WHEN p.stratified THEN t.label ELSE 0 END,
               {_hash("'fold:' || (123 + t.train_fold) || ':' || t.screening_id")}, t.screening_id) - 1) % p.n_inner + 1)::INT AS inner_fold,
  p.n_inner::INT AS n_inner, p.stratified, p.warning
FROM TRAIN t JOIN PLAN2 p USING (target, train_fold)"""

GROUP_RARE_CLASSES_SQL = _with(VALIDATED) + """, CNT AS (SELECT stage AS label, count(*) AS n FROM C GROUP BY stage),
MX AS (SELECT max(label) AS mx FROM CNT)
SELECT screening_id, stage::INT AS label, (CASE WHEN n < 50 THEN mx + 1 ELSE stage END)::INT AS grouped_label
FROM C JOIN CNT ON CNT.label = C.stage CROSS JOIN MX"""

_SCALE_UNPIVOT = " UNION ALL ".join(
    f"SELECT target, train_fold, '{c}' AS item, {c} AS x FROM TRAIN" for c in ITEMS
)

STANDARD_SCALE_SQL = _with(VALIDATED, LONG, SPLIT) + f""", U AS ({_SCALE_UNPIVOT})
SELECT target, train_fold AS fold, item, count(x) AS n_train, avg(x) AS center,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM U GROUP BY target, train_fold, item"""

BALANCED_WEIGHTS_SQL = _with(VALIDATED, LONG, SPLIT) + """, N AS (SELECT target, train_fold, label, count(*) AS n_class FROM TRAIN GROUP BY ALL)
SELECT target, train_fold AS fold, label, n_class,
  sum(n_class) OVER w / (count(*) OVER w * n_class) AS weight
FROM N WINDOW w AS (PARTITION BY target, train_fold)"""

_PAIRS = [(a, b) for i, a in enumerate(ITEMS) for b in ITEMS[i:]]


def _corr_sql() -> str:
    parts = []
    for a, b in _PAIRS:
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"
        n = f"count(*) FILTER (WHERE {both})"
        sa = f"sum({a}) FILTER (WHERE {both})"
        sb = f"sum({b}) FILTER (WHERE {both})"
        saa = f"sum({a} * {a}) FILTER (WHERE {both})"
        sbb = f"sum({b} * {b}) FILTER (WHERE {both})"
        sab = f"sum({a} * {b}) FILTER (WHERE {both})"
        va = f"({n} * {saa} - {sa} * {sa})"
        vb = f"({n} * {sbb} - {sb} * {sb})"
        cov = f"({n} * {sab} - {sa} * {sb})"
        corr = f"CASE WHEN {n} >= 2 AND {va} > 0 AND {vb} > 0 THEN least(1.0, greatest(-1.0, {cov} / sqrt({va} * {vb}))) END"
        parts.append(f"SELECT '{a}' AS item_a, '{b}' AS item_b, {n}::BIGINT AS n_rows, {corr}::DOUBLE AS corr FROM C")
        if a != b:
            parts.append(f"SELECT '{b}' AS item_a, '{a}' AS item_b, {n}::BIGINT AS n_rows, {corr}::DOUBLE AS corr FROM C")
    return " UNION ALL ".join(parts)


FEATURE_CORRELATION_SQL = _with(VALIDATED) + _corr_sql()

_CROSS = " UNION ALL ".join(f"SELECT '{t}' AS target, stage, {t} AS class_label FROM C" for t in TARGETS[1:])

TARGET_CROSSTAB_SQL = _with(VALIDATED) + f""", X AS ({_CROSS}),
CNT AS (SELECT target, stage, class_label, count(*) AS n FROM X GROUP BY ALL),
ST AS (SELECT DISTINCT stage FROM CNT),
CL AS (SELECT DISTINCT target, class_label FROM CNT)
SELECT CL.target, ST.stage::INT AS stage, CL.class_label::INT AS class_label, coalesce(CNT.n, 0)::BIGINT AS n_rows
FROM CL CROSS JOIN ST LEFT JOIN CNT ON CNT.target = CL.target AND CNT.stage = ST.stage AND CNT.class_label = CL.class_label"""


def _interaction_sql() -> str:
    groups = [ITEMS[0:4], ITEMS[4:8], ITEMS[8:12], ITEMS[12:15]]
    abbrev = ["tdy", "tmo", "tyr", "tse", "pco", "pci", "pst", "pfl", "rgn", "rfn", "rsk", "rsn", "rhn", "rto", "rpr"]
    code = dict(zip(ITEMS, abbrev))
    cols = []
    for g in groups:
        for i, a in enumerate(g):
            for b in g[i + 1 :]:
                cols.append(f"CASE WHEN {a} = 1 AND {b} = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS {code[a]}_x_{code[b]}")
    return "SELECT screening_id, " + ", ".join(cols) + " FROM C"


INTERACTION_FEATURES_SQL = _with(VALIDATED) + _interaction_sql()
