"""Reference SQL (DuckDB dialect) for the clinic jobs."""

from __future__ import annotations

from foldwise.plans.screening_sql import LONG, VALIDATED
from foldwise.sources.tables import ITEMS

_ITEMS = ", ".join(ITEMS)

ATTAINABLE_ACCURACY_SQL = f"""WITH {VALIDATED},
{LONG},
CELLS AS (SELECT target, {_ITEMS}, label, count(*) AS n,
                 count(*) / sum(count(*)) OVER (PARTITION BY target, label) AS share
          FROM LONGC GROUP BY target, {_ITEMS}, label),
PATTERNS AS (SELECT target, {_ITEMS}, sum(n) AS n, count(*) AS labels, max(n) AS most, max(share) AS share FROM CELLS GROUP BY target, {_ITEMS})
SELECT target, sum(n)::BIGINT AS n_rows, count(*) AS n_patterns, coalesce(sum(n) FILTER (WHERE labels > 1), 0)::BIGINT AS mixed_rows,
       sum(most) / sum(n) AS max_accuracy,
       sum(share) / any_value(k) AS max_balanced_accuracy
FROM PATTERNS JOIN (SELECT target, count(DISTINCT label) AS k FROM LONGC GROUP BY target) USING (target) GROUP BY target"""
