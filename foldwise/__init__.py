"""foldwise: evaluate and compare classifiers on large labelled tables with Spark.

The package is organised by role:

- ``sources``: validated reads of the screening log and the logged run tables.
- ``operators``: DataFrame-in, DataFrame-out steps (curation, profiling, folds,
  metrics, selection, inference, rankings, diagnostics).
- ``models``: the six classifier families, trained as Spark jobs.
- ``sinks``: report writers (CSV, JSON, text, partitioned folders, model store).
- ``streaming``: Structured Streaming ingest of the screening log.
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
