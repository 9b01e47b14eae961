"""tipoff: season statistics, pairwise features, walk-forward backtests and
win-probability forecasts for head-to-head competition results, as Spark jobs.

Sub-packages:

* ``sources``   - declared-schema readers, validation, quarantine and sinks.
* ``functions`` - column expressions (seed parsing, id parsing, labels, clipping).
* ``operators`` - reusable DataFrame-to-DataFrame steps (team stats, pair lookups,
  folds and scaling, MLlib fits, evaluation aggregates).
* ``plans``     - end-to-end jobs: backtests, forecasts and reports.
* ``streaming`` - Structured Streaming versions of ingest and feature upkeep.
"""

__version__ = "0.1.0"
