"""crease: cricket records analytics on Apache Spark.

The library turns the tables a cricket scoring database keeps (players, teams,
venues, matches, stored player statistics and per-innings scorecards) plus the
raw inputs it ingests (uploaded roster CSV lines, landed live-feed responses and
form submissions) into DataFrames answering leaderboard, scorecard, team,
feed-health and data-quality questions.

Layout:

* ``crease.functions`` - column expressions (dates, names, cricket notation).
* ``crease.sources``   - reading the stored tables, roster CSV lines and feed
  payloads; writing tables and CSV exports.
* ``crease.operators`` - reusable DataFrame building blocks (row de-duplication,
  consecutive ids, top-k, two-level running totals, graph iterations).
* ``crease.plans``     - the end-to-end queries and jobs.
* ``crease.streaming`` - Structured Streaming versions of the ingest jobs.

``python -m crease NAME TABLES_DIR`` runs one query from the command line.
"""

__version__ = "0.1.0"
