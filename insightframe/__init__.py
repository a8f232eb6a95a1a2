"""insightframe: exploratory business analytics as composable Spark DataFrame operators.

The package is organised by concern:

* ``sources``    - table loading, CSV and zipped-CSV ingest with rejected-row capture.
* ``functions``  - column expressions (text normalisation, parsing, calendar arithmetic).
* ``operators``  - table operators: profiling, cleaning, outliers, aggregation, statistics,
  distributions and association measures.
* ``plans``      - the end-to-end analyses of each business domain, built from the operators.
* ``streaming``  - incremental (Structured Streaming) versions of the purchase totals.

Every operator takes and returns DataFrames and stays lazy; nothing pulls data rows to the
Spark driver except bounded summaries that are documented where they occur.
"""

__version__ = "0.1.0"
