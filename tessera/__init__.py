"""tessera: batch and streaming text, rating, travel and graph analytics on Spark.

The package is layered:

* ``functions`` - column expressions (tokenizers, title parsing, statistics).
* ``operators`` - reusable DataFrame operators (top-k, global ranks, pair
  generation with skew splitting, rows at a group minimum).
* ``sources``  - readers and writers for the text, delimited and JSON layouts.
* ``plans``    - the reports themselves, as functions from DataFrames to DataFrames.
* ``jobs``     - entry points that load a folder of tables and run one report.
* ``streaming``- incremental and Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
