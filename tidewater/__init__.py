"""tidewater: an ingestion and data-quality toolkit built on Spark DataFrames.

Landed API responses are parsed into typed bronze tables, checked against
declared expectations, profiled, deduplicated into silver tables and turned
into plain-English run reports and alert records.  Every step is a function
from DataFrames to DataFrames, so it runs the same on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
