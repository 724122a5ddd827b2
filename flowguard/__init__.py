"""flowguard: network-flow intrusion analytics on Spark DataFrames.

Sub-packages:
  sources    readers and writers for raw flow logs, stage tables and result files
  functions  column-level helpers (parsing, cleaning, seeded hashing)
  operators  DataFrame -> DataFrame building blocks (profiling, cleaning, encoding,
             harmonization, splits, host features, metrics, drift, search, explanations)
  models     detectors that fit on one DataFrame and score another
  streaming  Structured Streaming jobs over the score feed
  plans      end-to-end jobs, one per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
