"""tablesense: understand, clean and score tabular health-screening data on Spark.

Every operator is a function from DataFrames to a DataFrame. Planning, partitioning
and execution are left to Spark; the few decisions that depend on the data itself
(which columns to coerce, drop or fill) run one aggregate pass and return a small
plan before the lazy rewrite.

Layout:
    sources/    readers for the stored tables, raw files, intake lines and history
    functions/  column expressions shared by the operators (NaN handling, parsing, shares)
    operators/  profiling, quality, cleaning, KPIs, text features, models, post-processing
    plans/      the jobs: each reads the tables under a base folder and runs one analysis
    streaming/  Structured Streaming versions of the intake merge and the site KPIs
"""

__version__ = "0.1.0"
