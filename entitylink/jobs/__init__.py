"""Built-in jobs for store listings, bibliographies, a film catalogue, product offers, invoices and CSV uploads.

Every job takes a SparkSession and the directory containing the Parquet tables, and returns a DataFrame. Jobs that write
data also take an `output` path, which defaults to a new directory under `spark.checkpoint.dir`. Rerunning with the same
path overwrites results, reuses saved models and resumes streams.
"""
