"""Batch job entry points.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
tables also take `out_dir`, the warehouse directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory has plain SQL equivalents of jobs with exact results.
"""
