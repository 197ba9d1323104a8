"""Batch jobs that read a folder of tables, run operators and save the results.

Each job takes `(spark, data_dir, output_dir)`, leaves its input unchanged and returns a DataFrame
read from its saved output. Rerunning a job, even after an interruption, overwrites the previous
output. If `output_dir` is omitted, the job writes to a new folder under `spark.checkpoint.dir`.
"""
