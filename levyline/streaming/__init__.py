"""Structured Streaming jobs that incrementally update output tables as files arrive.

Each takes `(spark, data_dir, output_dir, pace)` and returns its saved result. When restarted with
the same `output_dir`, it resumes from its checkpoint. Tax is owed however late a sale arrives,
so no job uses a watermark, and results do not depend on how the input was batched or ordered.
"""
