"""Jobs and questions: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the project's Parquet tables.  Jobs that
write create a fresh warehouse database for their run unless one is passed.
"""
