"""Jobs: operators wired to table inputs and outputs.

Each public function taking ``(spark, tables_dir)`` runs one job over the
tables in ``tables_dir`` (``<name>.parquet`` each) and returns its result as a
DataFrame. Jobs that write do so below a fresh folder of the shared root
(``spark.checkpoint.dir``).
"""
