"""Jobs: each public function takes ``(spark, data_dir)``, reads the cargo tables
under ``data_dir`` and returns a DataFrame. The ``*_SQL`` constants beside them
state the same results as DuckDB SQL over views named after the tables.
"""
