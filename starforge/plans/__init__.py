"""Jobs over the stored tables of one data folder.

Each job is a function ``(spark, data_dir) -> DataFrame``; ``data_dir`` holds
one Parquet data set per table, named ``<table>.parquet``.
"""
