"""Climate queries and jobs, composed from the general operators.

Every query function takes ``(spark, root)``, where ``root`` is a folder
holding the landed tables as ``<name>.parquet``, and returns a lazy
DataFrame.
"""
