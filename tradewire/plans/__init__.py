"""Queries and reports over the landed tables.

Every public function here takes ``(spark, tables_dir)``, where ``tables_dir``
holds one Parquet table per name (``envelopes.parquet``, ``kafka_records.parquet``
and so on), and returns a DataFrame.  They are thin: the work lives in
``tradewire.operators`` and ``tradewire.functions``.
"""
