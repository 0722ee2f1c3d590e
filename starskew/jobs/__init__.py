"""Ready-made jobs over a folder of retail tables.

Each job takes ``(spark, tables_dir)``: the folder holds one Parquet dataset per
table (``fact_pos_txn``, ``dim_store``, ``dim_product``, ``dim_customer``,
``dim_promo``, ``join_spec``). Jobs return DataFrames; jobs that must write
(stage tables, exports, backfills, streams) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""
