"""Named jobs: each reads a folder of claims tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``claims.parquet``, ``claim_scores.parquet``,
``claim_feed_lines.parquet``).  Jobs that persist results write them below the
session's shared checkpoint folder (see ``claimscreen.workspace``).
"""
