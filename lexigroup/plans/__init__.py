"""Jobs over a folder of input tables.

Each public function here takes ``(spark, root)`` — a session and the folder
holding the Parquet tables — reads what it needs, composes operators and
returns a DataFrame with the documented columns.  Jobs that must leave a
table behind (the built corpus, drop logs, exports) write it under the
session's shared checkpoint folder.
"""
