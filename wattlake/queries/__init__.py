"""Named queries. Each takes a session and a data folder and returns a DataFrame.

The data folder is never changed. A query that runs a writing job runs it on copies in a scratch lake, which
lasts until the application ends. To keep what a job writes, call it in ``plans`` with a lake of your own.

``sql/`` states the result of most queries once more, in DuckDB's SQL; the tests compare the two.
"""
