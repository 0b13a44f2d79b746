"""Built-in queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables described in :mod:`loadcast.sources.tables`. A query is
self-contained: it fits whatever it needs and writes its side outputs to a new scratch folder. To
save outputs and models to custom paths, call the jobs in :mod:`loadcast.plans` and
:mod:`loadcast.streaming`. Each ``*_sql`` module holds the DuckDB equivalents of a query module.
"""
