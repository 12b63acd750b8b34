"""Standard retail analytics queries, each a function of `(spark, data_dir)`.

A query applies an operator or a plan to the retail tables, using the dates in `settings`. Anything
it writes goes to scratch storage. Where the result can be expressed in plain SQL, an adjacent
`..._SQL` constant holds the equivalent DuckDB query, and the tests check that the results match.
"""
