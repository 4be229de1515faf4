"""cifload: incremental loading of mmCIF structure archives into typed Parquet tables on Spark.

Subpackages: `functions` (column expressions: lexer, ids, values, ordering), `sources` (input
tables, worklist, archive), `operators` (parse, extract, change detection, analytics),
`sinks` (the bucketed table store), `plans` (jobs over a folder of input tables) and
`streaming` (continuous loads and timing reports).
"""
