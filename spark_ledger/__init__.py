"""spark_ledger: bank statement exports to one checked transaction ledger.

The library is a set of DataFrame-in, DataFrame-out functions built from
Spark's own operators:

* ``functions``  column expressions (cleansing, money, dates, keys)
* ``operators``  reusable relational steps (transfers, duplicate numbering,
  rule matching, rate series, positions, size-checked broadcasts)
* ``plans``      the pipeline: staging, ledger, reports, checks, review
* ``sources``    reading statements and lookups, loading and exporting
* ``streaming``  keeping the ledger current as statement files arrive
* ``jobs``       one entry point per job, taking a session and a folder of
  input tables
"""

__version__ = "0.1.0"
