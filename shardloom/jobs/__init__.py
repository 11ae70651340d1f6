"""Ready-made jobs over a folder of input tables.

Each public function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` with their declared schemas and returns a DataFrame. Jobs
that write (shard stores, plan tables, stream outputs) write below the
session's ``spark.checkpoint.dir`` and return what they wrote. Module-level
``*_SQL`` constants state some results in plain SQL over the same tables;
the test suite compares the jobs with them.
"""
