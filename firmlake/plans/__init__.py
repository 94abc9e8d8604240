"""Ready-to-run plans: operators and jobs wired to a directory of input tables.

Every plan takes a SparkSession and that directory, and returns a DataFrame. Plans that write take ``lake``,
the output root, which defaults to a new directory inside ``spark.checkpoint.dir``. Date-dependent plans
take ``as_of``.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""

from datetime import date

# The default business date that plans report on. They treat the end of this day as the current time.
AS_OF = date(2026, 6, 30)
