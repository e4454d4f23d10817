"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

Each statement reads the input tables as views named like the tables and
returns exactly the columns of its job.  The test suite compares the Spark
jobs with these statements.
"""

from rateplane.operators.conversions_sql import CONVERSIONS_SQL
from rateplane.operators.reports_sql import REPORTS_SQL

ORACLE_SQL: dict[str, str] = {**REPORTS_SQL, **CONVERSIONS_SQL}
