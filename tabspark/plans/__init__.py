"""The named jobs. Each takes ``(spark, tables_dir)``, reads the tables it needs
from that folder with their declared schemas and returns a DataFrame.

Jobs whose purpose includes landing data (ingest, ETL, model training) also
write their tables below :func:`tabspark.session.shared_root` and return what
they wrote. DuckDB SQL stating the expected result of a job sits beside its
code as ``<job>.sql``; :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """The SQL file ``name.sql`` of plans sub-package ``package``."""
    return resources.files(f"tabspark.plans.{package}").joinpath(f"{name}.sql").read_text()
