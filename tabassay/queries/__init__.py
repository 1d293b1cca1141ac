"""Predefined queries over a parcel carrier's dataset. Each takes a SparkSession and a directory of Parquet tables.

They also serve as usage examples for the library. Where a query can be expressed in plain SQL, `sql/` contains a
DuckDB equivalent, and the tests compare the two results.
"""

import re
from importlib.resources import files


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB SQL that returns the same rows as the query `name`. It expects a view named after each table.

    A ${other} placeholder in a file expands to the contents of other.sql.
    """
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_equivalent_sql(match[1]), template)
