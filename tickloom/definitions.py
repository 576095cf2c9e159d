"""Reference SQL that defines the expected result of each query.

The statements live in each package's ``sql`` folder, run on DuckDB against the market archive
tables and favour readability over performance. The tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` placeholder as a subquery."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
