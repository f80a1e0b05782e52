"""Column expressions for large constants."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array column from one JSON literal. Parsing it once is much faster than using a literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
