"""Helpers for embedding small lookup structures in a query as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal column from a list or dict.

    The value is sent as one JSON string rather than one literal per entry, and the optimizer constant-folds it.
    """
    return from_json(lit(json.dumps(value)), data_type)
