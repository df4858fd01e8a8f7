"""Helpers for inspecting the physical plans of the DataFrames a job writes."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def formatted_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


@contextmanager
def written_tables():
    """Capture every DataFrame that is written within the block."""
    tables, get_writer = [], DataFrame.write.fget
    with patch.object(
        DataFrame,
        "write",
        property(lambda rows: tables.append(rows) or get_writer(rows)),
    ):
        yield tables


def get_operator_input_columns(operator: str, tables) -> list[set[str]]:
    """Return the input columns of each ``operator`` node (e.g. Exchange or Sort) in the plans of ``tables``."""
    plans = "".join(map(formatted_plan, tables))
    lines = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", plans)
    return [set(re.findall(r"(\w+)#", line)) for line in lines]
