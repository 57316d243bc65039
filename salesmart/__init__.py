"""salesmart: quality-gated, replayable weekly sales loading on Spark.

Common entry points::

    from salesmart import build_session, SalesWarehouse
    from salesmart import read_raw_lines, read_listing, quality_gate, gated_weekly_sales
"""

from salesmart.operators.aggregates import aggregate_sales, gated_weekly_sales
from salesmart.operators.quality import completeness_report, gated_rollup, quality_gate
from salesmart.plans.warehouse import SalesWarehouse
from salesmart.session import build_session
from salesmart.sources.extracts import parse_lines, read_lines, read_listing, read_raw_lines

__version__ = "0.1.0"

__all__ = [
    "SalesWarehouse", "aggregate_sales", "build_session", "completeness_report", "gated_rollup",
    "gated_weekly_sales", "parse_lines", "quality_gate", "read_lines", "read_listing", "read_raw_lines",
]
