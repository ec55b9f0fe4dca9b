"""The register and its two monthly reports as named views for ad hoc SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from kerbside.operators.reports import collected_this_month, unpaid_this_month
from kerbside.sources.register import Register

REPORT_VIEWS = ("unpaid_parking_issues_this_month", "parking_fines_sum_for_this_month")


def register_views(register: Register, as_of: dt.datetime) -> list[str]:
    """Create temp views of the eight tables and the two reports at ``as_of``."""
    for name, df in register.tables().items():
        df.createOrReplaceTempView(name)
    unpaid_this_month(register.issued_fines, as_of).createOrReplaceTempView(REPORT_VIEWS[0])
    collected_this_month(register.issued_fines, as_of).createOrReplaceTempView(REPORT_VIEWS[1])
    return [*register.tables(), *REPORT_VIEWS]


def report_snapshot(register: Register, as_of: dt.datetime) -> DataFrame:
    """Both monthly reports in one row, queried through the views."""
    register_views(register, as_of)
    return register.spark.sql(
        "SELECT (SELECT waiting_for_payment FROM unpaid_parking_issues_this_month) AS waiting_for_payment, "
        "(SELECT total_amount_paid FROM parking_fines_sum_for_this_month) AS total_amount_paid")
