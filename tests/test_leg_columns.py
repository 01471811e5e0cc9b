"""Statistics over deduplicated legs read only the columns they need."""

import re

from tarmac.plans import legs


def test_period_counts_reads_key_times_and_date_only(spark, sf001):
    scan = legs.period_counts(spark, sf001)._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert sorted(re.findall(r"(\w+)#", scan.output().mkString(","))) == [
        "AIBT", "AOBT", "ATDT", "FlightLegUtcId", "HeadStationDepartureDateUtc"]
