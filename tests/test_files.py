"""Text-file readers on tiny files written by the test (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from hydrotemp.session import fresh_table_path
from hydrotemp.sources import portal


def write(folder: Path, name: str, text: str) -> str:
    path = folder / name
    path.write_text(text)
    return str(path)


def test_first_sites_takes_lowest_ids(spark):
    from hydrotemp.plans.sites import first_sites

    rows = [(f"s{i:03d}", "wqp") for i in range(250, 0, -1)] + [(None, "wqp")]
    sites = spark.createDataFrame(rows, "site_id string, source string")
    got = [r.site_id for r in first_sites(sites, 100).collect()]
    assert got == [f"s{i:03d}" for i in range(1, 101)]


def test_every_portal_file_is_read_by_its_own_header(spark):
    """Swapped, renamed and missing columns, NA, repeated rows, quotes and lines cut short; all in one call."""
    folder = Path(tempfile.mkdtemp(prefix="run x-", dir="/tmp"))
    write(folder, "a.tsv", "ResultIdentifier\tResultMeasureValue\tActivityStartTime/Time\tActivityCommentText\n"
                           "1\t 12.5 \tNA\t \"quoted\" é \n1\t 12.5 \tNA\t \"quoted\" é \n2\tND\t\tx\n3\t1e1\n")
    write(folder, "b.tsv", "ActivityStartTime.Time\tProviderName\tResultMeasureValue\tUnknown\tResultIdentifier\n08:00\tNA\t-3\tu\t4\n")
    write(folder, "c.tsv", "ResultIdentifier\tResultMeasureValue\n")
    out = portal.combine_portal_downloads(spark, str(folder), fresh_table_path(spark, "combined"))
    found = sorted(tuple(r) for r in out.select(
        "ResultIdentifier", "ResultMeasureValue", "ActivityStartTime_Time", "ActivityCommentText", "ProviderName").fillna("-").collect())
    assert found == [(1, 12.5, "-", ' "quoted" é ', "-")] * 2 + [(3, 10.0, "-", "-", "-"), (4, -3.0, "08:00", "-", "-")]
