"""Reports on change over the load dates, against their SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracklake.jobs import reports as jobs
from tracklake.operators import changes

REPORTS = [
    (jobs.owner_growth_job, changes.OWNER_GROWTH_SQL),
    (jobs.playlist_attribute_history_job, changes.PLAYLIST_ATTRIBUTE_HISTORY_SQL),
    (jobs.album_completeness_job, changes.ALBUM_COMPLETENESS_SQL),
    (jobs.track_retention_curve_job, changes.TRACK_RETENTION_CURVE_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_matches_its_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
