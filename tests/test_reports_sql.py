"""Every read-only report equals its SQL statement over the same tables."""

from __future__ import annotations

import pytest
from tracklake.jobs import reports as jobs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_normalized_name_groups_equal_brute_force(spark, request, tables):
    import os
    import unicodedata

    tables_dir = request.getfixturevalue(tables)
    rows = spark.read.parquet(os.path.join(tables_dir, "playlist_bronze.parquet")).select("id", "name", "partition").collect()
    newest = max(r.partition for r in rows)
    groups: dict = {}
    for r in rows:
        if r.partition == newest and r.id is not None and r.name is not None:
            norm = " ".join(unicodedata.normalize("NFC", r.name).split()).casefold()
            groups.setdefault(norm, set()).add(r.id)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_name: (r.n_playlists, list(r.ids)) for r in jobs.normalized_name_groups_job(spark, tables_dir).collect()}
    assert got == want


def test_name_normalisation_rules():
    from tracklake.operators.history import normalize_name

    # Made-up names: spacing, case, a decomposed accent and a German sharp s.
    assert normalize_name("  Road   Trip ") == normalize_name("road trip") == "road trip"
    assert normalize_name("Café Mix") == normalize_name("CAFÉ mix")
    assert normalize_name("STRASSE") == normalize_name("Straße")
