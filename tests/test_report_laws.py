"""Laws of the reports that monitor clusters and plausibility."""

from __future__ import annotations

from clustermart.plans import keyed


def test_flagged_energy_differs_by_more_than_the_tolerance(spark, sf_small):
    flagged = keyed.energy_consistency_report(spark, sf_small).collect()
    assert all(abs(r.difference) > 20 for r in flagged)
