import pytest

from lakemill.plans import wine_monitoring as wm
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (wm.wine_shared_histograms, wm.SHARED_HISTOGRAMS_SQL),
    (wm.wine_drift_kl, wm.DRIFT_KL_SQL),
    (wm.wine_drift_wasserstein, wm.DRIFT_WASSERSTEIN_SQL),
    (wm.wine_drift_ks, wm.DRIFT_KS_SQL),
    (wm.wine_summary_change, wm.SUMMARY_CHANGE_SQL),
    (wm.wine_null_rates, wm.NULL_RATES_SQL),
    (wm.wine_feature_health, wm.FEATURE_HEALTH_SQL),
    (wm.wine_profile_by_slice, wm.PROFILE_BY_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_wine_job_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), duck(mid_dir), sql, rel=1e-6)
