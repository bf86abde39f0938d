import pytest

from lakemill.plans import scoring
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (scoring.scoring_confusion_matrix, scoring.CONFUSION_SQL),
    (scoring.scoring_classification_metrics, scoring.CLASSIFICATION_SQL),
    (scoring.scoring_roc_auc, scoring.ROC_AUC_SQL),
    (scoring.scoring_regression_metrics, scoring.REGRESSION_SQL),
    (scoring.model_quality_over_time, scoring.MODEL_QUALITY_SQL),
    (scoring.classifier_error_rate_drift, scoring.ERROR_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scoring_job_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), duck(mid_dir), sql)
