import os

import pytest

from lakemill.plans import customer_features as cf
from lakemill.plans import passenger_models as pm
from lakemill.plans import tips
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (cf.customer_spend_features, cf.SPEND_FEATURES_SQL),
    (cf.customer_feature_upsert, cf.FEATURE_UPSERT_SQL),
    (cf.customer_feature_lookup, cf.FEATURE_LOOKUP_SQL),
    (pm.passenger_feature_encoding, pm.PASSENGER_ENCODING_SQL),
    (tips.per_restaurant_tip_models, tips.PER_RESTAURANT_MODELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), duck(path), sql)
