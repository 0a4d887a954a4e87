import pytest

from engagekit.plans import houses, snapshots, subscribers, trials
from tests.support import assert_same

CASES = [
    (trials.country_groups, trials.COUNTRY_GROUPS_SQL),
    (trials.trial_conversion_by_country_group, trials.TRIAL_CONVERSION_BY_COUNTRY_GROUP_SQL),
    (trials.conversion_country_dictionary, trials.CONVERSION_COUNTRY_DICTIONARY_SQL),
    (trials.conversion_best_split, trials.CONVERSION_BEST_SPLIT_SQL),
    (houses.house_price_by_zipcode, houses.HOUSE_PRICE_BY_ZIPCODE_SQL),
    (houses.category_dictionary, houses.CATEGORY_DICTIONARY_SQL),
    (houses.keyed_split, houses.KEYED_SPLIT_SQL),
    (houses.price_features, houses.PRICE_FEATURES_SQL),
    (subscribers.monthly_subscriber_status, subscribers.MONTHLY_SUBSCRIBER_STATUS_SQL),
    (subscribers.retention_rate_by_segment, subscribers.RETENTION_RATE_BY_SEGMENT_SQL),
    (subscribers.subscriber_latest_month, subscribers.SUBSCRIBER_LATEST_MONTH_SQL),
    (subscribers.retention_features, subscribers.RETENTION_FEATURES_SQL),
    (snapshots.period_codes, snapshots.PERIOD_CODES_SQL),
    (snapshots.ltv_day_mask, snapshots.LTV_DAY_MASK_SQL),
    (snapshots.ltv_cohort_curve, snapshots.LTV_COHORT_CURVE_SQL),
    (snapshots.segment_category_profile, snapshots.SEGMENT_CATEGORY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), sql, base)
