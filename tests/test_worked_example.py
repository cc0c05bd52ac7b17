"""The feature matrix on a hand-computed example (three trips, one line, T = 08:25)."""

import tempfile

import tiny_network as tn


def test_rolling_count_as_trips(spark):
    from delaycast.operators import snapshots
    from delaycast.plans.inputs import Inputs

    root = tempfile.mkdtemp(prefix="worked-")
    tn.write_tables(spark, root, tn.worked_example_tables())
    inp = Inputs(spark, root)
    se = inp.stop_events((tn.DAY_ISO, tn.DAY_ISO))
    t = 8 * 3600 + 25 * 60
    rows = snapshots.feature_rows(se, t, t, 1, rolling_count="trips").collect()
    assert {r.rolling_trips for r in rows} == {2}
    loose = snapshots.feature_rows(se, t, t, 1, all_features_required=False, labeled_only=False).collect()
    # Trip C has no anchor, so even without the feature and label requirements it gives no rows.
    assert {r.trip_id for r in loose} == {"OVTSN100002F01"}
