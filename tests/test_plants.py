import pytest

from tripwire.plans import plants as P
from tripwire.plans import plants_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("sensor_readings_long", S.READINGS_LONG_SQL, ["site", "split", "sensor", "reading_time"]),
    ("sensor_time_slice", S.TIME_SLICE_SQL, ["site", "sensor", "reading_time"]),
    ("constant_signals", S.CONSTANT_SIGNALS_SQL, ["site", "split", "sensor"]),
    ("signal_correlation", S.SIGNAL_CORRELATION_SQL, ["site", "split", "sensor_a", "sensor_b"]),
    ("sensor_standard_scale", S.STANDARD_SCALE_SQL, ["site", "split", "sensor", "reading_time"]),
    ("sax_symbols", S.SAX_SYMBOLS_SQL, ["site", "split", "sensor", "segment"]),
    ("ngram_model", S.NGRAM_MODEL_SQL, ["site", "split", "sensor", "prev", "curr"]),
    ("ngram_alarms", S.NGRAM_ALARMS_SQL, ["site", "sensor", "reading_time"]),
    ("merged_alarms", S.MERGED_ALARMS_SQL, ["site", "reading_time"]),
    ("attack_episodes", S.ATTACK_EPISODES_SQL, ["site", "split", "episode"]),
    ("reconstruction_alarms", S.RECONSTRUCTION_ALARMS_SQL, ["site", "reading_time"]),
    ("first_detection", S.FIRST_DETECTION_SQL, ["site", "episode"]),
    ("detection_score", S.DETECTION_SCORE_SQL, ["site"]),
    ("running_precision_recall", S.RUNNING_PRECISION_RECALL_SQL, ["site", "reading_time"]),
    ("alarm_overlap", S.ALARM_OVERLAP_SQL, ["site", "reading_time"]),
    ("sax_detection_scores", S.SAX_DETECTION_SCORES_SQL, ["site", "sensor"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql, key):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, root), duck(root, sql), key)
