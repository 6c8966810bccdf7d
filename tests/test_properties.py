"""Property tests: random payloads decode exactly as the plain-Python rules say."""

import datetime as dt

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from connlens.functions import parse_event_time
from connlens.operators import decode
from connlens.schemas import MESSAGE

# Random lines over an alphabet rich in separators and quotes (made up for the test).
LINES = st.lists(st.text(alphabet='ab,"" é\\', max_size=24), min_size=50, max_size=120)
TIMES = st.lists(
    st.one_of(
        st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
            lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
        ),
        st.builds(
            lambda d, sep, frac, zone: f"{d:%Y-%m-%d}{sep}{d:%H:%M:%S}{frac}{zone}",
            st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 1, 1)),
            st.sampled_from([" ", "T", "t", "  "]),
            st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
            st.sampled_from(["", "Z", "+02:00", "-05:30", "+2:00", "z", "+19:00"]),
        ),
        st.text(alphabet="0123456789-: T.Z+", max_size=26),
    ),
    min_size=50,
    max_size=120,
)


def _messages(spark, payloads):
    rows = [Row(topic="t", partition=0, offset=i, timestamp=None, timestamp_type=1, key=None, value=p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_random_csv_lines(spark, lines):
    payloads = [line.encode() for line in lines]
    for keep in (False, True):
        got = [(r[0], r[1], r[2], r[3]) for r in decode.decode_csv(_messages(spark, payloads), keep_quotes=keep).orderBy("offset").select("timestamp", "ip", "browser", "event_time").collect()]
        assert got == [brute.decode_csv(p, keep) for p in payloads]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TIMES)
def test_random_time_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_event_time(df["t"])).collect()]
    assert got == [brute.parse_time(t) for t in texts]
