"""Day-text classification against a plain Python classifier on generated strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence.functions.dates import day_text_status


def classify(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return "bad_format"
    digits = text[:4] + text[5:7] + text[8:]
    if not all(c in "0123456789" for c in digits):
        return "bad_format"
    year, month, day = int(text[:4]), int(text[5:7]), int(text[8:])
    if not 1 <= month <= 12:
        return "bad_month"
    leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
    length = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return "ok" if 1 <= day <= length else "bad_day"


shaped = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
)
noisy = st.one_of(
    shaped,
    st.text(alphabet="0123456789-/ x\n٢０", max_size=12),
    shaped.map(lambda s: " " + s),
    shaped.map(lambda s: s + "\n"),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(noisy, min_size=1, max_size=60))
def test_matches_python_classifier(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", day_text_status("t").alias("s")).collect()}
    assert got == {i: classify(t) for i, t in enumerate(texts)}
