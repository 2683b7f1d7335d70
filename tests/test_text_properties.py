"""Station canonicalisation and code normalisation against Python's own regex semantics."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import canonical_station, normalize_code, repair_text

TOKENS = ["KING", "UNION", "STATION", "BD", "YUS", "TO", "ST", "Finch", "station", "to", "x"]
SPACES = [" ", "  ", "\t", " "]
SUFFIX = re.compile(r"\s+(?:STATION|BD STATION|YUS STATION|TO .*)$", re.S)

names = st.lists(st.tuples(st.sampled_from(TOKENS), st.sampled_from(SPACES)), min_size=1, max_size=6).map(
    lambda parts: "".join(t + s for t, s in parts)) | st.lists(st.sampled_from(TOKENS), min_size=1, max_size=5).map(
    " ".join)


def expected_station(s: str) -> str:
    return SUFFIX.sub("", s.upper(), count=1).strip()


@settings(max_examples=25, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
def test_canonical_station_matches_python(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "s string")
    got = [r[0] for r in df.select(canonical_station("s")).collect()]
    assert got == [expected_station(s) for s in batch]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ \t  ", min_size=0, max_size=8), min_size=1, max_size=30))
def test_normalize_code_removes_all_white_space(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "s string")
    got = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert got == [re.sub(r"\s+", "", s).upper() for s in batch]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=["A", " ", "â", "\u0080", "\u0093", "\u009c", "–", "É"], max_size=10),
                min_size=1, max_size=30))
def test_repair_text_rule(spark, batch):
    def expected(s):
        s = s.replace("â\u0080\u0093", "-").replace("–", "-")
        return re.sub("â\u0080.", "", s, flags=re.S).strip()

    df = spark.createDataFrame([(s,) for s in batch], "s string")
    assert [r[0] for r in df.select(repair_text("s")).collect()] == [expected(s) for s in batch]
