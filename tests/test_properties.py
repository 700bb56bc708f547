"""Property tests against brute-force Python statements of the same rules."""

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.billing import invoice_taxes
from tillroll.functions.tokens import tokens


def split_like_the_jvm(line: str) -> list[str]:
    """Split at U+0020 keeping inner empties; drop trailing empties, except an empty line gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def round_ties_up(x: float) -> float:
    """Nearest whole number, ties toward +infinity, judged exactly on the double."""
    return float(math.floor(Decimal(x) + Decimal("0.5")))


lines_strategy = st.lists(st.text(alphabet=[" ", "a", "b", "i", "\t", "　", " ", "."], max_size=12),
                          min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(lines_strategy)
def test_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", tokens(F.col("v")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [split_like_the_jvm(v) for v in lines]


amounts = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-2000, max_value=2000).map(lambda n: n / 35.0),
    st.sampled_from([0.5 / 17.5, -0.5 / 17.5, 0.49999999999999994 / 17.5, 2.5 / 17.5]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=50))
def test_taxes_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, a double")
    got = {r["i"]: r["t"] for r in df.select("i", invoice_taxes(F.col("a")).alias("t")).collect()}
    assert [got[i] for i in range(len(values))] == [round_ties_up(17.5 * v) for v in values]


def parse_like_the_rules(text, kind):
    """Python statement of the raw-field rules, for comparison with the Spark parser."""
    import datetime
    import re
    if text is None:
        return None
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        bound = 2**31 if kind == "int" else 2**63
        return value if -bound <= value < bound else None
    if kind == "double":
        return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", text):
            return None
        try:
            return datetime.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
        except ValueError:
            return None
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1]
    return text or None


field_text = st.one_of(
    st.text(alphabet="0123456789+-. :/$,aN\"", max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.dates(min_value=__import__("datetime").date(1, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}"),
    st.sampled_from(["2020-02-30", "2020-02-29 00:00:00", "2019-13-01", "12.50", "12,50", "-3.0", "\"\"", "\" a \"",
                     "12.5\r", "7\n", "2020-01-01\r", " 12", "12 "]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=40))
def test_field_parsing_matches_the_rules(spark, texts):
    from pyspark.sql import types as T

    from tillroll.sources.delimited import parse_field
    kinds = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(),
             "string": T.StringType()}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "i int, v string")
    got = df.select("i", *[parse_field(F.col("v"), t).alias(k) for k, t in kinds.items()]).collect()
    for row in got:
        for kind in kinds:
            assert row[kind] == parse_like_the_rules(texts[row["i"]], kind), (texts[row["i"]], kind)


order_ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
prices = st.one_of(st.none(), st.integers(min_value=-40, max_value=4000).map(lambda q: q / 4))
line_rows = st.lists(st.tuples(order_ids, prices, st.one_of(st.none(), st.integers(-3, 9))), max_size=30)
header_rows = st.lists(st.tuples(order_ids, st.sampled_from([None, "", "A", "b", "A "]),
                                 st.one_of(st.none(), st.integers(0, 2))), max_size=15)


@settings(max_examples=12, deadline=None)
@given(line_rows, header_rows)
def test_revenue_plans_match_a_nested_loop_join(spark, lines_in, headers_in):
    from tillroll import schemas
    from tillroll.plans.basics import lines_with_city
    from tillroll.plans.revenue import campaign_revenue, city_revenue, order_line_reconciliation

    lines = spark.createDataFrame([(1, o, 1, None, None, None, u, p) for o, p, u in lines_in], schemas.ORDER_LINE)
    orders = spark.createDataFrame([(o, 1, c, None, city, "S", "z", "p", None, None, None)
                                    for o, city, c in headers_in], schemas.ORDER_HEADER)

    pairs = [(ln, hd) for ln in lines_in for hd in headers_in if ln[0] is not None and ln[0] == hd[0]]
    expected_city: dict = {}
    for ln, hd in pairs:
        total = expected_city.setdefault(hd[1], None)
        if ln[1] is not None:
            expected_city[hd[1]] = (total or 0.0) + ln[1]
    got_city = {r["City"]: r["TotalPrice"] for r in city_revenue(lines, orders).collect()}
    assert got_city == expected_city

    expected_campaign: dict = {}
    for ln, hd in pairs:
        expected_campaign[hd[2]] = expected_campaign.get(hd[2], 0) + 1
    got_campaign = {r["CampaignId"]: r["line_count"] for r in campaign_revenue(lines, orders).collect()}
    assert got_campaign == expected_campaign

    assert lines_with_city(lines, orders).count() == len(pairs)

    reconciled = order_line_reconciliation(orders, lines).collect()
    expected_rows = sum(1 for hd in headers_in if hd[0] is not None)
    assert len(reconciled) == expected_rows
