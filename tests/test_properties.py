"""Generated inputs: rendering and export escaping agree with plain Python on awkward text.

The strings are generated for the test; none is real customer data.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from herald.functions.jsontext import service_json
from herald.functions.text import TEMPLATE_TOKENS, render_template
from herald.functions.timefmt import parse_rfc3339_utc

T0 = dt.datetime(2024, 1, 1)

PIECES = [tok for tok, _ in TEMPLATE_TOKENS] + ["{", "}", "$1", "\\", "\\u000B", "{FIRST_NAME}", "é", "😀", " ", "\n"]
text = st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=3)), max_size=8).map("".join)
maybe_text = st.one_of(st.none(), text)
row = st.tuples(text, text, text, text, maybe_text, maybe_text)


def python_render(template, first, last, phone, location, product):
    values = {"firstname": first, "lastname": last, "phone": phone, "location": location, "prefered_product": product}
    out = template
    for token, field in TEMPLATE_TOKENS:
        out = out.replace(token, values[field] or "")
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60))
def test_render_matches_sequential_replace(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "i int, t string, firstname string, lastname string, phone string, location string, prefered_product string",
    )
    fields = {c: F.col(c) for c in ("firstname", "lastname", "phone", "location", "prefered_product")}
    got = {r["i"]: r["out"] for r in df.select("i", render_template(F.col("t"), fields).alias("out")).collect()}
    assert got == {i: python_render(*r) for i, r in enumerate(rows)}


def api_json(value) -> str:
    out = json.dumps({"s": value}, ensure_ascii=False, separators=(",", ":"))
    for char, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), (" ", "\\u2028"), (" ", "\\u2029")):
        out = out.replace(char, esc)
    return out


escape_text = st.text(alphabet=st.sampled_from(
    [chr(c) for c in range(0, 32)] + list("<>&\"\\/u0bB{}a é") + [" ", " ", "\x7f", "😀"]), max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(escape_text, min_size=1, max_size=80))
def test_export_escaping_matches_the_api(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["j"] for r in df.select("i", service_json(F.to_json(F.struct("s"))).alias("j")).collect()}
    assert got == {i: api_json(v) for i, v in enumerate(values)}


ws = st.text(alphabet=st.sampled_from([" ", "\t", "\n", "\r", "\x0b"]), max_size=2)
number = st.one_of(
    st.integers(min_value=-(2**63) - 2, max_value=2**63 + 2).map(str),
    st.sampled_from(["-0", "00", "01", "1.0", "1e3", "-", "9223372036854775807", "-9223372036854775808",
                     "9223372036854775808", '"7"', "null", "true"]),
)
key = st.sampled_from(['"outbound_message_id"', '"OUTBOUND_MESSAGE_ID"', '"outbound_message_Id"', '"id"',
                       "'outbound_message_id'"])
payload_text = st.builds(
    lambda a, k, b, c, n, d, e, tail: f"{a}{{{b}{k}{c}:{d}{n}{e}}}{tail}",
    ws, key, ws, ws, number, ws, ws, st.sampled_from(["", " ", "\n", "x", "}"]),
)


rfc_case = st.tuples(
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 12, 31)),
    st.integers(min_value=-(23 * 60 + 59), max_value=23 * 60 + 59),
    st.text(alphabet="0123456789", max_size=9),
    st.booleans(),
)


def rfc_text(local: dt.datetime, offset: int, fraction: str, zulu: bool) -> str:
    stamp = local.strftime("%Y-%m-%dT%H:%M:%S") + ("." + fraction if fraction else "")
    if zulu:
        return stamp + "Z"
    sign = "-" if offset < 0 else "+"
    return stamp + f"{sign}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"


def expected_utc(local: dt.datetime, offset: int, fraction: str, zulu: bool) -> dt.datetime:
    micro = int((fraction + "000000")[:6]) if fraction else 0
    wall = local.replace(microsecond=micro)
    return wall if zulu else wall - dt.timedelta(minutes=offset)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rfc_case, min_size=1, max_size=80))
def test_rfc3339_parsing_matches_python(spark, cases):
    df = spark.createDataFrame([(i, rfc_text(*c)) for i, c in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["u"] for r in df.select("i", parse_rfc3339_utc(F.col("t")).alias("u")).collect()}
    assert got == {i: expected_utc(*c) for i, c in enumerate(cases)}
