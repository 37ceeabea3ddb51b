import datetime
import hashlib
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import row_multiset, collect_by_key, make_df
from workferry.functions import dates, flags, keys, text
from workferry.functions.hashing import portable_row_hash
from workferry.functions.records import row_text
from workferry.operators.fingerprints import snapshot_tables, table_fingerprint

DST_GAP_TIMESTAMP = datetime.datetime(2024, 3, 10, 2, 30, 5, 999999)


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_all_flag_representations(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    raw_flags = ["t", "y", "1", "f", "n", "0", "?", "", None]
    assert (
        evaluate_expression(spark, flags.parse_flag("v"), raw_flags)
        == [True] * 3 + [False] * 3 + [None] * 3
    )
    assert evaluate_expression(
        spark, flags.is_not_deleted("v"), [1, 0, None], "int"
    ) == [False, True, None]
    assert evaluate_expression(
        spark, flags.flag_label("v", "7", "5"), ["t", "f", None]
    ) == ["7", "5", "5"]


def test_default_if_blank_trims_only_spaces(spark):
    expression = text.default_if_blank("v", lit("title"))
    inputs = [None, "", "  ", "\t", " ", " a "]
    assert evaluate_expression(spark, expression, inputs) == ["title"] * 3 + inputs[3:]


def test_numeric_keys_preserve_64_bit_precision(spark):
    ids = ["task007", "docu9223372036854775807"]
    assert evaluate_expression(spark, keys.numeric_key("v"), ids) == [7, 2**63 - 1]
    assert evaluate_expression(
        spark, keys.integer_divide("v", 3), [2**62 + 1], "long"
    ) == [(2**62 + 1) // 3]


@pytest.mark.parametrize(
    "id_", ["taskX", "task", "task-1", "task 1", "task1\n", "task" + "9" * 20]
)
def test_malformed_id_raises_even_with_ansi_disabled(spark, setting, id_):
    setting("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="malformed id"):
        evaluate_expression(spark, keys.numeric_key("v"), [id_])
    assert evaluate_expression(spark, keys.numeric_key_or_default("v", -1), [id_]) == [
        -1
    ]


def test_format_timestamp_uses_12_hour_clock(spark):
    timestamps = [datetime.datetime(2024, 3, 5, hour, 7, 9) for hour in (0, 12, 13)] + [
        None
    ]
    formatted = evaluate_expression(
        spark, dates.format_timestamp("v"), timestamps, "timestamp_ntz"
    )
    assert formatted == [
        "03/05/2024 12:07:09",
        "03/05/2024 12:07:09",
        "03/05/2024 01:07:09",
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.format_timestamp, "03/10/2024 02:30:05"),
        (dates.microsecond_text, "2024-03-10 02:30:05.999999"),
        (dates.whole_seconds, DST_GAP_TIMESTAMP.replace(microsecond=0)),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(spark, function, expected):
    assert evaluate_expression(
        spark, function("v"), [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == [expected]


def test_weekdays_between_matches_brute_force_count(spark):
    days = [datetime.date(2000, 12, 20) + datetime.timedelta(n) for n in range(24)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    actual_df = make_df(spark, date_ranges, "a date, b date").select(
        "*", dates.weekdays_between("a", "b")
    )
    expected = [
        (a, b, sum(a <= d < b and d.weekday() < 5 for d in days))
        for a, b in date_ranges
    ]
    assert row_multiset(actual_df) == row_multiset(expected)


@pytest.mark.parametrize(
    ("kind", "value", "field"),
    [
        ("string", "a", "a"),
        ("string", None, ""),
        ("string", "", '""'),
        ("string", "a b", '"a b"'),
        ("string", 'q"x', '"q""x"'),
        ("string", "b\\s", '"b\\\\s"'),
        ("string", " {x}", " {x}"),
        ("boolean", False, "f"),
        ("decimal(18,4)", Decimal("-0.5"), "-0.5000"),
        ("decimal(18,9)", Decimal(0), "0.000000000"),
        (
            "timestamp_ntz",
            datetime.datetime(2024, 1, 2, 3, 4, 5, 60000),
            '"2024-01-02 03:04:05.06"',
        ),
        (
            "timestamp",
            datetime.datetime(2024, 7, 1, 12, tzinfo=datetime.timezone.utc),
            '"2024-07-01 12:00:00+00"',
        ),
        ("binary", b"", r'"\\x"'),
        ("array<string>", [], "{}"),
        ("array<string>", [None], "{NULL}"),
        ("array<string>", ["Null", "", 'a"'], r'"{""Null"","""",""a\\""""}"'),
        ("array<array<int>>", [[1, None], []], '"{{1,NULL},{}}"'),
        ("struct<a: int, b: string>", (None, None), '"(,)"'),
        ("map<string, int>", {"b": 1, "a": None}, '"{""(a,)"",""(b,1)""}"'),
    ],
)
def test_row_text_serializes_each_data_type(spark, setting, kind, value, field):
    setting("spark.sql.ansi.enabled", "false")
    df = make_df(spark, [(1, value, 99)], f"id int, `odd.name` {kind}, oid long")
    assert df.select(row_text(df)).first()[0] == f"(1,{field})"


def get_table_digests(spark, **tables):
    return collect_by_key(snapshot_tables(spark, tables).select("table_name", "digest"))


def test_digest_ignores_partitioning_column_names_int_width_and_row_id(spark):
    rows = [(1, "a", (2,)), (2, None, None), (2, None, None)]
    narrow_df = make_df(spark, rows, "id int, v string, s struct<a: int>")
    wide_df = make_df(
        spark, rows[::-1], "key long, w string, t struct<b: long>"
    ).repartition(3)
    digests = get_table_digests(
        spark, narrow=narrow_df, wide=wide_df.withColumn("oid", lit(7))
    )
    assert digests["narrow"] == digests["wide"]


def test_digest_detects_content_changes(spark):
    datasets = [
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("", "a")],
        [("A", None)],
        [("a ", None)],
        [(None, None)],
        [("a", None)] * 2,
        [("b", None)] * 2,
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
        [],
    ]
    tables = {
        f"t{n}": make_df(spark, rows, "a string, b string")
        for n, rows in enumerate(datasets)
    }
    digests = get_table_digests(spark, **tables)
    assert len(set(digests.values())) == len(datasets)
    assert digests[f"t{len(datasets) - 1}"] is None


SMALL_TABLES = st.lists(st.tuples(*[st.sampled_from([None, "", "a"])] * 2), max_size=3)


@settings(max_examples=15, deadline=None, database=None)
@given(one=SMALL_TABLES, other=SMALL_TABLES)
def test_digests_match_iff_rows_are_equal(spark, one, other):
    rows_by_table = {"one": one, "other": other, "reversed": one[::-1]}
    tables = {
        name: make_df(spark, rows, "a string, b string")
        for name, rows in rows_by_table.items()
    }
    digests = get_table_digests(spark, **tables)
    assert (digests["one"] == digests["other"]) == (
        row_multiset(one) == row_multiset(other)
    )
    assert digests["one"] == digests["reversed"]


def test_portable_digest_matches_reference_formula(spark):
    hashes = [hashlib.md5(f"({n})".encode()).hexdigest() for n in range(1000)]
    high_sum, low_sum = (
        sum(int(h[offset : offset + 16], 16) for h in hashes) for offset in (0, 16)
    )
    expected = hashlib.md5(f"1000:{high_sum}:{low_sum}".encode()).hexdigest()
    assert table_fingerprint(spark.range(1000), portable_row_hash).first() == (
        1000,
        expected,
    )
