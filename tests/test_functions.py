"""Column functions on hand-built rows, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.functions.parsing import clock_diff, java_string_hash, strict_double, strict_int
from tarmac.functions.stats import t_quantile
from tarmac.functions.text import split_lines, tokens
from tarmac.sources.flights import csv_fields, field


def test_csv_fields(spark):
    rows = [
        ('a,"b,""c",d',),  # quoted comma and doubled quote
        (",a",),  # leading empty field
        ('1,"cut short, here',),  # unterminated quote runs to the end
        ("x,,",),  # trailing empty fields
    ]
    df = spark.createDataFrame(rows, "line string").select(csv_fields("line").alias("f"))
    got = df.select(F.size("f").alias("n"), field(F.col("f"), 0).alias("f0"), field(F.col("f"), 1).alias("f1")).collect()
    assert [tuple(r) for r in got] == [
        (3, "a", 'b,"c'),
        (2, "", "a"),
        (2, "1", "cut short, here"),
        (3, "x", ""),
    ]


def test_strict_numbers(spark):
    df = spark.createDataFrame([("12",), (" 5",), ("1.00",), ("-3",), ("+7",), ("",), (None,), ("99999999999",)], "s string")
    got = [tuple(r) for r in df.select(strict_int("s"), strict_double("s")).collect()]
    assert got == [
        (12, 12.0), (None, None), (None, 1.0), (-3, -3.0), (7, 7.0), (None, None), (None, None), (None, 99999999999.0)
    ]


def test_clock_diff(spark):
    rows = [("1215", "0900"), ("0900", "0900"), ("45", "0900"), ("905", "2300"), ("0700", "2300")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(clock_diff("a", "b")).collect()]
    assert got == [195, 1440, None, 605, 480]


def test_java_string_hash(spark):
    df = spark.createDataFrame([("AA",), ("",), ("ABCDEFGHIJKLMNOP",)], "c string")
    got = [r[0] for r in df.select(java_string_hash("c")).collect()]
    assert got == [2080, 0, -1819422456]


@pytest.mark.parametrize(
    "df,expected",
    [(1, 12.706204736174698), (2, 4.302652729749464), (10, 2.228138851986274), (30, 2.042272456301238), (5000, 1.960438551707226)],
)
def test_t_quantile(df, expected):
    assert t_quantile(0.975, df) == pytest.approx(expected, rel=1e-9)


def test_split_lines(spark):
    df = spark.createDataFrame([("a\nb",), ("a\n",), ("",), ("a\n\n",), ("\n",)], "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b"], ["a"], [""], ["a", ""], [""]]


def test_token_modes(spark):
    lines = [(" a  b ",), ("",), ("   ",), ("\tx",), ("a\x0bb",)]
    df = spark.createDataFrame(lines, "line string")
    got = df.select(*[tokens("line", m).alias(m) for m in ("words", "regex", "space")]).collect()
    assert [tuple(r) for r in got] == [
        (["a", "b"], ["", "a", "b"], ["", "a", "", "b"]),
        ([], [""], [""]),
        ([], [], []),
        (["x"], ["", "x"], ["\tx"]),
        (["a\x0bb"], ["a", "b"], ["a\x0bb"]),
    ]


def test_scan_lines_numbers_every_file(spark, tmp_path):
    import gzip

    from tarmac.sources.text_files import scan_lines, strip_prefix

    # Made-up files for the test: a gzip file, a plain file with an empty line.
    (tmp_path / "in").mkdir()
    with gzip.open(tmp_path / "in" / "a.csv.gz", "wt") as f:
        f.write("h1\nx1\nx2\n")
    (tmp_path / "in" / "b.txt").write_text("one\n\nthree\n")
    df = strip_prefix(scan_lines(spark, str(tmp_path / "in")), "file:" + str(tmp_path / "in"))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("a.csv.gz", 1, "h1"), ("a.csv.gz", 2, "x1"), ("a.csv.gz", 3, "x2"),
                   ("b.txt", 1, "one"), ("b.txt", 2, ""), ("b.txt", 3, "three")]


def test_write_records_round_trip(spark, tmp_path):
    from tarmac.sources.results import write_records

    df = spark.createDataFrame([("AA", 2015, 3, 10), ("BB", None, 0, 0)], "c string, y int, m bigint, n bigint")
    write_records(df, str(tmp_path / "t"), "tuple", split=2)
    write_records(df.select("c", "y"), str(tmp_path / "p"), "pair", split=1)
    t = sorted(r[0] for r in spark.read.text(str(tmp_path / "t")).collect())
    p = sorted(r[0] for r in spark.read.text(str(tmp_path / "p")).collect())
    assert t == ["((AA,2015),(3,10))", "((BB,),(0,0))"]
    assert p == ["AA :: 2015", "BB :: "]


def test_scan_csv_table_drops_headers(spark, tmp_path):
    from tarmac.sources.baseball import scan_csv_table

    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "1.csv").write_text("playerID,yearID\na,1990\nplayerID,yearID\nb,1991\n")
    got = sorted(tuple(r) for r in scan_csv_table(spark, str(tmp_path / "c"), ["playerID", "yearID"]).collect())
    assert got == [("a", "1990"), ("b", "1991")]


def _py_words(s):
    import re

    return [w for w in re.split(r"[ \t\n\r\f]+", s) if w]


def _py_regex(s):
    import re

    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _py_space(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _py_lines(s):
    parts = s.split("\n")
    if len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizers_match_python_definitions(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    samples = []

    # Generated strings over separators and a few letters, including é.
    @settings(max_examples=300, suppress_health_check=list(HealthCheck), database=None)
    @given(st.text(alphabet=" \t\n\r\f\x0babé", max_size=12))
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select(
        "s", tokens("s", "words"), tokens("s", "regex"), tokens("s", "space"), split_lines("s")
    ).collect()
    for s, words, regex, space, lines in got:
        assert words == _py_words(s), repr(s)
        assert regex == _py_regex(s), repr(s)
        assert space == _py_space(s), repr(s)
        assert lines == _py_lines(s), repr(s)


def test_csv_split_round_trips_python_csv(spark):
    import csv
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    lines = []

    # Generated fields with commas, quotes, spaces and letters.
    @settings(max_examples=300, suppress_health_check=list(HealthCheck), database=None)
    @given(
        st.lists(st.text(alphabet='ab ,"é', max_size=6), min_size=1, max_size=6),
        st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    def collect(fields, quoting):
        out = io.StringIO()
        csv.writer(out, quoting=quoting, lineterminator="").writerow(fields)
        lines.append((out.getvalue(), fields))

    collect()
    df = spark.createDataFrame([(line,) for line, _ in lines], "line string")
    f = csv_fields("line")
    got = df.select(F.size(f).alias("n"), *[field(f, i).alias(f"c{i}") for i in range(6)]).collect()
    for (line, expected), row in zip(lines, got):
        if expected == [""]:
            continue  # a lone empty field is written as an empty line
        assert row["n"] == len(expected), line
        assert list(row)[1 : 1 + len(expected)] == expected, line


def test_command_line_lists_every_job():
    from tarmac.__main__ import jobs

    names = set(jobs())
    assert {"validate_flights", "monthly_median_fares", "hop_distances", "streaming_word_count"} <= names
    assert len(names) >= 69


def test_raw_flight_files_ingest_like_the_table(spark, tmp_path):
    import gzip

    import pyarrow.parquet as pq

    from tables import SMALL
    from tarmac.sources.flights import ingest_flight_records, scan_flight_files
    from tarmac.sources.text_files import strip_prefix

    table = pq.read_table(f"{SMALL}/flight_lines.parquet").to_pylist()
    files = {}
    for row in sorted(table, key=lambda r: (r["file"], r["line_no"])):
        files.setdefault(row["file"], []).append(row["line"])
    root = tmp_path / "landing"
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    from_files = strip_prefix(scan_flight_files(spark, f"{root}/*/*/*/*.csv.gz"), "file:" + str(root))
    from_table = ingest_flight_records(spark.read.parquet(f"{SMALL}/flight_lines.parquet"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def _py_strict_int(x):
    import re

    return int(x) if x is not None and re.fullmatch(r"[+-]?[0-9]+", x) else None


def _py_clock_diff(a, b):
    def pad(x):
        return "0" + x if len(x) == 3 else (x if len(x) == 4 else None)

    pa, pb = pad(a), pad(b)
    if pa is None or pb is None:
        return None
    parts = [_py_strict_int(p) for p in (pa[:2], pa[2:], pb[:2], pb[2:])]
    if None in parts:
        return None
    ha, ma, hb, mb = parts
    raw = (ha - hb) * 60 + ma - mb
    ia, ib = _py_strict_int(pa), _py_strict_int(pb)
    return raw if ia is not None and ib is not None and ia > ib else raw + 1440


def test_clock_diff_matches_its_definition(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pairs = []

    # Generated clock texts: digits with occasional signs, letters and blanks.
    times = st.text(alphabet="0123456789+- a", min_size=0, max_size=5)

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), database=None)
    @given(times, times)
    def collect(a, b):
        pairs.append((a, b))

    collect()
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", clock_diff("a", "b").alias("d"), strict_int("a").alias("i")).collect()
    for a, b, d, i in got:
        assert d == _py_clock_diff(a, b), (a, b)
        assert i == _py_strict_int(a), a


def test_split_records_agrees_with_the_field_pattern(spark):
    """Lines that a CSV reader takes apart differently, ends and beginnings."""
    from pyspark.sql import functions as F

    from tarmac.sources.flights import csv_fields, field, split_records

    ends = ['x', '"x"', '"x""y"', '"open', '"open""', '""', '', '"a\nb"', 'a\rb', 'a"b', '"x" ', ' x', '"a\\"', 'a\\', 'é', '"', '"""', '#c', '"a,b', 'a,b']
    starts = ['', '#z', '"q""r"', ' "a"', '"a" ', '\\"']
    lines = [",".join([a, *["m"] * 108, b]) for a in starts for b in ends] + [None, "", "a,b"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: (r.width, r.year, r.avg_ticket_price) for r in split_records(df, ["line_no"]).collect()}
    fields = F.col("fields")
    plain = df.select("line_no", csv_fields("line").alias("fields")).select("line_no", F.size(fields), field(fields, 0), field(fields, 109))
    assert got == {r[0]: tuple(r)[1:] for r in plain.collect()}
