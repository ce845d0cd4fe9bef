"""Strict JSON loads: conversions, rejections, all-or-nothing and quarantine.

Records below are made up for the tests.  The last tests compare the
Spark parser line by line with a plain-Python reading of the same rules
over the real raw lines.
"""

from __future__ import annotations

import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from playmart.operators.warehouse import Warehouse
from playmart.plans import etl, star
from playmart.schemas import LOG_FIELDS, SONG_FIELDS, STAR_TABLES
from playmart.sources import json_load as jl
from playmart.sources import tables as src

PATHS = [f"$['{name}']" for name, _ in LOG_FIELDS]

BASE = {
    "artist": "Alpha", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
    "lastName": "Lee", "length": 200.5, "level": "free", "location": "Austin, TX", "method": "PUT",
    "page": "NextSong", "registration": 1540919166796, "sessionId": 7, "song": "Dawn", "status": 200,
    "ts": 1541289600100, "userAgent": "agent", "userId": "1",
}


def record(**changes) -> str:
    d = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()


def parse(spark, lines, paths=PATHS):
    df = spark.createDataFrame([("f.json", i + 1, line) for i, line in enumerate(lines)], src.LINES_SCHEMA)
    return jl.parse_log_lines(df, paths).orderBy("line_no").collect()


def test_conversions(spark):
    rows = parse(
        spark,
        [
            record(userId=7),
            record(userId=""),
            record(registration=1540919166796.0),
            '{"artist":"x","sessionId":1,"userId":"u","registration":1.540919166796E12}',
            record(extra="ignored", gender=_DROP),
            record(ts=None),
            record(artist="café été  "),
        ],
    )
    assert [r.reason for r in rows] == [None] * 7
    assert rows[0].userId == "7" and rows[1].userId == ""
    assert rows[2].registration == 1540919166796 and rows[3].registration == 1540919166796
    assert rows[4].gender is None and rows[4].artist == "Alpha"
    assert rows[5].ts is None
    assert rows[6].artist == "café été  "


def test_numbers_keep_their_exact_value(spark):
    line = '{"artist":%s,"sessionId":1,"userId":"u","ts":%s}'
    texts = {"1e-5": "0.00001", "-2.5E-7": "-0.00000025", "1.5e8": "150000000", "5e0": "5", "1.23456789125e9": "1234567891.25",
             "1e40": "1" + "0" * 40, "0e0": "0", "7": "7", "1.25": "1.25", "1e400": "1" + "0" * 400, "-0.0e5": "0",
             "1234567890" * 5: "1234567890" * 5, "-0." + "123456789" * 6: "-0." + "123456789" * 6, "12.5e1": "125", "120e-1": "12"}
    assert [r.artist for r in parse(spark, [line % (t, 1) for t in texts])] == list(texts.values())
    whole = ["1.0", "1e3", "1540919166796.000000000000"]
    assert [r.ts for r in parse(spark, [line % (1, t) for t in whole])] == [1, 1000, 1540919166796]
    assert all("fraction" in r.reason for r in parse(spark, [line % (1, t) for t in ["1.00000000001", "1e-12", "1.5"]]))


def test_long_numbers_beside_text_that_looks_like_them(spark):
    line = r'{"userId":"12 \"34\" -5","x":{"artist":[7,"8",9e99]},"sessionId":1,"artist":' + "98765" * 10 + ',"song":"1e5"}'
    row = parse(spark, [line])[0]
    assert (row.userId, row.artist, row.song, row.reason) == ('12 "34" -5', "98765" * 10, "1e5", None)


def test_last_value_of_a_repeated_key_counts(spark):
    row = parse(spark, ['{"artist":"a","sessionId":1,"userId":"u","artist":"b"}'])[0]
    assert row.reason is None and row.artist == "b"


def test_deep_objects_are_one_value(spark):
    deep = '{"a":' * 50 + "[1]" + "}" * 50
    line = '{"artist":"x } {","sessionId":1,"userId":"u","extra":%s}' % deep
    bad = [line + line, line + "," + line, line + "]", line + ',"x"] {}']
    assert [r.reason is None for r in parse(spark, [line, f" {line} ", *bad])] == [True, True, False, False, False, False]


def test_nested_mapping_path(spark):
    paths = list(PATHS)
    paths[0] = "$['a']['b'][1]"
    rows = parse(spark, [json.dumps({**BASE, "a": {"b": ["zero", "one"]}})], paths)
    assert rows[0].artist == "one" and rows[0].reason is None


def test_mapping_needs_one_path_per_column(spark):
    with pytest.raises(jl.MappingError):
        parse(spark, [record()], PATHS[:17])
    bad = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS[:17])], "position int, path string")
    with pytest.raises(jl.MappingError):
        jl.mapping_paths(bad)


@pytest.mark.parametrize(
    "line",
    [
        record()[:-10],
        record(status=70000),
        record(ts="soon"),
        record(ts=1.5),
        record(sessionId=None),
        record(sessionId=_DROP),
        record(userId=None),
        record(userId=_DROP),
        record() + record(),
        record() + " " + record(),
        "<html>503</html>",
        "[1, 2]",
        record(itemInSession=True),
        record(length="long"),
        record(artist={"name": "x"}),
    ],
    ids=[
        "truncated", "status-range", "ts-text", "ts-fraction", "session-null", "session-missing",
        "user-null", "user-missing", "two-objects", "two-objects-spaced", "not-json", "array",
        "bool-int", "text-double", "object-string",
    ],
)
def test_rejected_lines(spark, line):
    assert parse(spark, [line])[0].reason is not None


def test_catalog_keys_and_rejections(spark):
    good = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "Alpha", "song_id": "SO1", "title": "Dawn",
            "duration": 200.5, "year": 0}
    lines = [
        json.dumps(good),
        json.dumps({**good, "extra": 1}),
        json.dumps({k: v for k, v in good.items() if k != "title"}),
        json.dumps({**good, "year": "1999"}),
        json.dumps({**good, "year": 40000}),
        json.dumps({**good, "song_id": None}),
        json.dumps({k: v for k, v in good.items() if k != "artist_id"}),
    ]
    df = spark.createDataFrame([("s.json", i + 1, x) for i, x in enumerate(lines)], src.LINES_SCHEMA)
    rows = jl.parse_song_lines(df).orderBy("line_no").collect()
    assert [r.reason is None for r in rows] == [True, True, True, False, False, False, False]
    assert rows[0].artist_location == "" and rows[0].year == 0 and rows[2].title is None


def test_nested_folders_are_read(spark, tmp_path):
    deep = tmp_path / "log_data" / "2018" / "11"
    deep.mkdir(parents=True)
    (deep / "a.json").write_text(record() + "\n" + record(userId="2") + "\n")
    (tmp_path / "log_data" / "b.json").write_text(record(userId="3"))
    lines = src.read_json_lines(spark, str(tmp_path / "log_data"))
    got = sorted((os.path.basename(r.file_path), r.line_no) for r in lines.collect())
    assert got == [("a.json", 1), ("a.json", 2), ("b.json", 1)]


def _lines_df(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, x) for i, x in enumerate(lines)], src.LINES_SCHEMA)


def _paths_df(spark):
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS)], "position int, path string")


def test_all_or_nothing_and_quarantine(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    etl.reset_warehouse(wh)
    good = _lines_df(spark, [record(), record(userId="2")])
    appended = etl.load_log_staging(wh, good, _paths_df(spark))
    assert sorted(r.event_id for r in appended.collect()) == [0, 1]
    with pytest.raises(jl.LoadRejected):
        etl.load_log_staging(wh, _lines_df(spark, [record(userId="3"), "oops"]), _paths_df(spark))
    assert wh.count("staging_events") == 2
    more = etl.load_log_quarantine(wh, _lines_df(spark, [record(userId="4"), "oops"]), _paths_df(spark))
    assert [r.event_id for r in more.collect()] == [2]
    assert wh.count("staging_events") == 3 and wh.count("quarantine") == 1


def test_empty_staging_gives_empty_star_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    etl.reset_warehouse(wh)
    report = {r.table: r.n_rows_added for r in etl.build_star(wh).collect()}
    assert report == {s.name: 0 for s in STAR_TABLES}
    for s in STAR_TABLES:
        assert wh.table(s.name).schema.simpleString() == s.schema.simpleString()


# Plain-Python reading of the load rules --------------------------------------------

_INT_RANGE = {"bigint": (-(2**63), 2**63 - 1), "smallint": (-(2**15), 2**15 - 1)}


def _reject_constant(name):
    raise ValueError(name)


def py_parse(line, fields, required):
    """The typed values of a line, or None when the rules reject it."""
    try:
        doc = json.loads(line, parse_float=decimal.Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for name, dtype in fields:
        v = doc.get(name)
        t = dtype.simpleString()
        if v is None:
            out[name] = None
        elif t == "string":
            if isinstance(v, bool):
                out[name] = "true" if v else "false"
            elif isinstance(v, str):
                out[name] = v
            elif isinstance(v, int):
                out[name] = str(v)
            elif isinstance(v, decimal.Decimal):
                out[name] = str(v)
            else:
                return None
        elif t in _INT_RANGE:
            if isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)):
                return None
            if isinstance(v, decimal.Decimal):
                if v != v.to_integral_value():
                    return None
                v = int(v)
            lo, hi = _INT_RANGE[t]
            if not lo <= v <= hi:
                return None
            out[name] = v
        elif t == "double":
            if isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)):
                return None
            out[name] = float(v)
    if any(out[r] is None for r in required):
        return None
    return out


@pytest.mark.parametrize("table,fields,required", [
    ("log_lines", LOG_FIELDS, jl.LOG_REQUIRED),
    ("song_lines", SONG_FIELDS, jl.SONG_REQUIRED),
])
def test_parser_matches_plain_python_on_real_lines(spark, sf_small, table, fields, required):
    lines = src.read_table(spark, sf_small, table)
    if table == "log_lines":
        parsed = jl.parse_log_lines(lines, jl.mapping_paths(src.jsonpaths(spark, sf_small)))
    else:
        parsed = jl.parse_song_lines(lines)
    names = [n for n, _ in fields]
    for r in parsed.collect():
        expected = py_parse(r.line, fields, required)
        if expected is None:
            assert r.reason is not None, r.line
        else:
            assert r.reason is None, (r.reason, r.line)
            assert {n: r[n] for n in names} == expected


def test_load_rejects_lists_each_bad_line_once(spark, sf_small):
    rejects = jl.load_rejects(
        src.log_lines(spark, sf_small), jl.mapping_paths(src.jsonpaths(spark, sf_small)), src.song_lines(spark, sf_small)
    )
    keys = [(r.table, r.file, r.line_no) for r in rejects.collect()]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_quarantine_splits_every_line_once(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = src.log_lines(spark, sf_small)
    staged = etl.load_log_quarantine(wh, lines, src.jsonpaths(spark, sf_small))
    n_lines = lines.count()
    assert staged.count() + wh.count("quarantine") == n_lines
    assert staged.select("event_id").distinct().count() == staged.count()
    assert star.build_users(wh.table("staging_events")).count() > 0
