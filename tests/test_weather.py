"""Weather responses: validation against a plain-Python checker, flattening,
CSV round trip, history and snapshots."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import bag, data_dir
from sparkelt.jobs import weather as jobs
from sparkelt.plans import weather as w
from sparkelt.session import configure

INT_TEXT = re.compile(r"^\s*[+-]?\d+(\.0*)?\s*$")
NUM_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _ok(value, kind):
    if kind == "text":
        return isinstance(value, str)
    if isinstance(value, bool) or value is None:
        return False
    if kind == "number":
        return isinstance(value, (int, float)) or (isinstance(value, str) and bool(NUM_TEXT.match(value)))
    if isinstance(value, int):
        return True
    if isinstance(value, float):
        return value.is_integer()
    return isinstance(value, str) and bool(INT_TEXT.match(value))


def py_errors(body: str) -> list[str]:
    """Failing paths of one body, written directly from the rules."""
    try:
        obj = json.loads(body)
    except ValueError:
        return ["$"]
    if not isinstance(obj, dict):
        return ["$"]
    errs = []

    def walk(node, schema, prefix):
        for key, kind in schema.items():
            path = prefix + key
            present = isinstance(node, dict) and key in node
            value = node.get(key) if present else None
            if isinstance(kind, str):
                if not _ok(value, kind):
                    errs.append(path)
            elif isinstance(kind, dict):
                if not isinstance(value, dict):
                    errs.append(path)
                else:
                    walk(value, kind, path + ".")
            else:
                if not isinstance(value, list):
                    errs.append(path)
                    continue
                for i, item in enumerate(value):
                    at = f"{path}[{i}]"
                    if not isinstance(item, dict):
                        errs.append(at)
                        continue
                    for k, kk in kind[0].items():
                        if not _ok(item.get(k), kk):
                            errs.append(f"{at}.{k}")

    walk(obj, w.WEATHER_RESPONSE, "")
    return sorted(set(errs))


SAMPLE = {
    "dt": 1700000000, "id": 1, "cod": 200, "base": "stations", "name": "Testville",
    "timezone": -10800, "visibility": 10000,
    "sys": {"sunset": 1699995000, "country": "BR", "sunrise": 1699949000},
    "main": {"temp": 23.5, "humidity": 70, "pressure": 1012, "temp_max": 25.0, "temp_min": 21.0,
             "sea_level": 1012, "feels_like": 24.0, "grnd_level": 915},
    "wind": {"deg": 90, "speed": 3.5}, "coord": {"lat": -19.9, "lon": -43.9}, "clouds": {"all": 75},
    "weather": [{"id": 500, "icon": "10d", "main": "Rain", "description": "light rain"},
                {"id": 701, "icon": "50d", "main": "Mist", "description": "mist"}],
}


def _variant(**changes):
    body = json.loads(json.dumps(SAMPLE))
    for path, value in changes.items():
        node = body
        parts = path.split("__")
        for p in parts[:-1]:
            node = node[int(p)] if p.isdigit() else node[p]
        if value is KeyError:
            del node[parts[-1]]
        else:
            node[parts[-1]] = value
    return json.dumps(body)


# Invented response bodies covering each coercion and failure rule.
CASES = [
    (1, json.dumps(SAMPLE)),
    (2, _variant(main__humidity="70")),
    (3, _variant(main__humidity=70.0)),
    (4, _variant(main__humidity=70.5)),
    (5, _variant(name=5)),
    (6, _variant(main__sea_level=KeyError)),
    (7, _variant(main__sea_level=None)),
    (8, _variant(weather__0__icon=KeyError)),
    (9, _variant(weather=[])),
    (10, _variant(extra_key={"a": 1})),
    (11, '{"cod": "404", "message": "city not found"}'),
    (12, "not json"),
    (13, ""),
    (14, '{"dt": 15'),
    (15, _variant(main="warm")),
    (16, _variant(weather="rain")),
    (17, _variant(weather=[5, {"id": 1, "icon": "x", "main": "m", "description": "d"}])),
    (18, _variant(main__temp="23.5")),
    (19, "[1, 2]"),
    (20, "null"),
    (21, _variant(name="São José, \"Centro\"")),
]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(
        [(rid, f"City{rid},BR", 200, body) for rid, body in CASES],
        "request_id bigint, city_query string, http_status int, body string",
    ).withColumn("requested_at", F.timestamp_seconds(F.col("request_id") + 1_700_000_000))


def test_validation_matches_python_checker_on_cases(cases):
    got = {r.request_id: (r.valid, list(r.errors)) for r in w.json_validate(w.checked(cases)).collect()}
    for rid, body in CASES:
        want = py_errors(body)
        assert got[rid] == (not want, want), (rid, body)


def test_validation_matches_python_checker_on_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        payloads = spark.read.parquet(f"{folder}/weather_payloads.parquet")
        got = {r.request_id: list(r.errors) for r in w.json_validate(w.checked(payloads)).collect()}
        want = {r.request_id: py_errors(r.body) for r in payloads.select("request_id", "body").collect()}
        assert got == want


def test_snapshot_values(cases):
    rows = {r.REQUEST_ID: r for r in w.flatten_snapshot(w.checked(cases)).collect()}
    first = rows[1]
    assert first.CITY == "Testville"
    assert first.TEMPERATURE == pytest.approx(23.5)
    assert first.HUMIDITY == 70.0
    assert first.WEATHER_DESCRIPTION == "light rain\\nmist"
    assert len(first.WEATHER_DESCRIPTION) == 16
    assert first.TIMESTAMP.isoformat().startswith("2023-11-14T22:13:20")
    assert rows[2].HUMIDITY == 70.0 and rows[3].HUMIDITY == 70.0
    assert rows[9].WEATHER_DESCRIPTION is None
    assert rows[18].TEMPERATURE == pytest.approx(23.5)
    assert set(rows) == {1, 2, 3, 9, 10, 18, 21}


def test_snapshot_load_replaces_table_and_keeps_rejects(spark, cases, tmp_path):
    root = str(tmp_path / "weather")
    first = jobs.load_snapshot(cases, root).collect()
    assert {r.REQUEST_ID for r in first} == {1, 2, 3, 9, 10, 18, 21}
    assert spark.table(jobs.WEATHER_TABLE).columns == list(w.SNAPSHOT_COLUMNS)
    again = jobs.load_snapshot(cases.where("request_id <= 3"), root).collect()
    assert {r.REQUEST_ID for r in again} == {1, 2, 3}
    rejects = {r.request_id: list(r.errors) for r in spark.table(jobs.REJECTS_TABLE).collect()}
    assert set(rejects) == set()  # the second load had no rejects
    with pytest.raises(ValueError):
        jobs.load_snapshot(cases.where("request_id = 12"), str(tmp_path / "none"))


def test_csv_round_trip_is_exact(cases, tmp_path):
    rows = w.flatten_snapshot(w.checked(cases))
    back = jobs.csv_round_trip(rows, str(tmp_path / "csv"))
    assert back.columns == list(w.SNAPSHOT_COLUMNS)
    assert bag(back.collect()) == bag(rows.collect())


def test_csv_round_trip_on_table(spark, sf001):
    back = jobs.weather_csv_round_trip(spark, sf001)
    direct = w.flatten_snapshot(w.checked(spark.read.parquet(f"{sf001}/weather_payloads.parquet")))
    assert bag(back.collect()) == bag(direct.collect())


def test_history_append_is_idempotent(spark, sf001, tmp_path):
    checked = w.checked(spark.read.parquet(f"{sf001}/weather_payloads.parquet"))
    at = str(tmp_path / "history")
    added = jobs.append_history(checked, at)
    assert added > 0
    assert jobs.append_history(checked, at) == 0
    hist = spark.read.parquet(at)
    assert hist.count() == hist.select("CITY_ID", "TIMESTAMP").distinct().count() == added


def test_latest_per_city_prefers_newer_observation(spark):
    def body(city_id, dt, temp):
        b = json.loads(json.dumps(SAMPLE))
        b.update(id=city_id, dt=dt)
        b["main"]["temp"] = temp
        return json.dumps(b)

    # Invented requests: request 3 comes late but observes an older time.
    rows = [
        (1, "A,BR", 200, body(7, 1000, 10.0), 100),
        (2, "A,BR", 200, body(7, 2000, 20.0), 200),
        (3, "A,BR", 200, body(7, 1500, 15.0), 300),
        (4, "B,BR", 200, body(8, 1000, 30.0), 100),
        (5, "B,BR", 200, body(8, 1000, 31.0), 150),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, city_query string, http_status int, body string, r long")
    df = df.withColumn("requested_at", F.timestamp_seconds("r")).drop("r")
    latest = {r.CITY_ID: r.TEMPERATURE for r in w.latest_per_city(w.observations(w.checked(df))).collect()}
    assert latest == {7: 20.0, 8: 31.0}
    summary = w.daily_city_summary(w.distinct_observations(w.observations(w.checked(df)))).collect()
    by_city = {r.CITY_ID: (r.OBSERVATIONS, r.TEMP_MIN, r.TEMP_MAX) for r in summary}
    assert by_city == {7: (3, 10.0, 20.0), 8: (1, 31.0, 31.0)}


def _py_int(v):
    if isinstance(v, str):
        return int(v.strip().split(".")[0])
    return int(v)


def _py_num(v):
    return float(v.strip()) if isinstance(v, str) else float(v)


def _py_leaf(v, kind):
    return v if kind == "text" else _py_int(v) if kind == "integer" else _py_num(v)


def test_flatten_full_matches_python(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    want = []
    for r in payloads.select("request_id", "body").collect():
        if py_errors(r.body):
            continue
        b = json.loads(r.body)
        leaves = []
        for path, kind in w.leaf_paths(w.WEATHER_RESPONSE):
            node = b
            for part in path.split("."):
                node = node[part]
            leaves.append(_py_leaf(node, kind))
        descs = [item["description"] for item in b["weather"]]
        when = __import__("datetime").datetime.fromtimestamp(_py_int(b["dt"]), __import__("datetime").timezone.utc)
        want.append((r.request_id, *leaves, len(descs), "\\n".join(descs) if descs else None, when))
    got = w.flatten_full(w.checked(payloads))
    assert got.columns[:3] == ["REQUEST_ID", "DT", "ID"] and got.columns[-1] == "OBSERVED_AT"
    assert bag(got.collect()) == bag(want)


def test_rejects_by_reason_matches_python(spark, odd):
    payloads = spark.read.parquet(f"{odd}/weather_payloads.parquet")
    by_path = {}
    for r in payloads.select("request_id", "http_status", "body").collect():
        for path in py_errors(r.body):
            n, statuses = by_path.get(path, (0, set()))
            by_path[path] = (n + 1, statuses | {r.http_status})
    want = [(p, n, sorted(s)) for p, (n, s) in by_path.items()]
    assert bag(w.rejects_by_reason(w.checked(payloads)).collect()) == bag(want)


def test_history_and_daily_summary_match_python(spark, odd):
    payloads = spark.read.parquet(f"{odd}/weather_payloads.parquet")
    best = {}
    for r in payloads.collect():
        if py_errors(r.body):
            continue
        b = json.loads(r.body)
        key = (_py_int(b["id"]), _py_int(b["dt"]))
        rank = (r.requested_at, r.request_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b["name"], _py_num(b["main"]["temp"]))
    history = w.distinct_observations(w.observations(w.checked(payloads)))
    got = {(r.CITY_ID, int(r.TIMESTAMP.timestamp())): (r.CITY, r.TEMP_VALUE) for r in history.collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}
    days = {}
    for (city, ts), (_, _, temp) in best.items():
        key = (city, __import__("datetime").date(1970, 1, 1) + __import__("datetime").timedelta(days=ts // 86400))
        days.setdefault(key, []).append(temp)
    want = [(c, d, len(t), min(t), max(t), sum(t) / len(t)) for (c, d), t in days.items()]
    assert bag(w.daily_city_summary(history).collect()) == bag(want)


def test_integer_text_beyond_64_bits_is_rejected(spark):
    def body(humidity):
        b = json.loads(json.dumps(SAMPLE))
        b["main"]["humidity"] = humidity
        return json.dumps(b)

    rows = [(i, "A,BR", None, 200, body(v)) for i, v in enumerate(["70", "9" * 20, 70])]
    df = spark.createDataFrame(rows, "request_id long, city_query string, requested_at timestamp, http_status int, body string")
    ok = {r.request_id: r for r in w.checked(df).collect()}
    assert [bool(ok[i].check.valid) for i in range(3)] == [True, False, True]


def test_only_one_object_is_valid(spark):
    good = json.dumps(SAMPLE)
    # Bodies made up around a valid object: white space may surround it, and of
    # a repeated key the last value counts.
    bodies = {
        f" \n{good}\t ": [],
        good + " trailing": ["$"],
        good + good: ["$"],
        good + "," + good: ["$"],
        good + "],[1": ["$"],
        good + ',"0"': ["$"],
        good + ',"0"]': ["$"],
        "[" + good + "]": ["$"],
        good[:-1] + ', "name": "Last"}': [],
        good[:-1] + ', "name": 5}': ["name"],
    }
    configure(spark)
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string").withColumn("http_status", F.lit(200))
    got = w.json_validate(w.checked(rows)).collect()
    assert [r.errors for r in sorted(got)] == list(bodies.values())


def test_empty_city_survives_the_csv(spark, tmp_path):
    body = _variant(name="", weather=[{"id": 1, "icon": "x", "main": "m", "description": ""}])
    rows = w.flatten_snapshot(w.checked(spark.createDataFrame([(1, 200, body)], "request_id bigint, http_status int, body string")))
    back = jobs.csv_round_trip(rows, str(tmp_path / "csv")).first()
    assert (back.CITY, back.WEATHER_DESCRIPTION) == ("", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_python(spark, folder):
    d = data_dir(folder)
    payloads = spark.read.parquet(f"{d}/weather_payloads.parquet").collect()
    days = sorted({r.requested_at.date() for r in payloads})
    wanted = {
        (city, days[0] + dt.timedelta(n)): [0, 0]
        for city in {r.city_query for r in payloads} for n in range((days[-1] - days[0]).days + 1)
    }
    for r in payloads:
        wanted[r.city_query, r.requested_at.date()][bool(py_errors(r.body))] += 1
    got = jobs.weather_city_coverage(spark, d)
    assert got.columns == ["city_query", "request_date", "valid", "rejected", "missing"]
    assert {(r[0], r[1]): list(r[2:4]) for r in got.collect()} == wanted
    assert all(r.missing == (r.valid + r.rejected == 0) for r in got.collect())
    assert w.city_coverage(w.checked(spark.read.parquet(f"{d}/weather_payloads.parquet").limit(0))).count() == 0
