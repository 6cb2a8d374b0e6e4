import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomatch.functions.jsonfields import plain_message, whole_object
from geomatch.sources.feeds import classify_matches, classify_positions, ingest_positions
from geomatch.sources.posts import classify_posts

U = "f613c6d2-25ba-4670-9ed2-86356118959d"
T0 = dt.datetime(2026, 5, 4, 12, 0, 0, tzinfo=dt.timezone.utc)


def envelope(spark, values):
    """Made-up feed messages for the test: (partition, offset, value text or None)."""
    rows = [
        (None if v is None else bytearray(b'{"id":"x"}'), None if v is None else bytearray(v.encode()),
         "t", p, o, T0 + dt.timedelta(seconds=o), 0)
        for p, o, v in values
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestamp_type int"
    )


def ping(uuid, coords, extra=""):
    return '{"id":{"id":"%s"},"position":{"type":"Point","coordinates":%s}%s}' % (uuid, coords, extra)


def test_plain_messages_are_read_as_the_parser_reads_them(spark):
    plain = [ping(u, c) for u in (U, U.upper(), "-" * 36) for c in ("[2.5,48.8]", "[-0.0,0.10]", "[-73.916061,40.73414]", "[999.12345678901234567,1.0]")]
    other = [ping(U, c) for c in ("[-0,1.5]", "[2,48]", "[1e1,2.5]", "[02.5,48.8]", "[2.5, 48.8]", "[2.5,48.8,1.5]", '["2.5",48.8]', "[.5,1.5]")]
    other += [plain[0] + "\n", " " + plain[0], plain[0] + "}", plain[0][:-1], ping(U, "[2.5,48.8]", ',"x":1'), ping(U[:-1], "[2.5,48.8]"), ""]
    texts = spark.createDataFrame([(t,) for t in plain + other], "text string")
    parsed = whole_object(F.col("text"), "id: struct<id: string>, position: struct<type: string, coordinates: array<double>>")
    rows = texts.select("text", plain_message(F.col("text"), "id").alias("cut"), parsed.alias("parsed")).collect()
    assert {r["text"] for r in rows if r["cut"]} == set(plain)
    assert all(str(r["cut"]) == str(r["parsed"]) for r in rows if r["cut"])


def test_decoding_loads_no_table_of_letters(spark):
    # Spark's lower() takes seconds at its first use in every process.
    plan = ingest_positions(envelope(spark, [(0, 1, ping(U, "[2.5,48.8]"))]))._jdf.queryExecution().optimizedPlan().toString()
    assert "lower(" not in plan


def test_position_reasons(spark):
    cases = [
        (0, 1, ping(U, "[2.5,48.8]")),
        (0, 2, None),
        (0, 3, '{"id":{"id":"%s"},"position":{"type":"Point","coordinates":[2.5,' % U),
        (0, 4, "[1,2]"),
        (0, 5, ping("not-a-uuid", "[2.5,48.8]")),
        (0, 6, ping(U, "[2.5]")),
        (0, 7, ping(U, '["2.5",48.8]')),
        (0, 8, ping(U, "[2.5,91]")),
        (0, 9, ping(U, "[NaN,48.8]")),
        (0, 10, ping(U.upper(), "[2.5, 48.8]", ',"note":"' + "x" * 3000 + '"')),
        (0, 11, '  {"position":{"coordinates":[2.5,48.8],"type":"Point"},"id":{"id":"%s"}}  ' % U),
        (0, 12, '{"id":"%s","position":{"type":"Point","coordinates":[2.5,48.8]}}' % U),
        (0, 13, ping(U, "[2.5,48.8,3]")),
        (0, 14, ping(U, "[181,48.8]")),
        (0, 15, '{"id":{"id":"%s"},"position":{"type":"point","coordinates":[2.5,48.8]}}' % U),
        (0, 16, "{}"),
        (0, 17, ping(U, "[2.5,48.8]") + ',{"_end":true}] and more'),
        (0, 1, ping(U, "[2.5,48.8]")),
    ]
    got = {r["offset"]: r["reason"] for r in classify_positions(envelope(spark, cases)).collect()}
    assert got == {
        1: "ok", 2: "null_value", 3: "bad_json", 4: "bad_json", 5: "bad_id", 6: "bad_position",
        7: "bad_position", 8: "bad_position", 9: "bad_position", 10: "ok", 11: "ok", 12: "bad_id",
        13: "bad_position", 14: "bad_position", 15: "bad_position", 16: "bad_id", 17: "bad_json",
    }
    typed = ingest_positions(envelope(spark, cases)).orderBy("offset").collect()
    assert [r["offset"] for r in typed] == [1, 10, 11]
    assert all(r["taxi_id"] == U for r in typed)
    assert (typed[0]["lon"], typed[0]["lat"]) == (2.5, 48.8)


def test_ride_posts(spark):
    # Made-up rider posts for the test.
    posts = [
        (1, T0, '{"lat": 48.8, "lon": 2.3, "id": "%s"}' % U.upper()),
        (2, T0, None),
        (3, T0, '{"lat": "48.8", "lon": 2.3, "id": "%s"}' % U),
        (4, T0, '\n  {"id": "%s", "lon": 2.3, "lat": 48.8, "extra": [1,2]}\n' % U),
        (5, T0, '{"lat": 98.8, "lon": 2.3, "id": "%s"}' % U),
        (6, T0, '{"lat": 48.8, "lon": 2.3}'),
        (7, T0, '{"lat": 48.8, "lon": 2.3, "id": "%s"' % U),
    ]
    df = spark.createDataFrame(posts, "post_id bigint, received_at timestamp, body string")
    got = {r["post_id"]: (r["reason"], r["person_id"]) for r in classify_posts(df).collect()}
    assert got[1] == ("ok", U) and got[4][0] == "ok"
    assert [got[i][0] for i in (2, 3, 5, 6, 7)] == ["null_body", "bad_position", "bad_position", "bad_id", "bad_json"]


def _feed_folder(spark, folder, bad_position):
    """Made-up captured feeds in ``folder``: one ping (valid or not), one request, no matches."""
    pos = ping(U, "[2.29,48.85]") if not bad_position else ping(U, '["2.29",48.85]')
    req = '{"personId":{"id":"%s"},"position":{"type":"Point","coordinates":[2.29,48.85]}}' % U
    envelope(spark, [(0, 1, pos)]).write.parquet(f"{folder}/position_feed.parquet")
    envelope(spark, [(0, 1, req)]).write.parquet(f"{folder}/request_feed.parquet")
    envelope(spark, []).write.parquet(f"{folder}/match_feed.parquet")


def test_runs_fail_on_invalid_messages_when_asked(spark, scratch):
    import pytest

    from geomatch.plans import feed_jobs, match_jobs

    good, bad = f"{scratch}/good", f"{scratch}/bad"
    _feed_folder(spark, good, bad_position=False)
    _feed_folder(spark, bad, bad_position=True)
    counts = {(r["feed"], r["reason"]): r["messages"]
              for r in feed_jobs.validation_report(spark, good, fail_on_invalid=True).collect()}
    assert counts == {("position_feed", "ok"): 1, ("request_feed", "ok"): 1}
    assert match_jobs.match_feeds_batch_job(spark, good, fail_on_invalid=True).count() == 1
    with pytest.raises(feed_jobs.BadInputError):
        feed_jobs.validation_report(spark, bad, fail_on_invalid=True)
    with pytest.raises(feed_jobs.BadInputError):
        match_jobs.match_feeds_batch_job(spark, bad, fail_on_invalid=True)
    # Without the flag the invalid ping is only counted.
    counts = {(r["feed"], r["reason"]): r["messages"] for r in feed_jobs.validation_report(spark, bad).collect()}
    assert counts[("position_feed", "bad_position")] == 1


@pytest.mark.parametrize("change", [
    lambda v: v + b" trailing",
    lambda v: v + v,
    lambda v: v + b',{"x":1}',
    lambda v: v + b'] {"x":1}',
    lambda v: v.replace(b'"', b"'"),
    lambda v: v[:-1] + b',"note":"\xff"}',
    lambda v: v[:-1] + b',"note":NaN}',
])
def test_only_one_whole_json_object_is_accepted(spark, change):
    # Messages broken on purpose for the test.
    from geomatch.sources.feeds import ENVELOPE_DDL, classify_positions

    taxi = "6f1c2d3e-4a5b-4c6d-8e7f-90a1b2c3d4e5"
    good = f'{{"id":{{"id":"{taxi}"}},"position":{{"type":"Point","coordinates":[1.5,2.5]}}}}'.encode()
    now = dt.datetime(2026, 5, 4)
    rows = [(None, v, "t", 0, i, now, 0) for i, v in enumerate([good, b" " + good + b"\n", change(good), good.replace(b"e5", b"e5\\n")])]
    found = {r.offset: r.reason for r in classify_positions(spark.createDataFrame(rows, ENVELOPE_DDL)).collect()}
    assert found == {0: "ok", 1: "ok", 2: "bad_json", 3: "bad_id"}


def test_tabs_around_track_fields_are_trimmed(spark):
    from geomatch.sources.tracks import load_tracks

    files = spark.createDataFrame([("a", "6f1c2d3e-4a5b-4c6d-8e7f-90a1b2c3d4e5\t,\t1.5 ,2.5\t\n")], "path string, body string")
    assert [(r.lon, r.lat) for r in load_tracks(files).collect()] == [(1.5, 2.5)]


def test_ids_and_points_have_to_be_objects(spark):
    # Messages broken on purpose for the test: objects written as strings that hold JSON.
    entity, point = '{"id":"%s"}' % U, '{"type":"Point","coordinates":[2.5,48.8]}'
    quoted = lambda text: '"' + text.replace('"', '\\"') + '"'
    cases = [(entity, point), (quoted(entity), point), (entity, quoted(point)), (entity, point.replace("2.5", "NaN"))]
    values = [(0, i, '{"id":%s,"position":%s}' % case) for i, case in enumerate(cases)]
    got = {r["offset"]: r["reason"] for r in classify_positions(envelope(spark, values)).collect()}
    assert got == {0: "ok", 1: "bad_id", 2: "bad_position", 3: "bad_position"}

    both = '{"personId":%s,"position":%s}' % (entity, point)
    taxi = '{"id":%s,"position":%s}' % (entity, point)
    pairs = [(both, taxi), (quoted(both), taxi), (both, '{"id":%s,"position":%s}' % (entity, quoted(point)))]
    values = [(0, i, '{"bufferedPerson":%s,"taxi":%s}' % pair) for i, pair in enumerate(pairs)]
    got = {r["offset"]: r["reason"] for r in classify_matches(envelope(spark, values)).collect()}
    assert got == {0: "ok", 1: "bad_id", 2: "bad_position"}


def test_strict_ingest_names_the_first_invalid_message_and_publishes_nothing(spark, scratch):
    from geomatch.plans import feed_jobs

    good, bad = ping(U, "[2.5,48.8]"), ping(U, "[2.5]")
    envelope(spark, [(1, 3, None), (0, 9, bad), (0, 7, good), (0, 11, "[]")]).write.parquet(f"{scratch}/bad/position_feed.parquet")
    envelope(spark, [(0, 7, good), (0, 8, good)]).write.parquet(f"{scratch}/good/position_feed.parquet")
    with pytest.raises(feed_jobs.InvalidMessageError, match="partition 0, offset 9: bad_position"):
        feed_jobs.publish_valid_positions(spark, f"{scratch}/bad", f"{scratch}/out")
    feed_jobs.publish_valid_positions(spark, f"{scratch}/good", f"{scratch}/out")  # fails if anything were there
    assert spark.read.parquet(f"{scratch}/out").count() == 2
    report = feed_jobs.strict_ingest_positions_job(spark, f"{scratch}/bad").collect()
    assert [(r.partition, r.offset, r.reason) for r in report] == [(0, 9, "bad_position")]
    assert feed_jobs.strict_ingest_positions_job(spark, f"{scratch}/good").count() == 0


def test_match_message_is_parsed_once(spark, capsys):
    """One parse for the value and one for the key, however many fields are read."""
    classify_matches(envelope(spark, [(0, 1, "{}")])).explain()
    assert capsys.readouterr().out.count("from_json(") == 2
