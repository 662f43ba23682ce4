"""Web archives round trip, and tool calls of small chats made up here."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from stocksight.llm import warc
from stocksight.llm.tool_calls import link_tool_calls
from stocksight.llm.warc import digest_of, read_warc, write_warc

PAGES = [(5, "http://a/ü x\r\n", "<p>ä</p>"), (2, None, "<p>ä</p>"), (9, "http://b", None),
         (1, "http://c", ""), (7, "http://d", "x" * 100_000), (8, "http://e", "x" * 100_000),
         (8, "http://e", "x" * 100_000)]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    names = []
    for run in ("one", "two"):
        folder = str(tmp_path / run)
        manifest = write_warc(pages.repartition(3), folder, pages_per_shard=2, file_bytes=100)
        found = sorted(read_warc(manifest, folder).collect(), key=lambda r: r.page_id)
        files = sorted(glob.glob(f"{folder}/*.warc.gz"))
        names.append([(f.rpartition("/")[2], open(f, "rb").read()) for f in files])
    assert names[0] == names[1]
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (1, "response", None), (2, "response", None), (5, "revisit", 2), (7, "response", None),
        (8, "revisit", 7), (8, "revisit", 7), (9, "revisit", 1)]
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.page_id]), digest_of(payloads[r.page_id]))
        assert r.payload == (payloads[r.page_id] if r.record_type == "response" else None)


def test_one_very_high_id_leaves_shards_even(spark, tmp_path, monkeypatch):
    pages = spark.range(400).selectExpr("if(id = 7, 1L << 61, id - 50) as page_id", "'u' as url",
                                        "cast(id as string) as html")
    for most, largest in ((4096, 20), (5, 79)):  # the last of five ranges: 79 pages and the far one
        monkeypatch.setattr(warc, "MOST_RANGES", most)
        folder = str(tmp_path / str(most))
        manifest = write_warc(pages, folder, pages_per_shard=20)
        sizes = manifest.groupBy("shard").agg(F.sum("records").alias("n"))
        assert sizes.agg(F.max("n")).first()[0] == largest
        assert read_warc(manifest, folder).select("page_id").distinct().count() == 400


def test_no_pages_and_missing_ids(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    none = write_warc(pages.where("page_id < 0"), str(tmp_path / "none"))
    assert read_warc(none, str(tmp_path / "none")).count() == 0
    folder = str(tmp_path / "some")
    lost = pages.selectExpr("if(page_id > 7, null, page_id) as page_id", "url", "html")
    found = read_warc(write_warc(lost, folder, pages_per_shard=1), folder).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in found), key=str) == [
        (1, "response", None), (2, "response", None), (5, "revisit", 2), (7, "response", None),
        (None, "revisit", 1), (None, "revisit", 7), (None, "revisit", 7)]
    folder = str(tmp_path / "all")
    found = read_warc(write_warc(pages.selectExpr("null as page_id", "url", "html"), folder), folder)
    assert [r.record_type for r in found.collect()] == ["response"] * len(PAGES)


def test_tool_calls(spark):
    def call(i, after=None, name="add", **arguments):
        return {"id": i, "name": name, "arguments": arguments, "after": after}

    rows = [(1, 3, "assistant", {"tool_calls": [call("c", "b", x=1), call("b", "a", x=2)]}),
            (1, 1, "assistant", {"tool_calls": [call("a", x="no")]}),
            (1, 4, "tool", {"tool_call_id": "b", "content": "3"}),
            (1, 5, "tool", {"tool_call_id": "c", "content": "4"}),
            (1, 2, "tool", {"tool_call_id": "a", "content": "5"}),
            (1, 6, "tool", {"tool_call_id": "z", "content": "6"}),
            (2, 1, "assistant", {"tool_calls": [call("a", "b", x=1), call("b", "a", x=1)]})]
    data = [(c, t, r, json.dumps(x)) for c, t, r, x in rows] + [(3, 1, "assistant", "hello"), (3, 2, None, None)]
    messages = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = link_tool_calls(messages, schema).collect()
    assert [(r.conv_id, r.level, r.call_id, r.status) for r in found] == [
        (1, None, "z", "orphan"), (1, 0, "a", "invalid"), (1, 1, "b", "ok"), (1, 2, "c", "ok"),
        (2, None, "a", "cycle"), (2, None, "b", "cycle")]
    assert found[1].problems == ["arguments.x: not integer"]
    assert found[2].message == '{"after":"a","arguments":{"x":2},"id":"b","name":"add","result":"3"}'


def test_tool_calls_without_identifier_or_chat(spark):
    # Chat turns made up for the test.
    def calls(*ids):
        return json.dumps({"tool_calls": [{"id": i, "name": "add", "arguments": {}, "after": after}
                                          for i, after in ids]})

    data = [(1, 1, "assistant", calls(("a", None), (None, "a"), (None, None))),
            (1, 2, "tool", '{"tool_call_id": "a", "content": "1"}'), (1, 3, "tool", '{"content": "2"}'),
            (1, 4, "tool", "plain"), (1, None, "assistant", calls(("b", None))),
            (None, 1, "assistant", calls(("a", None), ("c", "a"))),
            (None, 2, "tool", '{"tool_call_id": "a", "content": "3"}')]
    messages = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    found = [(r.conv_id, r.level, r.turn, r.place, r.call_id, r.status, json.loads(r.message).get("result"))
             for r in link_tool_calls(messages, {"add": {}}).collect()]
    assert found == [
        (None, 0, 1, 0, "a", "ok", "3"), (None, 1, 1, 1, "c", "unanswered", None),
        (1, None, 3, None, None, "unidentified", "2"), (1, None, 4, None, None, "unidentified", "plain"),
        (1, 0, None, 0, "b", "unanswered", None), (1, 0, 1, 0, "a", "ok", "1"),
        (1, 0, 1, 2, None, "unidentified", None), (1, 1, 1, 1, None, "unidentified", None)]


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    folder = str(tmp_path / "many")
    pages = spark.range(200).selectExpr("id as page_id", "'http://a' as url", "repeat(string(id), 50) as html")
    records = read_warc(write_warc(pages, folder, pages_per_shard=10), folder)
    assert records.selectExpr("spark_partition_id() as task").distinct().count() >= 10
    assert records.count() == 200


def test_arguments_that_are_no_json_text(spark):
    # Model output made up for the test: half an emoji, deep nesting, no number, and limits of a schema.
    texts = {'{"q": "\\ud83d"}': "half a character", "[" * 200_000 + "]" * 200_000: "nested too deeply",
             '{"q": NaN}': "not JSON", '{"n": 1.0}': None, '{"n": 11}': "beyond maximum", '{"n": true}': "not integer",
             '{"q": "\\ud83d\\ude00"}': None}
    data = [(i, 1, "assistant", json.dumps({"tool_calls": [{"id": "a", "name": "add", "arguments": text}]}))
            for i, text in enumerate(texts)]
    messages = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    schema = {"type": ["object", "array"], "properties": {"n": {"type": "integer", "maximum": 10}}}
    found = link_tool_calls(messages, {"add": schema}).collect()
    for row, (text, problem) in zip(found, texts.items(), strict=True):
        assert (problem or "") in "".join(row.problems) and bool(row.problems) == bool(problem)
        assert row.status == ("invalid" if problem else "unanswered") or row.problems
        assert json.loads(row.message)["arguments"] == (json.loads(text) if not problem or "n" in text[:4] else text)
    with pytest.raises(ValueError, match="pattern"):
        link_tool_calls(messages, {"add": {"properties": {"q": {"pattern": "a+"}}}})
