"""Exact vector search, WARC round trips and tool calls."""

import json
import random
from hashlib import sha1

import numpy as np
import pytest

from symptomix.llm import vector_search
from symptomix.llm.tool_calls import format_chats
from symptomix.llm.vector_search import top_matches
from symptomix.llm.warc import read_archives, write_archives
from symptomix.session import new_run_dir


def brute_force(rows, k):
    rows = [(i, np.floor(256 * np.array(v, float))) for i, v in rows
            if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, q in {i: q for i, q in rows if i % 50 == 0}.items():
        best = sorted((-int(v @ q), j) for j, v in rows if j != i and len(v) == len(q))[:k]
        found |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(best)}
    return found


@pytest.mark.parametrize("name", ["sf0.1", "odd", "made up"])
def test_search_equals_brute_force(spark, data_root, monkeypatch, name):
    if name == "made up":
        rng = np.random.default_rng(1)
        rows = [(i, rng.normal(size=8).tolist()) for i in range(3000)] + [(i, [0.5] * 8) for i in range(3000, 4000)]
        rows += [(5000, None), (5050, []), (5100, [None] * 8), (5150, [float("nan")] * 8), (5200, [float("inf")] + [0.0] * 7), (5250, [1.0, 2.0]), (5251, [1.0, 2.0])]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    else:
        vectors = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").distinct()
        rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    monkeypatch.setattr(vector_search, "PAGE", 32)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    found = top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 5))


def test_search_in_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_matches(none, none).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd", "made up"])
def test_archives_give_the_pages_back(spark, data_root, name):
    if name == "made up":
        rng = random.Random(4)
        html = ["".join(rng.choices("é\r\nWARC/1.1 x", k=rng.choice([5, 999, 1200]))) for _ in range(40)] + [None, "", "WARC/1.1\r\n\r\n" * 200]
        pages = spark.createDataFrame([(i, None if i % 7 == 0 else f"http://a.example/{i}\r\n", h) for i, h in enumerate(html * 3)],
                                      "page_id long, url string, html string").repartition(3)
    else:
        pages = spark.read.parquet(f"{data_root}/{name}/pages.parquet")
    folder = new_run_dir(spark, "archives")
    write_archives(pages, folder)
    found = read_archives(spark, folder).collect()
    expected = sorted((r["page_id"], (r["html"] or "").encode()) for r in pages.collect())
    newest = {h: i for i, h in expected if len(h) >= 1000}
    refers = [newest[h] if newest.get(h, i) != i else None for i, h in expected]
    assert sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or -1) for r in found) == sorted(
        (i, len(h), sha1(h).hexdigest(), "response" if to is None else "revisit", to or -1) for (i, h), to in zip(expected, refers))
    texts = dict(expected)
    assert all(r["html"].encode() == texts[r["page_id"]] for r in found if r["record_type"] == "response")


def test_no_pages(spark):
    folder = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "number"}, "b": {"type": "integer"}}, "required": ["a"], "additionalProperties": False},
           "say": {"type": "object", "properties": {"text": {"type": "string"}}}}


def test_tool_calls(spark):
    """The chat below is made up for this test."""
    calls = lambda *c: json.dumps({"tool_calls": [dict(zip(("id", "name", "arguments"), x)) for x in c]})
    answer = lambda i, text: json.dumps({"tool_call_id": i, "content": text})
    chat = [
        (1, 0, "user", "hello"), (1, 0, "system", None),
        (1, 1, "assistant", calls(("c", "say", {"text": "${b}"}), ("b", "say", {"text": "${a}", "z": {"y": 1, "x": [2, 1]}}), ("a", "add", {"b": 2, "a": 1.5}))),
        (1, 2, "tool", answer("a", "3.5")), (1, 3, "tool", answer("b", "x")), (1, 4, "tool", answer("c", "later")), (1, 3, "tool", answer("c", "first")),
        (1, 5, "tool", answer("lost", "?")), (1, 6, "assistant", calls(("a", "add", {"a": 1}))),
        (2, 1, "assistant", calls(("p", "say", {"text": "${q}"}), ("q", "say", {"text": "${p}"}), (None, "say", {}), ("r", "fly", {}), ("s", "add", {"b": 1}),
                                  ("t", "add", {"a": 1, "c": 1}), ("u", "add", {"a": "1"}), ("v", "say", {}))),
        (2, 2, "assistant", "{not json"),
    ]
    found = format_chats(spark.createDataFrame(chat, "conv_id long, turn long, role string, text string"), SCHEMAS).collect()
    by_call = {(r["conv_id"], r["turn"], r["call_id"]): r for r in found if r["status"] != "message"}
    first = {k[2]: r for k, r in by_call.items() if k[:2] == (1, 1)}
    assert {k: (r["level"], r["status"]) for k, r in first.items()} == {"a": (0, "ok"), "b": (1, "ok"), "c": (2, "ok")}
    assert first["a"]["json"] == r'{"arguments":"{\"a\":1.5,\"b\":2}","id":"a","name":"add","result":"3.5"}'
    assert json.loads(json.loads(first["b"]["json"])["arguments"])["z"] == {"x": [2, 1], "y": 1}
    assert json.loads(first["c"]["json"])["result"] == "first"
    assert by_call[1, 6, "a"]["status"] == "repeated_id" and by_call[1, 5, "lost"]["status"] == "no_call"
    assert {k[2]: r["status"] for k, r in by_call.items() if k[0] == 2} == {
        "p": "cycle", "q": "cycle", None: "no_id", "r": "unknown_tool", "s": "bad_arguments", "t": "bad_arguments", "u": "bad_arguments", "v": "no_result"}
    assert sorted(r["json"] for r in found if r["status"] == "message") == [
        '{"content":"","role":"system"}', '{"content":"hello","role":"user"}', '{"content":"{not json","role":"assistant"}']


def test_no_message_is_lost(spark):
    """The chat below is made up for this test."""
    call = lambda text: {"id": "a", "name": "say", "arguments": {"text": text}}
    said = lambda **fields: json.dumps(fields)
    chat = [
        (1, 1, "assistant", said(tool_calls=[call("x")])), (1, 1, "assistant", said(tool_calls=[call("x")])), (1, 1, "assistant", said(tool_calls=[call("y")])),
        (1, 2, "tool", said(tool_call_id="a", content="1")), (1, 2, "tool", said(tool_call_id="a", content="1")), (1, 2, "tool", said(tool_call_id="a", content="2")),
        (2, 1, "assistant", said(tool_calls=[])), (2, 2, "assistant", said(content="done", tool_calls=[])),
        (2, 3, "assistant", said(content="I will look", tool_calls=[call("z")])),
    ]
    found = format_chats(spark.createDataFrame(chat, "conv_id long, turn long, role string, text string"), SCHEMAS).collect()
    rows = sorted((r["conv_id"], r["turn"], r["position"], r["status"], json.loads(r["json"]).get("result") or json.loads(r["json"]).get("content")) for r in found)
    assert rows == [
        (1, 1, 0, "ok", "1"), (1, 1, 0, "repeated_id", None), (1, 1, 0, "repeated_id", None), (1, 2, 0, "repeated_result", "1"), (1, 2, 0, "repeated_result", "2"),
        (2, 1, 0, "message", '{"tool_calls": []}'), (2, 2, 0, "message", "done"), (2, 3, -1, "message", "I will look"), (2, 3, 0, "no_result", None)]


def test_no_chats(spark):
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), SCHEMAS).count() == 0
