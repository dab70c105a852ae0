"""Repeated words, conversation beginnings and address rules against brute-force versions on invented rows."""

import hashlib
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from storelens.llm.periodic_runs import collapse_runs, runs_in_text, summarize_runs
from storelens.llm.prefix_trie import prefix_trie
from storelens.llm.spilling_queue import SpillingQueue
from storelens.llm.url_rules import filter_urls


def brute_runs(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            at += at == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(600):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
        if words:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randrange(3, 9)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))]
        for least in (1, 6, 24):
            assert [(s, p, n) for s, n, p in runs_in_text(words, least, 3)] == brute_runs(words, least, 3)


def test_collapsed_documents(documents, spark):
    # Made-up texts with runs, one inside another among them.
    looped = ["go on " * 20, "x " * 30_000, "start " + ("a b c d e f g h i j " + "la " * 26) * 4 + "end"]
    docs = documents.select("doc_id", "text", "source").union(
        spark.createDataFrame([(1_000 + i, t, "runs") for i, t in enumerate(looped)], "doc_id long, text string, source string"))
    found = collapse_runs(docs.withColumnRenamed("source", "runs"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    expected, summary = Counter(), Counter()
    for r in docs.collect():
        words = (r.text or "").encode().split()
        runs = [] if len(words) > 5_000 and words[0] != b"x" else [(0, 1, 30_000)] if words[:1] == [b"x"] else brute_runs(words, 24, 3)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected[(r.doc_id, None if r.text is None else kept)] += 1
        best = min(((-Fraction(length, period), start, period, length) for start, period, length in runs), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        summary[(r.doc_id, len(runs), *((best[1], best[3], best[2], 1000 * best[3] // best[2]) if best else [None] * 4),
                 hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())] += 1
    assert Counter((r.doc_id, r.collapsed) for r in found.collect()) == expected
    assert Counter(map(tuple, summarize_runs(found).collect())) == summary
    assert collapse_runs(docs.where("false")).count() == 0


def test_queue_spills_and_keeps_its_order():
    rng, queue, held, taken = random.Random(2), SpillingQueue(most=10, block=3), [], []
    for _ in range(2_000):
        if held and rng.random() < 0.4:
            assert queue.peek() == min(held)
            taken.append(queue.pop())
            held.remove(taken[-1])
        else:
            held.append((rng.randrange(50), rng.randrange(3)))
            queue.push(held[-1])
    assert queue.spills > 10 and [queue.pop() for _ in sorted(held)] == sorted(held) and queue.peek() is None


def brute_trie(rows, ids):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {i: tuple(t[2:] for t in sorted(turns[i])) for i in ids}
    members = defaultdict(list)
    for i, said in whole.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(i)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, some in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(some) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(i) for i in sorted(members[node]) if whole[i] == node)
    return Counter((min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node], leaves[node],
                    saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, some in members.items())


@pytest.mark.parametrize("most, queue", [(100_000, 200_000), (3, 2)])
def test_trie_matches_brute_force(spark, most, queue):
    # Made-up chats: shared beginnings, one that is copied often, one of many turns, gaps, nulls and repeated turns.
    rng, rows = random.Random(3), []
    for i in range(80):
        rows += [(i, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "né", ""])) for turn in range(rng.randrange(1, 7))]
    rows += [(i, turn, "user", "copied") for i in range(200, 230) for turn in range(5)]
    rows += [(300, turn, "user", str(turn % 7)) for turn in range(160)]
    rows += [(5, None, None, None), (5, None, "user", "first"), (6, 2, "bot", "again"), (6, 2, "bot", "again")]
    table = spark.createDataFrame(rows + [(None, 0, "user", "nobody's")], "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(1,), (900,), (901,), (None,)], "conv_id long")
    got = prefix_trie(table, silent, most, queue)
    assert Counter(map(tuple, got.collect())) == brute_trie(rows, {r[0] for r in rows} | {900, 901})
    if most == 3:
        assert prefix_trie(table.where("false")).count() == 0
        assert [r.n_convs for r in prefix_trie(table.where("false"), silent.where("conv_id = 1")).collect()] == [1]


def test_rules_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["a.org", "b.a.org", "org", "x.b.a.org", "ba.org", "com", "A.Org", "a.org:80", ""]
    paths = ["", "/", "/x", "/x/y", "/xy", "/é/ü/1", "/x/y?x=/x/y", "#/x"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(200)] + [None, "", "a.org/x", "x://", "://a.org/x\n/y"]
    pages = spark.createDataFrame([(i, u, "kept", "lost") for i, u in enumerate(urls)], "page_id long, url string, shape string, rule string")
    rules = [("org", "/", "allow"), ("A.org", "/x", "block"), ("b.a.org", "/x/y", "allow"), ("a.org", "/é/ü/", "block"), ("com", None, "block"),
             ("ba.org", "/x", "allow"), ("ba.org", "/x", "block"), (None, "/", "block"), ("x", "/", None)]
    expected = Counter()
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + (p or "")), h.lower() + (p or ""), v) for h, p, v in rules if h and v and
                f".{host}".endswith(f".{h.lower()}") and path.startswith(p or "")]
        expected[(i, url, "kept", host, path, *max(fits, default=(0, None, "unknown"))[1:])] += 1
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = filter_urls(pages, table, default="unknown")
    assert got.columns == ["page_id", "url", "shape", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, got.collect())) == expected
    assert {r.verdict for r in filter_urls(pages, table.where("false")).collect()} == {"allow"}
    assert filter_urls(pages.where("false"), table).count() == 0
