"""Text operators against brute-force versions on small invented rows."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from xxhash import xxh64_intdigest

from storelens.llm import byte_pairs, jobs, substring_dedup
from storelens.llm.mixture import mix, plan_mixture
from storelens.llm.shards import shard
from storelens.llm.simhash import drop_near_duplicates, near_duplicates
from storelens.llm.substring_dedup import remove_repeated_passages
from pyspark.sql import functions as F

N = 13


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("width, flush", [(1 << 30, 4_000_000), (1 << 8, 100)])
def test_repeated_passages_match_brute_force(documents, monkeypatch, width, flush):
    # A narrow sketch lets nearly all windows through, and tasks pass on many partial results.
    monkeypatch.setattr(substring_dedup, "FLUSH_WINDOWS", flush)
    rows = documents.collect()
    key = lambda i: float("inf") if i is None else i
    first = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - N + 1):
            window = tuple(w[i:i + N])
            first[window] = min(first.get(window, key(r.doc_id)), key(r.doc_id))
    expected = Counter()
    for r in rows:
        w = words(r.text)
        gone = set()
        for i in range(len(w) - N + 1):
            if first[tuple(w[i:i + N])] < key(r.doc_id):
                gone.update(range(i, i + N))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        expected[(r.doc_id, len(w), len(gone), None if r.text is None else kept)] += 1
    got = remove_repeated_passages(documents, N, rejoin=True, max_width=width)
    assert got.columns == [*documents.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == expected
    assert sum(n for (_, _, n, _) in expected) > 100


def test_texts_without_repeats_stay_as_they_are(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = remove_repeated_passages(documents, N).where("n_removed = 0").collect()
    assert got and all(r.text == texts[r.doc_id] for r in got if r.doc_id is not None)


def test_tokens_equal_the_tokenizer_library(documents):
    ranks = byte_pairs.token_bytes(byte_pairs.read_ranks(byte_pairs.default_vocabulary()))
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_pairs.decode(byte_pairs.encode(documents)).collect()
    expected = Counter((r.doc_id, tuple(encoding.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in documents.collect())
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == expected
    assert all(r.n_tokens == len(r.ids) for r in got)


def brute_fingerprint(text):
    w = (text or "").encode().lower().split()
    runs = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, documents):
    rows = documents.collect()
    prints = {brute_fingerprint(r.text) for r in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if a != b and (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    smallest = defaultdict(lambda: None)
    for r in rows:
        at = id(group[brute_fingerprint(r.text)])
        smallest[at] = min((x for x in (smallest[at], r.doc_id) if x is not None), default=None)
    expected = Counter((r.doc_id, brute_fingerprint(r.text), smallest[id(group[brute_fingerprint(r.text)])]) for r in rows)
    got = near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == expected
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in expected}


def test_shards_are_even_and_numbered(documents):
    sized = documents.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    got = shard(sized, 4, F.col("bytes"), F.xxhash64("text"), F.col("doc_id"))
    assert got.columns == [*sized.columns, "shard", "slot"]
    rows = got.collect()
    assert len(rows) == documents.count()
    slots, size = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.bytes
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The longest text is larger than a fair share; the others even out.
    others = sorted(size.values())[:-1]
    assert max(others) - min(others) < 0.1 * max(others)


def test_equal_texts_share_a_shard_unless_they_outweigh_it(spark):
    # Made-up texts: many empty ones, pairs, a large group that fits and one that does not.
    rows = [""] * 600 + [f"pair {i // 2} " * 9 for i in range(8_000)] + ["fits " * 30] * 60 + ["too large " * 40] * 1_500
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("bytes", F.octet_length("text") + 1)
    found = shard(docs, 8, F.col("bytes"), F.xxhash64("text"), F.col("doc_id")).collect()
    shards, size, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in found:
        shards[r.text].add(r.shard)
        size[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {text[:9] for text, where in shards.items() if len(where) > 1} == {"too large"}
    assert max(size.values()) < 1.02 * min(size.values())


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, fix sources above their limit, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else share * weight[s]
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


def test_mixture_meets_its_targets(documents):
    planned = plan_mixture(documents).collect()
    sizes, taken = Counter(), Counter()
    for r in planned:
        assert r["size"] == len(words(r.text)) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    target = brute_targets(sizes)
    for r in planned:
        assert abs(r.target - target[r.source]) < 1e-6 * (1 + r.target) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)
    mixed = mix(documents.drop("size"), 3)
    assert mixed.columns == [*documents.drop("size").columns, "shard"]
    rows = mixed.collect()
    drawn = Counter()
    for r in rows:
        drawn[r.source] += len(words(r.text))
    assert drawn == +taken and {r.shard for r in rows} <= {0, 1, 2}
    assert Counter(map(tuple, mix(documents.drop("size"), 3).collect())) == Counter(map(tuple, rows))


def test_mixture_keeps_columns_with_names_of_its_own_steps(documents):
    names = ["copy", "place", "ends", "rest", "order", "size", "other", "block"]
    docs = documents.drop("size").withColumns({name: F.lit(name) for name in names})
    mixed = mix(docs, 3)
    assert mixed.columns == [*docs.columns, "shard"]
    rows = mixed.collect()
    assert rows and all(r[name] == name for r in rows for name in names)


def test_a_target_just_below_a_whole_pass_takes_the_pass(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "a"), (2, "f g h", "a"), (3, "i j k", "b")], "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in plan_mixture(docs).collect()}
    assert taken == {1: 5, 2: 3, 3: 3}
    assert sorted(r.doc_id for r in mix(docs, 2).collect()) == [1, 2, 3]


def test_mixture_job_counts_the_words_it_draws(documents, spark, tmp_path, monkeypatch):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    planned = Counter(map(tuple, plan_mixture(documents).select(*columns).collect()))
    assert Counter(map(tuple, jobs.document_mixture(spark, str(tmp_path)).collect())) == planned
    # A mix that loses a shard holds fewer words, and the counts must show it.
    draw = jobs.draw_mixture
    monkeypatch.setattr(jobs, "draw_mixture", lambda *a: draw(*a).where("shard > 0"))
    fewer = jobs.document_mixture(spark, str(tmp_path)).collect()
    assert len(fewer) == documents.count() and sum(r.taken for r in fewer) < sum(r[4] * n for r, n in planned.items())


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert remove_repeated_passages(none).count() == 0
    assert byte_pairs.decode(byte_pairs.encode(none)).count() == 0
    assert near_duplicates(none).count() == 0 and drop_near_duplicates(none).count() == 0
    assert shard(none, 8, F.lit(1), F.xxhash64("text"), F.col("doc_id")).count() == 0
    assert plan_mixture(none).count() == 0 and mix(none.drop("size")).count() == 0
