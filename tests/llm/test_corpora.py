"""Operators on whole corpora against brute force, with odd rows."""

import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, fixity, mixing, repeats, simhash

SCHEMA = "doc_id long, text string, source string, size string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], SCHEMA).repartition(5)


def words(n, seed):
    return " ".join(random.Random(seed).choices("river stone light walked under green seven maps of the old town".split(), k=n))


def test_copies(spark):
    texts = [None, "", "a", "b", "a", "A", "a ", None] + ["hot"] * 300
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(None, "b", "s"), (2, "a", "s")])
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    for keep, pick in (("largest", max), ("smallest", min)):
        rows = exact_dedup.find_copies(docs, keep, runs=7, fan_in=2).collect()
        assert len(rows) == docs.count()
        own = {i: g for g in groups.values() for i in g}
        for r in rows:
            if r.doc_id is not None:
                group = own[r.doc_id]
                assert (r.keep_id, r.group_size) == (pick(i for i in group if i is not None), len(group))
                assert r.kept == (r.doc_id == r.keep_id)
        left = exact_dedup.drop_copies(docs, keep)
        assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    parts = (text or "").lower().split()
    parts = [" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    texts = [None, "", "one two", "ONE two"] + [words(300, k) for k in range(30)]
    texts += [t.replace("river", "lake", 1) for t in texts[4:34]] + [texts[5]] * 40
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)])
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # spread the smallest id along links until nothing changes
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == root:
            break
        root = new
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [(rows[i].fingerprint, rows[i].component_id) for i in range(len(texts))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(root)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_shards_lose_no_link(spark):
    random.seed(6)
    centres = [random.getrandbits(64) for _ in range(40)]
    values = {c ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for c in centres for _ in range(20)}
    signed = lambda v: v - 2**64 if v >> 63 else v
    fps = spark.createDataFrame([(signed(v),) for v in values], "fp long")

    def groups(links):
        joined = {signed(v): signed(v) for v in values}

        def top(v):
            while joined[v] != v:
                v = joined[v]
            return v

        for a, b in links:
            joined[top(a)] = top(b)
        found = defaultdict(set)
        for v in joined:
            found[top(v)].add(v)
        return sorted(map(sorted, found.values()))

    links = [(r.a, r.b) for r in simhash.find_links(fps, 2, shard_rows=8).collect()]
    assert groups(links) == groups((signed(a), signed(b)) for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_mix_follows_targets(spark):
    sizes = {"a": 300, "b": 300, "c": 20, None: 100}
    rows = [(k, words(20 + k % 30, k), s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = table(spark, [*rows, (5000, None, "a"), (5001, " ", "c")])
    mix = mixing.mix(docs).collect()
    assert len(mix) == docs.count()
    taken, targets = defaultdict(int), {}
    for r in mix:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    total = sum(r.size for r in mix)
    assert abs(sum(targets.values()) - total) < 1 and all(abs(taken[s] - t) <= 150 for s, t in targets.items())
    assert sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()), key=str) == sorted(map(tuple, mix), key=str)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mix)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_of_sources_with_equal_shares(spark):
    docs = table(spark, [(1, words(250, 1), "a"), (2, words(250, 2), "a"), (3, words(200, 3), None)])
    mix = mixing.mix(docs).collect()
    assert {(r.source, r.target) for r in mix} == {("a", 500.0), (None, 200.0)}
    assert sum(r.taken for r in mix) == 700
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs).collect()) == [1, 2, 3]


def plain_repeats(docs):
    seen, kept = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for x in range(len(data) - 99):
            part = data[x : x + 100]
            if part in seen:
                gone[x : x + 100] = b"\1" * 100
            seen.add(part)
        kept[i] = bytes(c for c, g in zip(data, gone) if not g)
    return kept


def test_repeated_passages(spark):
    passage, line = words(40, 1), "licensed under the terms of the old town, version two, with all river rights"
    texts = [None, "", "short", passage, f"é {passage} {words(50, 2)}", f"{words(30, 3)} {passage}{passage}", "a" * 700, "ab" * 300]
    texts += [f"{words(25, k)} {line} {words(25, k + 100)}" for k in range(10, 40)] + [f"{words(25, 12)} {line} {words(25, 113)}"]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)])
    want = plain_repeats(enumerate(texts))
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    for spans in (repeats.repeated_spans(docs, most=3), repeats.repeated_spans(docs, bucket=1, tasks=3)):
        places = spans.select("doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
        gone = {r.doc_id: r["count"] for r in places.groupBy("doc_id").count().collect()}
        assert gone == {i: len((texts[i] or "").encode()) - len(k) for i, k in want.items() if len((texts[i] or "").encode()) > len(k)}


def test_large_groups_are_dealt_out(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") < 3_000, 0).otherwise(F.col("id") % 700).alias("key"), "id")
    counts = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    joined = repeats.join_counts(rows, counts, parts=16)
    assert joined.count() == joined.select("id").distinct().count() == rows.join(counts, "key").count()
    assert joined.where("key = 0").select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_fixity_audit(spark):
    rows = [(f"f{k % 3}", 70_000 * (k // 3), f"record {k}") for k in range(300)] + [("f0", 5, None), (None, None, "x")]
    theirs = [r for r in rows if r[2] != "record 7"] + [("f9", 0, "new")]
    theirs = [(f, o, "damaged" if r == "record 200" else r) for f, o, r in theirs]
    frame = lambda data: spark.createDataFrame(data, "file string, offset long, record string")
    found = {tuple(r) for r in fixity.differences(frame(rows), frame(theirs)).collect()}
    assert found == {("f1", 140_000, "missing"), ("f2", 70_000 * 66, "changed"), ("f9", 0, "extra")}
    assert fixity.differences(frame(rows), frame(rows[::-1])).count() == 0
    assert fixity.differences(frame([]), frame([])).count() == 0
