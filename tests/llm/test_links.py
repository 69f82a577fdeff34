"""Near-duplicates, repeated lines and benchmark passages against brute force on made-up texts."""

import hashlib
import random
import re
import tracemalloc

import pytest

from cohortscope.llm import entries, lines, phrases, simhash
from cohortscope.llm.components import connected_components
from cohortscope.llm.rows import join_on_id


def groups(n: int, linked) -> list[int]:
    """Smallest member of each of ``n`` items' groups, by comparing all pairs."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            a, b = find(i), find(j)
            if a != b and linked(i, j):
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(200, 200), (7, 3), (3, 7), (None, 5), (-5, 300)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {-5: -5, 300: -5}
    assert found == want


@pytest.mark.parametrize("part_size", [1024, 40])
def test_every_near_fingerprint_is_linked(spark, monkeypatch, part_size):
    monkeypatch.setattr(simhash, "PART_SIZE", part_size)
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for centre_size in [1, 2, 5] * 40 + [300]:  # the last is one large group of near copies
        centre = rng.getrandbits(64)
        for _ in range(centre_size):
            value = centre
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame([(x - 2**64 if x >= 2**63 else x, i)
                                   for i, x in enumerate(prints)],
                                  "fingerprint bigint, node bigint")
    links = simhash.near_links(table)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 3 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_fingerprint_by_its_definition(spark):
    for text in ["The  cat\tSAT on a mat", "one two", "É É é x", "a a a a a a"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
        table = spark.createDataFrame([(run,) for run in runs], "run string")
        codes = [r[0] % 2**64 for r in table.selectExpr("xxhash64(run)").collect()]
        want = sum(1 << bit for bit in range(64)
                   if 2 * sum(code >> bit & 1 for code in codes) > len(codes))
        assert simhash.fingerprint(text.encode()) % 2**64 == want
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("part_size", [256, 20])
def test_similar_lines_leave_one_each(spark, monkeypatch, part_size):
    monkeypatch.setattr(lines, "PART_SIZE", part_size)
    monkeypatch.setattr(lines, "FIRST_PARTS", part_size)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
                  for _ in range(2000)]

    def edited(line: str) -> str:
        words = line.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    base = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 60))) for _ in range(100)]
    docs = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(5))))
            for i in range(150)]
    docs += [(1000 + i, edited(" ".join(base[:3]))) for i in range(100)]
    places = [(i, n, lines.plain_line(line.encode())) for i, text in docs
              for n, line in enumerate(text.split("\n"))]
    places = [p for p in places if p[2]]
    sets = [set(lines.shingles(line).tolist()) for *_, line in places]
    want = groups(len(places), lambda i, j: len(sets[i] & sets[j])
                  >= lines.SIMILARITY * len(sets[i] | sets[j]))
    want = {places[i][:2] for i, first in enumerate(want) if i != first}

    result = lines.dedup_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    found = {(r.doc_id, n) for r in result for n in r.removed_lines}
    assert found <= want and len(found) >= 0.98 * len(want)  # bands miss 1 in 70 at the limit
    texts = dict(docs)
    for row in result:
        assert row.text == "\n".join(line for n, line in enumerate(texts[row.doc_id].split("\n"))
                                     if n not in row.removed_lines)


def test_short_lines_are_removed_too(spark):
    docs = [(1, "Read more\n}\nhome\né\n\none of its own"), (2, "read  MORE\n}\nHome\né\n\nab"),
            (3, "}\nhome\n---")]
    result = lines.dedup_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in result} == {
        1: (docs[0][1], []), 2: ("}\n\nab", [0, 2, 3]), 3: ("}\n---", [1])}


def test_lines_with_one_changed_letter_or_word_are_linked(spark):
    rng = random.Random(6)

    def word(size: int) -> str:
        return "".join(rng.choice("abcdefghijklmnoprstuvwyé") for _ in range(size))

    docs = []
    for i in range(50):
        letter, own = [word(5) for _ in range(9 + i % 8)], [word(5) for _ in range(15 + i % 3)]
        docs += [(4 * i, " ".join(letter)), (4 * i + 2, " ".join(own))]  # from 53 characters on
        letter[4] = letter[4][:2] + "x" + letter[4][3:]
        own[6] = word(5)
        docs += [(4 * i + 1, " ".join(letter)), (4 * i + 3, " ".join(own))]
    result = lines.dedup_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    removed = {r.doc_id for r in result if r.removed_lines}
    assert removed <= set(range(1, 200, 2)) and len(removed) >= 96  # bands miss a few


def contamination_by_hand(docs, items) -> dict:
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(len(own) - 12, min(1, len(own)))):
            windows.setdefault(tuple(own[at:at + 13]), set()).add(str(item))
    result = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in set(map(len, windows)):
            for at in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= items_here
        result[doc] = (len(own), len(hit), len(found),
                       hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(own))
    return result


@pytest.mark.parametrize("block_bytes, piece_words", [(1 << 24, 1000), (300, 5)])
def test_benchmark_windows(spark, monkeypatch, block_bytes, piece_words):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "PIECE_WORDS", piece_words)
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["A", "b", "c-", "é"], k=rng.choice([0, 3, 20, 60]))))
            for i in range(80)] + [(900, None), (901, "")]
    items = [(i, " ".join(rng.choices(["a", "B", "c", "é"], k=rng.choice([2, 5, 14, 0]))))
             for i in range(8)] + [(50, None)]
    items += [(60 + i, docs[i * 10][1][4:44]) for i in range(8)]
    result = phrases.contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                   spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r[0]: tuple(r)[1:6] for r in result.collect()} == contamination_by_hand(docs, items)


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    near = passage.replace("six", "six indeed")
    rows = phrases.contamination(
        spark.createDataFrame([(1, f"so {near} so"), (2, passage), (3, passage[:40])],
                              "doc_id bigint, text string"),
        spark.createDataFrame([(7, passage)], "item_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in rows} == {
        1: (0, 1), 2: (1, 0), 3: (0, 0)}


def test_tree_links_connect_what_the_matrix_connects():
    import numpy as np

    rng = np.random.default_rng(1)
    linked = rng.random((60, 60)) < 0.02
    linked |= linked.T
    links = {frozenset(x) for x in entries.tree_links(linked)}
    want = groups(60, lambda i, j: linked[i, j])
    assert groups(60, lambda i, j: frozenset((i, j)) in links) == want
    assert len(links) == 60 - len(set(want))


def test_index_of_long_texts_is_written_in_small_groups(spark, tmp_path):
    import pyarrow.parquet as pq

    docs = spark.range(12, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a b c ', 500000) AS text")
    phrases.build_index(docs, f"{tmp_path}/index")
    file, = (tmp_path / "index").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    sizes = [stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)]
    assert stored.num_rows == 12 and max(sizes) < 50 << 20 < sum(sizes)


def test_codes_of_many_lines_take_little_memory():
    # Made up for the test.
    draw = random.Random(5)
    many = [b"line %d of %d" % (i, draw.randrange(10**40)) for i in range(40_000)]
    tracemalloc.start()
    codes, sketches = lines.band_codes(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * sum(map(len, many))
    alone = [lines.band_codes([line]) for line in many[::4001]]
    assert [c[0].tolist() for c, _ in alone] == codes[::4001].tolist()
    assert [s[0].tolist() for _, s in alone] == sketches[::4001].tolist()


def test_rows_stay_where_they_are_when_chosen_by_id(spark):
    docs = spark.range(0, 1000, 1, 4).selectExpr("nullif(id, 7) AS doc_id", "'a text' AS text")
    wanted = spark.createDataFrame([(None,), (3,), (3,), (2000,)], "doc_id bigint")
    kept = join_on_id(docs, "doc_id", wanted, "left_semi")
    assert {row.doc_id for row in kept.collect()} == {None, 3}
    assert join_on_id(docs, "doc_id", wanted, "left_anti").count() == 998
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.rdd.getNumPartitions() == 4
