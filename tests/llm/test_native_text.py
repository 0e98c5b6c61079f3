"""Line deduplication and benchmark decontamination on made-up texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from canvass.llm.decontaminate import contaminated, without_benchmark
from canvass.llm.repetition import _by_part, _put_together, is_repeated, repeated_keys
from canvass.llm.tokens import mix
from canvass.session import configure_session


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def holds(text, item):
    """Whether a text holds an item, by comparing all places."""
    span = min(len(item), 13)
    allowed = 2 if span >= 10 else span >= 8
    return span >= 3 and any(
        sum(a != b for a, b in zip(text[t:t + span], item[i:i + span], strict=True)) <= allowed
        for i in range(len(item) - span + 1) for t in range(len(text) - span + 1))


def test_passages_of_all_lengths_equal_a_plain_comparison(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in range(1, 41)]
    rows = []
    for k in range(400):
        text = words(rng, rng.choice([0, 5, 60]))
        part = list(items[k % 40])
        start = rng.randint(0, max(0, len(part) - 13))
        part = part[start:start + 13]
        for at in rng.sample(range(len(part)), min(len(part), k // 40 % 4)):
            part[at] = "other"
        text[len(text) // 2:len(text) // 2] = part
        rows.append((k if k % 7 else None, text))
    want = {(k, i) for k, text in rows for i, item in enumerate(items) if holds(text, item)}
    texts = [(k, "  ".join(text).title() + "!") for k, text in rows]
    docs = spark.createDataFrame([(*r, 1) for r in texts + texts[:3] + [(900, None), (901, ""), (902, "x " * 50_000)]],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(k, " ".join(w), "y") for k, w in enumerate(items)] + [(80, None, "y"), (81, "x", "y")],
                                  "item_id long, text string, doc_id string")
    assert {tuple(r) for r in contaminated(docs, bench).collect()} == want
    clean = sum(not any(holds(text, item) for item in items) for _, text in rows + rows[:3])
    assert without_benchmark(docs, bench).count() == clean + 3
    for d, b in ((docs.limit(0), bench), (docs, bench.limit(0))):
        assert contaminated(d, b).collect() == []


def test_few_repeated_keys_take_little_memory(spark):
    rows = spark.range(3000).repartition(3)
    spread = lambda ids: mix(ids.astype(np.uint64) + np.uint64(1))
    bitmap = repeated_keys(rows, lambda batch: iter([spread(batch.column("id").to_numpy() % 2000)]))
    assert bitmap.nbytes <= 1 << 17
    found = is_repeated(bitmap, spread(np.arange(100_000)))
    assert found[:1000].all() and found[1000:].mean() < 0.02


def test_one_task_puts_all_parts_together_in_little_memory():
    sent = [_by_part([mix(np.arange(5000, dtype=np.uint64) + np.uint64(first))]) for first in (0, 2500)]
    rows = pa.Table.from_batches(sent).sort_by("part").to_batches(max_chunksize=500)
    tracemalloc.start()
    try:
        found = sum(np.unpackbits(np.frombuffer(places.as_py(), np.uint8)).sum() for out in _put_together(iter(rows)) for places in out.column("places"))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert 2500 <= found <= 2510 and most < 4 << 20


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    texts = configure_session(spark).range(0, 3000, 1, 1).selectExpr("repeat('long text ', 500) AS text")
    got = texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r["n"] for r in got) == 3000 and max(r["size"] for r in got) < 5 << 20
