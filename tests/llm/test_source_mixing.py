from collections import Counter
from itertools import islice

from stayflow.llm.source_mixing import in_mixed_order, mix_sources, schedule


def test_every_source_stays_within_one_block_of_its_target():
    heavy = {f"s{i}": 0.4 / 19 for i in range(19)} | {"heavy": 0.6}
    many = {f"s{i}": 0.1 / 999 for i in range(999)} | {"heavy": 0.9}
    for weights in ({"a": 5, "b": 3, "c": 1.5}, {"a": 1, "b": 1}, {f"s{i}": i + 1 for i in range(40)}, heavy, many):
        total, placed = sum(weights.values()), Counter()
        for at, (source, k, slot) in enumerate(islice(schedule(dict.fromkeys(weights, 10**9), weights), 5000)):
            assert (k, slot) == (placed[source], at)
            placed[source] += 1
            assert all(abs(placed[s] - (slot + 1) * w / total) < 1 for s, w in weights.items())


def test_others_keep_their_proportions_after_a_source_runs_out():
    slots = {}
    for source, _, slot in schedule({"a": 3, "b": 1000, "c": 500}, {"a": 5, "b": 3, "c": 2}):
        slots.setdefault(source, []).append(slot)
    assert all(k / w - 1 < slot < (k + 1) / w for s, w in (("b", 0.3), ("c", 0.2)) for k, slot in enumerate(slots[s]))
    assert {s: len(x) for s, x in slots.items()} == {"a": 3, "b": 1000, "c": 500}


def test_stream_keeps_every_row_and_the_target(make_docs):
    docs = make_docs([(f"t{i}", "en", "big" if i % 4 else "small") for i in range(2000)] + [("x", "en", None)])
    rows = mix_sources(docs, {"big": 1.0, "small": 1.0}, block_rows=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2001))
    assert len({(r.mix_slot, r.mix_place) for r in rows}) == 2001
    on_target = {r.mix_slot: r.mix_source for r in rows if r.on_target}
    assert not on_target  # the single row of the unnamed source can't fill one block
    rows = mix_sources(docs.where("source is not null"), {"big": 1.0, "small": 1.0}, block_rows=10).collect()
    on_target = {r.mix_slot: r.mix_source for r in rows if r.on_target}
    assert len(on_target) >= 98 and abs(2 * Counter(on_target.values())["big"] - len(on_target)) < 2


def test_clashing_columns_repeated_rows_and_empty_tables(spark, make_docs):
    docs = make_docs([("a", "en", "x")] * 3).selectExpr("0L as doc_id", "text", "source", "7 as mix_slot", "8 as rank")
    out = in_mixed_order(spark, docs, "")
    assert out.columns == docs.columns and [r.mix_slot for r in out.collect()] == [7] * 3
    assert mix_sources(make_docs([])).count() == 0
