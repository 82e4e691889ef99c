from stayflow.llm.decontamination import drop_leaking, find_leaks, tile


def test_longest_matches_are_tiled_first():
    assert tile([9, 1, 2, 3, 4, 5, 8, 1, 2, 3], [1, 2, 3, 4, 5, 1, 2, 3], 3) == [(1, 0, 5), (7, 5, 3)]
    assert tile([1, 2], [1, 2, 3], 3) == []


def test_whole_reordered_and_partial_passages(spark, make_docs, words):
    item = words[:30]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short one"), (3, None), (4, "")], "item_id long, text string")
    other = words[40:90]
    docs = make_docs([
        " ".join(other + item + other),
        ", ".join(item[15:] + other + item[:15]).upper(),
        " ".join(item[:20]),
        " ".join(other),
        "a short ONE here", None, "", " ".join(other * 2000 + item),
    ])
    found = {(r.doc_id, r.item_id): round(r.coverage, 2) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 1.0, (4, 2): 1.0, (7, 1): 1.0}
    assert {r.doc_id for r in drop_leaking(docs, benchmark).collect()} == {2, 3, 5, 6}


def test_passages_do_not_run_over_from_one_document_to_the_next(spark, make_docs, words):
    benchmark = spark.createDataFrame([(1, " ".join(words[:20]))], "item_id long, text string")
    assert find_leaks(make_docs([" ".join(words[:10]), " ".join(words[10:20])]).coalesce(1), benchmark).count() == 0


def test_repeated_rows_and_empty_tables(spark, make_docs, words):
    text = " ".join(words[:10])
    benchmark = spark.createDataFrame([(1, text), (1, text)], "item_id long, text string")
    docs = make_docs([text]).withColumnRenamed("lang", "item_id")
    assert find_leaks(docs.union(docs), benchmark).count() == 2
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaking(docs, benchmark.limit(0)).columns == docs.columns
