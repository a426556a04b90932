from slabflow.llm.pseudonyms import pseudonymize


def test_columns_of_any_name_come_back(spark):
    # The address is made up for this test.
    docs = spark.createDataFrame([(1, "write to ann@example.com", "a", "b", "c", 9), (2, None, None, "b", "c", None)],
                                 "doc_id INT, text STRING, _text STRING, _Found STRING, __new STRING, n_replaced INT")
    done = pseudonymize(docs, "key")
    assert sorted(done.columns) == sorted(docs.columns)
    one, two = done.orderBy("doc_id").collect()
    assert (one["_text"], one["_Found"], one["__new"], one["n_replaced"]) == ("a", "b", "c", 1)
    assert one["text"].startswith("write to ") and "ann@" not in one["text"]
    assert (two["text"], two["_text"], two["_Found"], two["__new"], two["n_replaced"]) == (None, None, "b", "c", 0)
