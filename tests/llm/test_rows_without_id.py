"""Near duplicates among documents of which some have no id."""

from tidepool.llm import simhash


def test_rows_without_id_link_no_documents(spark):
    # Made-up word lists. With one word a shingle, a few more words change only a few bits of a long text's fingerprint.
    words = [f"w{i}" for i in range(4000)]
    text = lambda *more: " ".join([*words, *more])
    rows = [(1, text()), (None, text()), *[(None, text(*words[:n])) for n in range(5, 100, 5)], (2, "another text of a few words"), (None, "alone and short here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in found if r["doc_id"]}
    assert len(found) == len(rows)
    for r in found:
        same = [i for i, fingerprint in prints.items() if fingerprint == r["fingerprint"]]
        assert r["component_id"] == (min(same) if same else None)
    near = [r for r in found if r["doc_id"] is None and 1 <= (int(r["fingerprint"], 16) ^ int(prints[1], 16)).bit_count() <= 3]
    assert near and all(r["component_id"] is None for r in near)
