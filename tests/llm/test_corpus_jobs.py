"""The corpus jobs on small rows made up for these tests, against brute force or exact round trips."""

import os
import re
import zlib
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slabflow.llm import (decontaminate, embedding_links, jaccard, line_dedup, mixing, pseudonyms, quality, token_files,
                          toxicity, warc)
from slabflow.llm.components import connected_components
from slabflow.llm.wavelet import WaveletMatrix

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, id STRING"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{k}" for k in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, one long text and odd rows; ``id`` clashes on purpose."""
    rng = np.random.default_rng(5)
    base, passage = words(rng, 300), words(rng, 60)
    rows = [base] * 5 + [base.replace(" ", "  ").upper()]
    for k in range(40):
        tokens = base.split()
        tokens[int(rng.integers(0, 300))] = f"x{k}"
        tokens[int(rng.integers(0, 300))] = f"y{k}"
        rows.append(" ".join(tokens))
    rows += [words(rng, 80) + " " + passage + " " + words(rng, 80) for _ in range(30)]
    rows += [words(rng, int(n)) for n in rng.integers(1, 60, 30)] + [words(rng, 20000), None, "", " \t\n", "one", "One", "é", "a b c d e"]
    return spark.createDataFrame([(3 * k, t, "en" if k % 3 else None, "big" if k % 2 else f"s{k % 5}", "x") for k, t in enumerate(rows)], DOCS).cache()


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)], "a BIGINT, b BIGINT")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_similar_documents_equal_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        own = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")) if w]
        sets[row["doc_id"]] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    got = jaccard.jaccard_components(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), part[i]) for i, s in sets.items()}


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    assert jaccard.jaccard_components(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert pseudonyms.pseudonymize(none, "k").count() == 0
    assert quality.perplexities(none, none).count() == 0
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    model = toxicity.train_toxicity(docs, labels)
    assert toxicity.drop_toxic(docs, model).count() == docs.count()


def test_wavelet_matrix_reads_counts_and_finds():
    values = np.random.default_rng(1).integers(0, 50, 70_000).astype(np.uint32)
    matrix = WaveletMatrix(WaveletMatrix.pack(values, 6))
    assert (matrix.values() == values).all()
    assert [matrix[k] for k in (0, 65535, 65536, 69999)] == values[[0, 65535, 65536, 69999]].tolist()
    places = np.flatnonzero(values == 17)
    assert matrix.count(17) == len(places) and matrix.count(17, 100, 66000) == ((places >= 100) & (places < 66000)).sum()
    assert [matrix.find(17, k) for k in (0, 5, len(places) - 1)] == places[[0, 5, -1]].tolist()
    with pytest.raises(IndexError):
        matrix.find(17, len(places))
    assert len(WaveletMatrix(WaveletMatrix.pack(values[:0], 3)).values()) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_files_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    extra = docs.sparkSession.createDataFrame([(10_000, "it's <|endoftext|> ÀB c", None, None, None)], docs.schema)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.encode_documents(docs.unionByName(extra), path).collect()}
    for row in docs.unionByName(extra).orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        assert got[row["doc_id"]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_words_keep_their_case_where_the_vocabulary_does():
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"the": 0, "The": 1, "THE": 2, "?": 3}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["the The", "THE\nother the", None, "", "The " * 400_000, " ".join(f"w{k}" for k in range(50_000))]
    encoder = token_files.WordEncoder(tokenizer.to_str())
    for _ in range(2):
        got = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
        assert got == [tokenizer.encode(text or "").ids for text in texts]


def test_a_document_of_many_lines_loses_its_repeats(spark):
    lines = [f"line {k} of a long document" if k % 2 else f"repeated line {'abcdefg'[k % 7] * 9}" for k in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines), "kept", None)], "doc_id BIGINT, text STRING, gone STRING, id INT")
    got = line_dedup.drop_repeated_lines(docs, max_words=0, min_chars=10**6).first()
    assert (got["gone"], got["id"]) == ("kept", None) and got["text"] == "\n".join(dict.fromkeys(lines)) and got["n_removed"] == 30_000 - 7


def test_archives_return_every_page(spark):
    pages = spark.createDataFrame([(5, "http://a.example/\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (1, "u", ""), (7, "v", "b\r\n\r\nc")],
                                  "page_id BIGINT, url STRING, html STRING")
    got = {r["page_id"]: r for r in warc.archive_pages(pages).collect()}
    assert {k: (r["payload_bytes"], r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: (0, "response", None), 2: (9, "response", None), 5: (9, "revisit", 2), 7: (6, "response", None), 9: (0, "revisit", 1)}
    assert got[7]["payload_digest"] == warc.payload_digest(b"b\r\n\r\nc")


def test_archive_record_keeps_its_payload():
    (headers, block), = warc.read_records(warc.record(4, "u", "<p>é\r\n\r\n</p>".encode(), None))
    assert block.split(b"\r\n\r\n", 1)[1] == "<p>é\r\n\r\n</p>".encode() and headers["WARC-Type"] == "response"


def test_archives_of_many_and_of_long_records():
    pages = [(k, b"long " * 100_000 if k == 3 else b"page %d" % k) for k in range(3000)]
    raw = b"".join(warc.record(k, "u", body, None) for k, body in pages)
    assert [(int(h["X-Page-ID"]), b.split(b"\r\n\r\n", 1)[1]) for h, b in warc.read_records(raw)] == pages
    with pytest.raises(ValueError):
        list(warc.read_records(raw[:-9]))


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def test_repeated_lines_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("abc "), 30)) for _ in range(12)] + ["short", ""]
    lines = []
    for k in range(150):
        line = base[int(rng.integers(0, len(base)))]
        for _ in range(int(rng.integers(0, 3)) if len(line) > 20 else 0):
            at = int(rng.integers(0, len(line)))
            line = line[:at] + ["", "z", line[at] + "q"][int(rng.integers(0, 3))] + line[at + 1:]
        lines.append((k // 5, k % 5, line))
    want = {(i, n) for k, (i, n, line) in enumerate(lines) if line and any(
        line == old or (min(len(line), len(old)) >= 20 and one_edit(line, old)) for *_, old in lines[:k])}
    got = line_dedup.repeated_lines(spark.createDataFrame(lines, "id BIGINT, line_no INT, line STRING"))
    assert {tuple(r) for r in got.collect()} == want


def words_apart(a, b):
    row = list(range(len(b) + 1))
    for k, word in enumerate(a, 1):
        last, row[0] = row[0], k
        for n, other in enumerate(b, 1):
            last, row[n] = row[n], min(row[n] + 1, row[n - 1] + 1, last + (word != other))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_with_changed_words_equal_all_pairs(spark, edits):
    rng = np.random.default_rng(9)
    base, lines = [words(rng, 18).split() for _ in range(8)], []
    for k in range(120):
        line = list(base[k % 8])
        for _ in range(int(rng.integers(0, 4))):
            at = int(rng.integers(0, len(line)))
            line[at:at + int(rng.integers(0, 2))] = [[], ["changed"], ["other"]][int(rng.integers(0, 3))]
        lines.append((k // 5, k % 5, " ".join(line)))
    want = {(i, n) for k, (i, n, line) in enumerate(lines) if any(line == old or one_edit(line, old) or (
        min(len(line.split()), len(old.split())) >= 17 and words_apart(line.split(), old.split()) <= edits) for *_, old in lines[:k])}
    got = line_dedup.repeated_lines(spark.createDataFrame(lines, "id BIGINT, line_no INT, line STRING"), max_words=edits, min_words=17)
    assert {tuple(r) for r in got.collect()} == want


def test_lines_one_edit_apart_share_one_of_few_hashes(spark):
    rng = np.random.default_rng(4)
    pairs = []
    for n in [*range(14, 20), 40, 90] * 12:
        line = words(rng, n)
        at = int(rng.integers(0, len(line)))
        pairs.append((line, line[:at] + ["", " ", "z", line[at] + " ", line[at] + "q"][len(pairs) % 5] + line[at + 1:]))
    keys = line_dedup._keys(20, 1, 16)
    got = [spark.createDataFrame([(k, pair[side]) for k, pair in enumerate(pairs)], "k INT, line STRING").select("k", keys).collect() for side in (0, 1)]
    own, changed = ({k: set(found) - {None} for k, found in rows} for rows in got)
    assert all(own[k] & changed[k] for k in own)
    # Each hash is a row to be shuffled.
    assert sum(map(len, own.values())) < 3.5 * len(own)


def test_near_copies_of_a_very_long_line_are_found(spark):
    line = "".join(np.random.default_rng(6).choice(list("abcdefgh"), 600_000))
    lines = [(1, 0, line), (2, 0, line[:400_000] + "z" + line[400_001:]), (3, 0, line[:9] + line[10:]), (4, 0, line[:9] + "zz" + line[11:])]
    got = line_dedup.repeated_lines(spark.createDataFrame(lines, "id BIGINT, line_no INT, line STRING"))
    assert {tuple(r) for r in got.collect()} == {(2, 0), (3, 0)}


def test_only_lines_that_may_be_near_are_sent_again(spark, monkeypatch):
    sent, find = [], line_dedup.likely_matches

    def watched(rows, wanted, key):
        found = find(rows, wanted, key)
        if key == "hash":
            sent.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "likely_matches", watched)
    # All begin alike, but only the last one is one character from another.
    ends = [letter * 20 for letter in "abcdefghijkl"] + ["k" * 19 + "z"]
    lines = [(k, 0, "a beginning that all share" + end) for k, end in enumerate(ends)]
    got = line_dedup.repeated_lines(spark.createDataFrame(lines, "id BIGINT, line_no INT, line STRING"))
    assert {tuple(r) for r in got.collect()} == {(12, 0)}
    assert sent == [2, 2]


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    texts = ["card 4111 1111 1111 1111, again 4111111111111111", "no card 4111111111111112", "+1 (645) 555-3345 or ab.12@mail.example.com",
             "10.20.30.40 born 1980-02-29, not 1981-02-29", None, "", "ab.12@mail.example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = [r["text"] for r in pseudonyms.pseudonymize(rows, "k").orderBy("doc_id").collect()]
    first, second = re.findall(r"\d[\d ]+\d", got[0])
    assert first.replace(" ", "") == second != "4111111111111111" and first.count(" ") == 3
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(second))) % 10 == 0
    assert got[1] == texts[1] and got[4] is None and got[5] == ""
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} or [a-z]{2}\.\d{2}@mail\.example\.com", got[2]) and "555-3345" not in got[2]
    assert got[2].split()[-1] == got[6] != texts[6]
    assert got[3].endswith("not 1981-02-29") and date.fromisoformat(got[3].split()[2].rstrip(",")) != date(1980, 2, 29)


def test_pseudonyms_of_cards_beside_other_numbers_and_of_dates_with_the_month_first(spark):
    # Personal data made up for the test; {} stands for the card.
    card, around = "4111 1111 1111 1111", ["{}", "{} 12/27", "{} 123", "12 {}", "1234 {} 5678", "5678-{}-12", "\ue000{}\ue001", "{} {}", "no. 7 {} {} 9"]
    others = ["3782 822463 10005 1234", "07 3782-822463-10005", "4111 11111 111 1111/27", "\ue0004111 1111 1111 1112\ue001",
              "12/25/1980", "12.25.1980", "25/12/1980", "25/25/1980", f"{card} 12/25/1980", "4111 1111 1111 1112 12/25/1980", f"+1 645 555 3345 {card}"]
    rows = spark.createDataFrame(list(enumerate([a.format(card, card) for a in around] + others)), "doc_id BIGINT, text STRING")
    got = [r["text"] for r in pseudonyms.pseudonymize(rows, "k").orderBy("doc_id").collect()]
    new = got[0]
    assert new != card and got[:len(around)] == [a.format(new, new) for a in around]
    amex, amex_after, odd, own_marks, us, dotted, day_first, no_date, both, beside, phone = got[len(around):]
    assert amex.endswith(" 1234") and amex_after.startswith("07 ") and amex[:17].replace(" ", "-") == amex_after[3:] != "3782-822463-10005"
    assert odd.replace(" ", "") == new.replace(" ", "") + "/27" and own_marks == others[3] and no_date == others[7]
    month, day, year = map(int, us.split("/"))
    assert date(year, month, day) != date(1980, 12, 25) and dotted == us.replace("/", ".") and day_first == f"{day:02}/{month:02}/{year}"
    assert both == f"{new} {us}" and beside == f"4111 1111 1111 1112 {us}"
    assert re.fullmatch(rf"\+1 \d{{3}} \d{{3}} \d{{4}} {new}", phone) and "555 3345" not in phone


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["row", "text", "source", "own", "draw", "found", "new", "_text", "_found", "_source", "_whole", "lines", "gone", "whole", "turns", "taken", "blocks", "id"]
    rows = spark.createDataFrame([(k, *[f"{name} {k}" for name in names], 9, 9) for k in range(4)],
                                 ["doc_id", *names, "n_removed", "pass_no"])
    want = [tuple(r) for r in rows.select("doc_id", *names).orderBy("doc_id").collect()]
    for result, count in ((line_dedup.drop_repeated_lines(rows), "n_removed"), (mixing.mix_sources(rows), "pass_no")):
        assert [tuple(r) for r in result.select("doc_id", *names).orderBy("doc_id").collect()] == want
        assert {r[count] for r in result.select(count).collect()} == {0}


def test_text_in_a_script_without_spaces_has_tokens(spark):
    rows = spark.createDataFrame([("a b\tc\nd",), ("石材" * 400,), ("",), (None,)], "text STRING")
    assert [r[0] for r in rows.select(mixing.token_count(F.col("text"))).collect()] == [4, 300, 0, 0]


def test_number_permutation_is_one_to_one(spark):
    got = spark.range(12 * 13).select(pseudonyms.permuted_number(F.col("id"), 12, 13, "k").alias("n")).collect()
    assert sorted(r["n"] for r in got) == list(range(12 * 13))


def test_benchmark_items_are_found(spark):
    rng = np.random.default_rng(8)
    items = [(k, words(rng, n)) for k, n in enumerate((15, 40, 59, 3))] + [(9, None), (10, "")]
    changed = items[2][1].rsplit(" ", 1)[0] + " other"
    texts = [words(rng, 500) + "\n" + items[0][1].upper() + " " + words(rng, 50), changed, words(rng, 3000), items[1][1][:60], None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontaminate.find_leaks(rows, bench).collect()}
    assert found == {(0, 0, 500), (1, 2, 0)}
    assert {r["doc_id"] for r in decontaminate.drop_leaking(rows, bench).collect()} == {2, 3, 4, 5}


def test_benchmark_items_are_found_in_a_text_full_of_them():
    rng = np.random.default_rng(12)
    items = [(k, words(rng, int(n))) for k, n in enumerate(rng.integers(8, 60, 20))]
    once = " ".join(text for _, text in items)
    texts = pa.array([once, " ".join(items[int(k)][1] for k in rng.integers(0, 20, 400)), items[3][1]])
    whole, cut = (list(decontaminate.BenchmarkIndex(items, piece=n).find(texts)) for n in (10**9, 50))
    assert cut == whole and {item for row, item, *_ in cut if row == 0} == set(range(20))


def test_mixing_keeps_all_and_meets_the_limit(docs):
    mixed = mixing.mix_sources(docs, block_tokens=500)
    per_doc = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(per_doc) == {r["doc_id"] for r in docs.collect()} and max(per_doc.values()) == 2
    tokens = lambda df: {r["source"]: r["n"] for r in df.groupBy("source").agg(F.sum(mixing.token_count(F.col("text"))).alias("n")).collect()}
    budget = sum(tokens(docs).values()) // 2
    assert sum(tokens(mixing.mix_sources(docs, budget=budget, block_tokens=500)).values()) <= budget


def test_a_long_document_does_not_end_the_partial_pass(spark):
    rows = spark.createDataFrame([(k, " ".join(["w"] * (6000 if k < 3 else 40)), "s") for k in range(150)], "doc_id BIGINT, text STRING, source STRING")
    for seed in (1, 2, 3):
        taken = mixing.mix_sources(rows, budget=5000, seed=seed).agg(F.sum(mixing.token_count(F.col("text")))).first()[0]
        assert 5000 - 40 < taken <= 5000


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * (k % 4) * 0.08).tolist(), k % 2) for k in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [None] + [1.0] * 7, 0), (204, [float("nan")] * 8, 0), (205, rows[0][1], None), (206, [], 1)]
    got = {r["vec_id"]: r for r in embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")).collect()}
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 201]
    links = {i: [j for j, w, m in usable if i != j and label == m and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98] for i, v, label in usable}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(links.get(i, ())) for i, *_ in rows}
    assert all(got[j]["component_id"] == got[i]["component_id"] for i, own in links.items() for j in own)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_embedding_links_across_many_cells(spark):
    """Partners at the least similarity lie in other cells; nearly all are found, and nothing below it."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1500, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near, far = (c * base + np.sqrt(1 - c * c) * aside for c in (0.9801, 0.9799))
    vectors = np.concatenate([base, np.where(np.arange(1500)[:, None] % 3 > 0, near, far)])
    rows = spark.createDataFrame([(k, v.tolist(), "one") for k, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING")
    got = {r["vec_id"]: r["n_links"] for r in embedding_links.embedding_groups(rows, cell_rows=12).collect()}
    assert len(got) == 3000 and all(got[k] == got[k + 1500] == 0 for k in range(0, 1500, 3)) and max(got.values()) == 1
    assert sum(got.values()) >= 0.999 * 2000


def test_visited_cells_equal_all_near_cells():
    rng = np.random.default_rng(1)
    left, right = rng.random((40, 9)), rng.random((40, 7))
    got = embedding_links.cells_within(left, right, 0.4)
    assert sorted(zip(*got)) == sorted(zip(*np.nonzero(left[:, :, None] + right[:, None, :] <= 0.4)))


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    rows = [(k, words(rng, 40, 300) + (" you dreadful zzgrumbler" if k % 4 == 0 else "") + " " + words(rng, 40, 300), int(k % 4 == 0)) for k in range(600)]
    data = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train_toxicity(data.drop("toxic"), data.where(~held).drop("text"))
    scores = toxicity.score_toxicity(data, model).join(data, "doc_id").where(held).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in scores]) > 0.97


def test_quality_keeps_text_like_the_trusted(spark):
    rng = np.random.default_rng(6)
    rows = [(k, words(rng, 80, 500), "en") for k in range(300)] + [(1000 + k, "".join(map(chr, rng.integers(33, 126, 400))), "en") for k in range(10)]
    rows += [(2000, "", "en"), (2001, None, None), (2002, "some text of another language", "xx")]
    data = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    kept = {r["doc_id"] for r in quality.perplexities(data, data.where("doc_id < 200")).where("kept").collect()}
    assert not kept & set(range(1000, 1010)) and 2002 in kept and not kept & {2000, 2001} and len(kept & set(range(300))) > 285


def test_pairs_of_unlike_sizes_are_not_compared(spark):
    sets = spark.createDataFrame([(1, 80), (2, 100), (3, 79), (4, 500)], "id BIGINT, n BIGINT")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (1, 4)], "a BIGINT, b BIGINT")
    assert {tuple(r) for r in jaccard.like_sized(pairs, sets, 80).collect()} == {(1, 2), (1, 3)}
