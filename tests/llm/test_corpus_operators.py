"""Operators over whole corpora, against brute force and exact round trips.  All texts are made up for these tests."""

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import maxent_lm, ngram_join, piece_lattice, token_counts, token_orc, warc
from tillroll.llm.components import components
from tillroll.llm.pieces import read_vocabulary
from tillroll.llm.queries import BYTE_BPE, PIECES, tokenizer_file

WORDS = "tide rope lamp stone bread wheel north gull salt barn cloud reed moss fern slate hinge".split()


def near_copies(seed=3, groups=6, size=7):
    """Texts in families whose members differ in a few words, so that some pairs lie on either side of the limit."""
    draw = random.Random(seed)
    texts = [None, "", "  \n", "two words", "Two WORDS", "a b c d e", "a b c d e f"]
    for _ in range(groups):
        first = [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(draw.randrange(40, 160))]
        for _ in range(size):
            copy = list(first)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    return texts + texts[-3:]


def plain_components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("batch_docs, pool", [(4_096, 1_024), (9, 3)])
def test_near_duplicates_match_all_pairs(spark, batch_docs, pool):
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = ngram_join.near_duplicates(docs, batch_docs=batch_docs, pool=pool)
    assert sorted(map(tuple, found.collect())) == plain_components(texts)


def test_divide_skip_matches_plain_overlaps():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.zipf(1.3, 60) % 200) for _ in range(40)]
    lists = ngram_join.Lists(sets)
    for query in sets:
        least = int(0.6 * len(query)) + 1
        want = {i: len(np.intersect1d(query, s)) for i, s in enumerate(sets)}
        assert dict(zip(*map(np.ndarray.tolist, lists.search(query, least)))) == {i: n for i, n in want.items() if n >= least}


def test_components_of_a_path_and_a_loop(spark):
    edges = [(i + 1, i) for i in range(20, 40)] + [(7, 9), (9, 7), (5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {i: 20 for i in range(20, 41)} | {7: 7, 9: 7}


@pytest.mark.parametrize("records_per_file", [0, 3])
def test_token_files_round_trip(spark, scratch, records_per_file):
    from tokenizers import Tokenizer

    spark.conf.set("spark.sql.files.maxRecordsPerFile", records_per_file)
    texts = [None, "", " ", "don't  stop\n\n now", "a_b-c's 'tis (x) 12½", "é\x1c!\x1c  z <|endoftext|>", "ab" * 3_000, *near_copies()[-9:]]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    token_orc.write_tokens(docs, f"{scratch}/tokens", tokenizer_file(BYTE_BPE))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 0)
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    rows = token_orc.checksums(token_orc.read_tokens(spark, f"{scratch}/tokens")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = token_orc.read_tokens(spark, f"{scratch}/tokens").where("doc_id = 9")
    assert one.count() == 1 and "EqualTo(doc_id,9)" in one._jdf.queryExecution().toString()


def plain_ids(text, vocabulary):
    """Piece ids by trying every piece at every position of the whole text."""
    text = f" {text}".replace(" ", "▁") if text else ""
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        ways = [(-1e300, [])]
        for size in range(min(end, vocabulary.longest), 0, -1):
            i, score = vocabulary.scores.get(text[end - size : end], (None, vocabulary.unknown_score))
            if i is not None or size == 1:
                ids = [i] if i is not None else [vocabulary.byte_ids[b] for b in text[end - 1].encode()]
                ways.append((best[end - size][0] + score, best[end - size][1] + ids))
        best.append(max(ways, key=lambda w: w[0]))
    return best[-1][1]


def test_pieces_match_plain_search_and_round_trip(spark, monkeypatch):
    texts = [None, "", " ", "  two  spaces\n\nlines \n", "日本 🙂 naïve", "x" * 300, "under_score 12², end.", "Donau" * 30 + "🙂é", *near_copies()[-9:]]
    docs = spark.createDataFrame([(i, t, "x", i, i) for i, t in enumerate(texts)], "doc_id bigint, text string, IDS string, batch int, chunk int")
    monkeypatch.setattr(piece_lattice, "CHUNK_BYTES", 1_500)
    monkeypatch.setattr(piece_lattice, "SERVED", 2)
    model = tokenizer_file(PIECES)
    encoded = piece_lattice.encode_pieces(docs, model)
    assert encoded.columns == ["doc_id", "batch", "chunk", "ids"]
    found = {r.doc_id: (r.batch, r.chunk, r.text, r.ids) for r in piece_lattice.decode_pieces(encoded, model).collect()}
    vocabulary = read_vocabulary(model)
    assert found == {i: (i, i, t or "", plain_ids(t, vocabulary)) for i, t in enumerate(texts)}
    counts = {r.doc_id: r.tokens.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    assert counts == {i: len(ids) for i, (*_, ids) in found.items()}
    assert piece_lattice.encode_pieces(docs.limit(0), model).collect() == []


def test_a_word_of_many_letters_is_encoded_in_linear_time(spark):
    word = "".join(random.Random(2).choices("abcdefgh", k=100_000))
    row = piece_lattice.encode_pieces(spark.createDataFrame([(1, word)], "doc_id int, text string"), tokenizer_file(PIECES)).first()
    assert 25_000 < len(row.ids) < 100_000


def test_pieces_are_found_without_moving_or_storing_texts(spark, monkeypatch):
    monkeypatch.setattr(piece_lattice, "REMEMBERED", 3)
    monkeypatch.setattr(piece_lattice, "DECODED", 2)
    texts = ["one two three four", None, "one two five", "", "four ß🙂 one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = {p for p, _, _ in os.walk(folder)}
    encoded = piece_lattice.encode_pieces(docs, tokenizer_file(PIECES))
    decoded = piece_lattice.decode_pieces(encoded, tokenizer_file(PIECES))
    assert [(r.doc_id, r.text) for r in decoded.collect()] == [(i, t or "") for i, t in enumerate(texts)]
    assert "Exchange" not in encoded._jdf.queryExecution().toString()
    assert {p for p, _, _ in os.walk(folder)} == before


def test_the_last_stage_of_the_pipeline_encodes_texts_in_place(spark, tiny):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "Boats came  in.", 15), (None, None, None), (1, "Boats came  in.", 15)], "doc_id long, text string, n_chars int")
    encoded = corpus_pipeline.piece_encoding(spark, docs, tiny)
    assert encoded.columns == ["doc_id", "n_chars", "ids"] and "Exchange" not in encoded._jdf.queryExecution().toString()
    decoded = piece_lattice.decode_pieces(encoded, tokenizer_file(PIECES))
    assert sorted((r.n_chars or 0, r.text) for r in decoded.collect()) == [(0, ""), (15, "Boats came  in."), (15, "Boats came  in.")]


def test_piece_scores_count_nearly_as_the_tokenizer_does(spark, tiny):
    import sentencepiece

    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    rows = token_counts.count_tokens(docs, tokenizer_file(PIECES)).collect()
    counted, real = sum(r.tokens.n_tokens for r in rows), sum(len(model.encode(r.text or "")) for r in rows)
    assert abs(counted - real) < 0.02 * real


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    draw, rows = random.Random(1), []
    for i in range(300):
        half = WORDS[:8] if i % 2 else WORDS[8:]
        rows.append((i, " ".join(draw.choice(half) for _ in range(60))))
    unseen = next(i for i in range(301, 400) if not maxent_lm.in_training(i))
    docs = spark.createDataFrame([*rows, (300, None), (unseen, "unseen words only")], "doc_id bigint, text string")
    found = maxent_lm.score_documents(docs, batch_docs=100).toPandas()
    held_out = found[found.held_out & (found.n_tokens > 10)]
    assert len(found) == 302 and (held_out.score > held_out.base_score + 5).all()
    assert found.set_index("doc_id").n_tokens[300] == 1 and found.set_index("doc_id").n_known[unseen] == 1


def test_language_model_tells_words_of_a_class_apart_by_the_word_before(spark):
    draw = random.Random(4)
    pairs = [(f"m{i:03}ing", f"n{i:03}ing") for i in range(100)]
    rows = [(i, " ".join(w for pair in pairs[:20] + draw.sample(pairs[20:], 40) for w in pair)) for i in range(300)]
    held_out = [i for i in range(300, 400) if not maxent_lm.in_training(i)][:2]
    seen, mixed = pairs[60:], [(a, b) for (a, _), (_, b) in zip(pairs[60:], [*pairs[61:], pairs[60]], strict=True)]
    rows += [(i, " ".join(w for pair in text for w in pair)) for i, text in zip(held_out, (seen, mixed), strict=True)]
    found = maxent_lm.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), batch_docs=100).toPandas().set_index("doc_id")
    right, wrong = (found.loc[i] for i in held_out)
    assert abs(right.base_score - wrong.base_score) < 1e-6 and right.score > wrong.score + 10


def test_language_model_reads_the_texts_once_to_learn_and_once_to_score(spark):
    # Made-up texts.  Words are counted in a pass before that.
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.udf(seen)(F.concat(F.lit("the cat saw dog "), F.col("id").cast("string"))).alias("text"))
    assert maxent_lm.score_documents(docs).count() == 60
    assert read.value <= 3 * 60


def test_most_frequent_words_match_sorting_all(spark):
    rows = [(f"w{i}".encode(), 1 + 5_000 // (i + 1)) for i in range(3_000)]
    counts = spark.createDataFrame(rows, "word binary, n bigint").repartition(16)
    for limit in (1, 40, 700, 5_000):
        assert maxent_lm.most_frequent(counts, limit) == sorted(rows, key=lambda r: (-r[1], r[0]))[:limit]
    assert maxent_lm.most_frequent(counts.limit(0), 5) == []


def test_probabilities_within_each_class_sum_to_one(spark):
    counts = spark.createDataFrame([(f"{i}{end}".encode(), 1 + i % 7) for i in range(300) for end in ("ed", "ly")], "word binary, n bigint")
    words = maxent_lm.lexicon(counts, maxent_lm.word_classes(counts))
    weights = np.random.default_rng(5).normal(size=maxent_lm.TURN_BUCKETS).astype(np.float32)
    scores = [maxent_lm.turn_scores(words, weights, np.array([200, 300, i]))[-1] for i in range(len(words.class_of))]
    total = np.bincount(words.class_of, np.exp(scores))
    assert np.allclose(total, 1, atol=1e-4)


def test_model_probabilities_sum_to_one():
    weights = np.random.default_rng(2).normal(size=(1 + 2 * maxent_lm.CLASSES + maxent_lm.PAIR_BUCKETS, maxent_lm.CLASSES))
    context = np.arange(50)
    total = np.exp(maxent_lm.log_softmax(weights, maxent_lm.features(context, context[::-1]))).sum(axis=1)
    assert np.allclose(total, 1)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (6, "v", "one\r\n\r\ntwo")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(frame, f"{scratch}/warc")
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: r.record_type for i, r in rows.items()} == {1: "response", 3: "revisit", 2: "response", 5: "revisit", 6: "response"}
    assert rows[3].refers_to == "urn:page:1" and rows[3].payload_bytes == 9 and rows[3].payload is None
    assert {i: bytes(rows[i].payload).decode() for i in (1, 2, 6)} == {1: "<p>é</p>", 2: "", 6: "one\r\n\r\ntwo"}


def test_archives_keep_every_payload_of_repeated_ids(spark, scratch):
    draw = random.Random(7)
    pages = [(draw.randrange(12), "u", draw.choice(["", "a", "b", "c" * 50, None])) for _ in range(40)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/warc", min_revisit_bytes=1)
    want = []
    for i, _, html in pages:
        same = min(j for j, _, h in pages if (h or "") == (html or ""))
        revisit = bool(html) and same != i
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        want.append((f"urn:page:{i}", len(html or ""), digest, "revisit" if revisit else "response", f"urn:page:{same}" if revisit else "", "" if revisit else html or ""))
    rows = warc.read_archives(spark, f"{scratch}/warc").collect()
    held = lambda r: "" if r.payload is None else bytes(r.payload).decode()
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "", held(r)) for r in rows) == sorted(want)


def test_damaged_archives_are_noticed():
    member = gzip.compress(warc.record("u", "1", b"body", None, "1970-01-01T00:00:00Z"))
    assert [warc.parse(m)["payload"] for m in warc.members(member * 2)] == [b"body"] * 2
    with pytest.raises(warc.ArchiveError):
        list(warc.members(member[:-9]))
    with pytest.raises(warc.ArchiveError):
        warc.parse(warc.record("u", "1", b"body", None, "x").replace(b"body", b"bodi"))


def test_pipeline_keeps_clean_documents(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, tiny)
        assert left.columns == docs.columns
        docs = left.checkpoint()
    assert 0 < docs.count() == docs.select("doc_id").distinct().count()
    assert docs.where(F.col("text").rlike("AKIA[A-Z0-9]{16}")).count() == 0
