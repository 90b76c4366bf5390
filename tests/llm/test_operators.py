"""Each text operator on small rows, against a plain statement of what it returns.

All texts are made up for the tests, insults and licence lines included.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from lumbung.llm import chat, contamination, notices, packing, quality, similarity_join, toxicity, url_rules
from lumbung.llm.rans import decode_segment, encode_segment
from lumbung.llm.token_files import read_token_index, write_token_files
from lumbung.llm.tokens import PieceEncoder
from lumbung.session import new_run_dir

VOCABULARY = ["ka", "lo", "mire", "tosu", "Ben", "ando", "wek", "pila.", "Soru", "hem", "dita", "ven"]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(VOCABULARY) + str(chosen.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, odd rows, and columns whose names operators use inside."""
    base, passage = prose(1, 120), "Zuri " + prose(2, 70)
    rows = [
        (1, base), (2, base), (3, base.replace("ka", "ko", 1)), (4, prose(3, 60) + " " + passage + " " + prose(4, 60)),
        (5, prose(5, 80) + " " + passage + " " + prose(6, 10)), (6, None), (7, ""), (8, " \n\t"), (9, "one two"),
        (10, "one two"), (None, "three words here"), (11, prose(7, 40_000)), (11, prose(7, 40_000)), (12, "é ü 中 \x00 x"),
    ]
    return spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, n int, text_id string")


def none_of(frame):
    return frame.limit(0)


def test_near_copies_share_the_least_id(documents):
    found = {(r.doc_id, r.component_id) for r in similarity_join.similar_documents(documents).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (9, 9), (10, 9), (11, 11), (None, None)} <= found
    assert similarity_join.similar_documents(none_of(documents)).count() == 0


def test_items_are_found_with_changes(spark, documents):
    item = prose(2, 70)[40:260]
    changed = item[:50] + "q" + item[52:120] + item[121:]
    items = spark.createDataFrame([(1, item), (2, changed), (3, None), (4, ""), (5, prose(99, 40))], "item_id long, text string")
    found = contamination.find_items(documents, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in (4, 5) for i in (1, 2)}
    kept = [r.doc_id for r in contamination.without_items(documents, items).collect()]
    assert len(kept) == documents.count() - 2 and not {4, 5} & set(kept)
    assert contamination.find_items(documents, none_of(items)).count() == 0


def test_recall_of_changed_items():
    items = [(i, prose(100 + i, 40)) for i in range(50)]
    search, chosen, hits = contamination.ItemSearch(items), random.Random(5), 0
    for number, text in items:
        letters = [chosen.choice("abc") if chosen.random() < 0.04 else letter for letter in text]
        block = next(contamination.blocks(pa.array([prose(number, 30) + " " + "".join(letters)])))
        hits += any(found[1] == number for found in search.find(block))
    assert hits >= 47


@pytest.mark.parametrize("words", [15, 38])
def test_recall_at_the_most_edits(words):
    items = [(i, prose(1000 + i, words)) for i in range(100)]
    search, chosen, hits = contamination.ItemSearch(items), random.Random(5), 0
    for number, text in items:
        letters = list(text)
        places = [place for place, letter in enumerate(letters) if letter.isalnum()]
        for place in chosen.sample(places, int(len(places) * contamination.MAX_EDITS)):
            letters[place] = "x"
        block = next(contamination.blocks(pa.array([f"{prose(number, 30)} {''.join(letters)} {prose(number + 5000, 30)}"])))
        hits += any(found[1] == number for found in search.find(block))
    assert hits >= 90


def test_short_items_neither_slow_down_others_nor_match_parts_of_words():
    items = [(i, prose(100 + i, 40)) for i in range(20)] + [(30, "Yes."), (31, "ka1 lo2"), (32, "é"), (33, "?!"), (34, None), (35, "yes")]
    texts = [prose(7, 20) + " " + items[3][1], "oh, YES", "yesterday eyes", "xka1 lo2", "so KA-1 lo2", "ka1 lo", "2", "É é", "", None, "ye", "s"]
    search = contamination.ItemSearch(items)
    found = {(row, item) for block in contamination.blocks(pa.array(texts)) for row, item, *_ in search.find(block)}
    assert found == {(0, 3), (1, 30), (1, 35), (4, 31), (7, 32)}
    size = sum(len(part.items) for part in search.parts if isinstance(part, contamination.LikeItems))
    assert size == 20


def test_toxic_texts_are_told_apart():
    texts = [prose(i, 60) + (" you grobnik " if i % 4 == 0 else " ") + prose(i + 500, 20) for i in range(240)]
    model = toxicity.train(texts[:200], [int(i % 4 == 0) for i in range(200)])
    scores = model.score(pa.array([*texts[200:], "a grob-nik", "a grobxnik", "", None]))
    assert [score >= 0.5 for score in scores[:40]] == [i % 4 == 0 for i in range(200, 240)]
    assert scores[40] >= 0.5 and scores[41] > 10 * scores[1] and scores[42] == scores[43] == 0
    assert toxicity.train([], []).score(pa.array(["x"]))[0] < 0.5


def test_notices_with_errors_and_phrases(spark):
    rows = [(1, "Under the MIT-License; MIT license"), (2, "Lisensed under the Apache Licence, Version 2.0"), (3, None), (4, "mit"), (5, "license")]
    found = {r.doc_id: r for r in notices.scan_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 4, "mit")
    assert found[2].base_labels == "" and found[2].labels == "apache" and 0 < found[2].score < 1
    assert (found[2].notices[0].start, found[2].notices[0].stop, found[2].notices[0].errors) == (0, 46, 2)
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels) == (0, 0, None, "")
    assert found[4].n_base == found[5].n_base == 0


def test_every_labelled_document_counts_for_the_quality_threshold(spark, monkeypatch):
    """The texts are made up for the test; one in a hundred is labelled as bad."""
    words = F.expr("concat_ws(' ', transform(sequence(1, 60 + cast(id % 7 as int)), n -> concat('word', n * (id % 11 + 1))))")
    documents = spark.range(5000).select(F.col("id").alias("doc_id"), words.alias("text"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 100 == 0, 0).otherwise(1).alias("quality"))
    seen = []
    calibrate = quality.calibrate
    monkeypatch.setattr(quality, "calibrate", lambda forest, rows: seen.append(rows.count()) or calibrate(forest, rows))
    judged = quality.judge_documents(documents, quality.fit(documents, labels)).join(labels, "doc_id")
    assert seen == [5000]
    assert judged.where("quality = 1 and kept").count() >= quality.CLEAN_KEPT * 4950


def test_quality_counts(spark, documents):
    text = "a b c\n\na b c\nx | y\na b c"
    counts, _ = quality.measure(pa.array([text, None, "", "ü é"]))
    assert counts.tolist() == [[12, 12, 1, 2, 9], [0] * 5, [0] * 5, [2, 2, 0, 0, 0]]
    labels = spark.createDataFrame([(i, int(i != 4)) for i in range(13)], "doc_id long, quality int")
    judged = quality.judge_documents(documents, quality.fit(documents, labels)).collect()
    assert len(judged) == documents.count() and all(not (r.base_failed and r.kept) for r in judged)
    assert quality.judge_documents(documents, quality.fit(documents, none_of(labels))).count() == documents.count()


def test_conversations_read_back(spark):
    odd = ["\\### user\n</turn>", "\n</turn>\n", "", None, "\\", "<and>\n<and>", "plain $1 \\\\ #"]
    rows = [(i, t, role, odd[(i + t) % 7]) for i in range(7) for t, role in enumerate(["user", "user", "assistant", "assistant", odd[i % 3] + "odd\\\nro\\nle\n"])]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in made.select("conv_id", "segments", chat.read_turns(made.formatted).alias("turns")).collect():
        assert [(t.role, t.text) for t in row.turns] == [(r, x or "") for i, _, r, x in rows if i == row.conv_id]


def test_longest_rule_wins(spark):
    urls = ["http://A.example.org/en/12?x", "https://example.org/es/", "x://notexample.org/es/1", "ftp://a.com/de/#", None, "no url", "http://com", "http://net/de/"]
    found = url_rules.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.rules_table(spark))
    assert [(r.host, r.rule, r.verdict) for r in found.orderBy("page_id").collect()] == [
        ("a.example.org", "example.org/en/1", "block"), ("example.org", "example.org/es/", "block"), ("notexample.org", "org/", "allow"),
        ("a.com", "com/de/", "block"), ("", None, "allow"), ("", None, "allow"), ("com", None, "allow"), ("net", None, "allow"),
    ]


@pytest.mark.parametrize("size", [0, 1, 2047, 2049, 700_000])
def test_range_coder_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype("<u4")
    assert np.array_equal(decode_segment(encode_segment(ids)), ids)


def test_damaged_segments_are_refused():
    data = bytearray(encode_segment(np.arange(5000, dtype="<u4")))
    data[-3] ^= 1  # made-up damage
    with pytest.raises((ValueError, IndexError)):
        decode_segment(bytes(data))


def test_pieces_give_the_tokenizer_s_own_ids():
    chosen = random.Random(1)
    parts = [" ", " ", "\n", "a", "B", "9", "é", ".", "\t", "'s", "\x00", "中", "<|endoftext|>", "<|startoftext|>", "<|end", "<made up>"]
    texts = ["".join(chosen.choice(parts) for _ in range(20)) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder, plain = PieceEncoder(path), Tokenizer.from_file(path)
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_with_special_tokens_that_take_in_white_space(tmp_path):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.add_special_tokens([AddedToken("<made up>", special=True), AddedToken("<wide>", lstrip=True, rstrip=True, special=True)])
    plain.save(str(tmp_path / "made.json"))
    texts = ["a <made up> b", "a  <wide> \n b <made", "a b <wide", "<wide>", None, ""]
    for text, ids in zip(texts, PieceEncoder(str(tmp_path / "made.json")).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 3, 10, 700, 3000])
def test_examples_of_any_size_leave_little_padding(size):
    packer = packing.Packer()
    sequences = [sequence for key in range(20_000 if size < 100 else 2000) for sequence in packer.add(key, size)] + list(packer.finish())
    filled = [sum(n for *_, n in sequence) for sequence in sequences]
    assert max(filled) <= 2048 and sum(filled) >= 0.95 * 2048 * (len(filled) - 1)


def test_packed_pieces_cover_every_document(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, left = Tokenizer.from_file(path), {}
    for row in documents.collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        left.setdefault(row.doc_id, []).append(ids)
    pieces = packing.pack_documents(documents.repartition(3), path, end_id=1, with_ids=True).collect()
    places = {}
    for p in pieces:
        assert p.ids == left[p.doc_id][0][p.start : p.start + p.length] and p.doc_tokens == len(left[p.doc_id][0])
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(ids) for own in left.values() for ids in own)
    for own in places.values():
        assert [at for at, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048
    assert packing.pack_documents(none_of(documents), path, end_id=1).count() == 0


def test_token_files_hold_all_documents_in_order(spark, documents):
    folder = new_run_dir(spark, "test-tokens")
    write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    rows = sorted(read_token_index(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1, 12), 11, 12]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_packing_keeps_limits_and_every_token():
    chosen = random.Random(2)
    examples = {key: (size := chosen.randint(1, 900), chosen.randint(0, size)) for key in range(800)}
    packer, sequences = packing.Packer(packing.Limits(tokens=512, segments=6, loss_tokens=300)), []
    for key, (size, loss) in examples.items():
        sequences += packer.add(key, size, loss)
    sequences += packer.finish()
    placed = {key: 0 for key in examples}
    for sequence in sequences:
        assert sum(n for *_, n in sequence) <= 512 and len(sequence) <= 6
        assert sum(max(0, at + n - max(at, examples[key][1])) for key, at, n in sequence) <= 300
        for key, at, n in sequence:
            assert at == placed[key]
            placed[key] += n
    assert placed == {key: size for key, (size, _) in examples.items()}
