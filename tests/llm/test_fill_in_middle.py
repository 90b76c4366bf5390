"""Moving middles, against a plain statement of the cuts and forms. All texts are made up for the tests."""

import hashlib
import re

import pytest
import zstandard

from lumbung.llm.fill_in_middle import fill_in_middle, frame_documents, output_digests, unit_ends

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of a document, from the whole text at once."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    None, "", " ", "\n\t ", "one", " one", "one ", "two  words", "é ü 中文 \x00 \x85x y ", "with <P> inside", "<M>", "a <S b> <P",
    "x" * 200_000, " " * 150_000, "lo ng\n" * 60_000, "中 " * 70_000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(1000 * copy + at, text, "x") for at, text in enumerate(TEXTS) for copy in range(12)]
    rows += [rows[30], (None, "no id here", "x"), (None, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, frames string").repartition(3)


def test_outputs_are_cut_and_ordered_as_stated(documents):
    given = sorted(((r.doc_id, r.text) for r in documents.collect()), key=repr)
    found = []
    for row in fill_in_middle(frame_documents(documents)).collect():
        stream = zstandard.ZstdDecompressor().stream_reader(b"".join(row.output), read_across_frames=True)
        found.append((row.doc_id, row.n, row.form, row.prefix_chars, row.middle_chars, stream.read().decode()))
    assert sorted(found, key=repr) == sorted(((key, *expected(key, text)) for key, text in given), key=repr)
    assert {form for _, _, form, *_ in found} == {"plain", "spm", "psm"}


def test_every_text_is_restored_from_its_output(documents):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = output_digests(fill_in_middle(frame_documents(documents))).collect()
    found = sorted(((r.doc_id, r.output_sha256, r.restored_sha256) for r in rows), key=repr)
    given = [(r.doc_id, r.text or "") for r in documents.collect()]
    assert found == sorted(((key, sha(expected(key, text)[4]), sha(text)) for key, text in given), key=repr)


def test_long_texts_have_many_frames_that_end_between_units(spark):
    text = "some words of text\n" * 20_000
    (row,) = frame_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.frames) > 4 and row.frames[-1].units == len(UNIT.findall(text)) and row.frames[-1].chars == len(text)
    start = 0
    for frame in row.frames:
        start += len(zstandard.decompress(frame.data))
        assert start in unit_ends(text.encode())


def test_no_documents_and_no_moves(documents):
    assert output_digests(fill_in_middle(frame_documents(documents.limit(0)))).count() == 0
    assert {r.form for r in fill_in_middle(frame_documents(documents), moved=0).collect()} == {"plain"}
