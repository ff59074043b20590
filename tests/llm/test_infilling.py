"""Fill-in-the-middle examples against plain string slicing, and back."""

import hashlib
import random

from basketflow.llm.infilling import PSM, SPM, document_infilling, fill_in_middle, rearrange, restore, restore_texts
from conftest import data_dir
from invented import frame, odd_rows, prose


def expected(doc_id, text):
    """The example of one document, by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_equal_slices(spark):
    rng = random.Random(3)
    rows = odd_rows(rng) + [(i, prose(rng, rng.randint(0, 40)) + "é漢🙂"[:i % 4], "en", "a", 0) for i in range(300)]
    rows += [(400 + i, t, "en", "a", 0) for i, t in enumerate(["<P>", "a <S> b", "x<M>", "<", "<<P", "P>", "<P", "🙂", ">S>", "\0"] * 5)]
    # Extra columns, one with a clashing name.
    docs = frame(spark, rows).withColumnRenamed("n_chars", "form").withColumnRenamed("lang", "a.b")
    got = restore_texts(fill_in_middle(docs)).collect()
    assert got[0].__fields__ == ["doc_id", "a.b", "source", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    order = lambda r: (str(r[0]), r[5], r[6])
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got), key=order) == sorted(
        ((r[0], *expected(r[0], r[1]), r[1] or "") for r in rows), key=order)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(frame(spark, []))).count() == 0


def test_every_cut_comes_back():
    text = "<a>é<<S".encode()
    for form in (PSM, SPM):
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                assert restore(bytes(rearrange(text, a, b, form)), form) == text


def test_every_document_comes_back(spark):
    tables = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = document_infilling(spark, tables).collect()
    assert len(got) == len(texts)
    for r in got:
        *parts, output = expected(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == parts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
